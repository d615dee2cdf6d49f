"""Task-local integer sets, with exact Jaccard similarity checks and cheap prefilters."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayline.llm.arrays import (
    STRIDE,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)

_WORD_BATCH_SIZE = 1 << 18
_SPARSE_RATIO = 16
# The compact encoding has one part per dtype, after a header with the byte lengths of the first two.
_PART_TYPES = (np.uint16, np.uint32, np.int64)
_HEADER_BYTES = 8
# A 32-bit sort key stores the code in this many low bits and the run index in the high bits.
_CODE_BITS = 27


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``shared / of``, stored as integers to compare exactly."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float) -> "Similarity":
        """Create a threshold from a float in the range (0, 1]."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity must be above 0 and at most 1, not {threshold}."
            )
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set for each input size."""
        return -(-sizes * self.shared // self.of)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set for each input size."""
        return sizes * self.of // self.shared

    def most_differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference size at which two sets meet the threshold."""
        return summed_sizes * (self.of - self.shared) // (self.of + self.shared)


@dataclass(frozen=True)
class Sets:
    """Integer sets concatenated into a flat array, each sorted in ascending order."""

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> "Sets":
        """Build a set from the distinct values of each run. Sorts runs of ``values`` in place."""
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        return cls._of_sorted(values, offsets)

    @classmethod
    def of_codes(cls, codes: np.ndarray, counts: np.ndarray) -> "Sets":
        """Like ``of`` for non-negative codes, but batch-sorts runs. Faster if most are small."""
        small_code_limit = 1 << _CODE_BITS - 1
        runs_per_sort = 1 << 32 - _CODE_BITS
        large_indices = np.flatnonzero(codes >= small_code_limit)
        if len(large_indices) > small_code_limit:
            return cls.of(codes, counts)
        # Replace large codes with their dense ranks, which preserves their order.
        large_codes, ranks = np.unique(codes[large_indices], return_inverse=True)
        keys = codes.astype(np.uint32)
        offsets = sizes_to_offsets(counts)
        keys[large_indices] = small_code_limit + ranks
        keys |= np.repeat(np.arange(len(counts), dtype=np.uint32) << _CODE_BITS, counts)
        for start, end in pairwise([*offsets[::runs_per_sort].tolist(), len(keys)]):
            keys[start:end].sort()
        sets = cls._of_sorted(keys, offsets)
        elements = (sets.elements & 2 * small_code_limit - 1).astype(np.int64)
        large_indices = np.flatnonzero(elements >= small_code_limit)
        elements[large_indices] = large_codes[
            elements[large_indices] - small_code_limit
        ]
        return cls(elements, sets.sizes)

    @classmethod
    def _of_sorted(cls, values: np.ndarray, offsets: np.ndarray) -> "Sets":
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(
            values[unique_indices], np.diff(unique_indices.searchsorted(offsets))
        )

    @classmethod
    def from_column(cls, column: pa.ChunkedArray) -> "Sets":
        """Decode the output of ``to_column``."""
        return cls(*from_binary(column, np.int64))

    def to_column(self) -> pa.Array:
        """Encode each set as a byte string. Equal sets have identical encodings."""
        return to_binary(self.elements, self.sizes)

    @classmethod
    def from_compact(cls, column: pa.ChunkedArray) -> "Sets":
        """Decode the output of ``to_compact``."""
        data, lengths = from_binary(column, np.uint8)
        headers, _ = from_binary(pc.binary_slice(column, 0, _HEADER_BYTES), np.uint32)
        segment_sizes = np.full((len(lengths), 1 + len(_PART_TYPES)), _HEADER_BYTES)
        segment_sizes[:, 1:-1] = headers.reshape(-1, 2)
        segment_sizes[:, -1] = lengths - segment_sizes[:, :-1].sum(axis=1)
        segments = to_binary(data, segment_sizes.ravel())
        parts = []
        for dtype, indices in zip(
            _PART_TYPES,
            np.arange(segment_sizes.size).reshape(segment_sizes.shape).T[1:],
        ):
            values, counts = from_binary(segments.take(indices), dtype)
            parts.append(to_binary(values.astype(np.int64), counts))
        return cls.from_column(pc.binary_join_element_wise(*parts, b""))

    def to_compact(self) -> pa.Array:
        """Like ``to_column`` for non-negative elements, at a third the size if most are small."""
        offsets, parts = sizes_to_offsets(self.sizes), []
        part_ids = (self.elements >= 1 << 16).view(np.uint8) + (
            self.elements >= 1 << 32
        )
        for part_id, dtype in enumerate(_PART_TYPES):
            indices = np.flatnonzero(part_ids == part_id)
            counts = np.diff(indices.searchsorted(offsets))
            parts.append(to_binary(self.elements.take(indices).astype(dtype), counts))
        part_sizes = np.column_stack(
            [pc.binary_length(part) for part in parts[:2]]
        ).astype(np.uint32)
        headers = to_binary(part_sizes.ravel(), np.full(len(part_sizes), 2))
        return pc.binary_join_element_wise(headers, *parts, b"")

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference for each pair of set indices."""
        offsets = sizes_to_offsets(self.sizes)
        intersection_sizes = []
        bounds = (
            offsets[indices].tolist() for indices in (left, left + 1, right, right + 1)
        )
        for left_start, left_end, right_start, right_end in zip(*bounds):
            left_set = self.elements[left_start:left_end]
            right_set = self.elements[right_start:right_end]
            intersection_sizes.append(
                np.count_nonzero(
                    right_set.take(right_set.searchsorted(left_set), mode="clip")
                    == left_set
                )
            )
        return (
            self.sizes[left]
            + self.sizes[right]
            - 2 * np.array(intersection_sizes, np.int64)
        )


class Bitmaps:
    """A compact XOR bitmap for each set, in which every element toggles one bit.

    Shared elements cancel, so the Hamming distance is a lower bound on the symmetric difference
    size (Sandes, Teodoro and Melo, 2020). This prunes most pairs with no false negatives.
    """

    def __init__(self, words: np.ndarray, widths: np.ndarray):
        self._words = words
        self._widths = widths
        self._folded = {}
        self._starts = sizes_to_offsets(widths)[:-1]

    @classmethod
    def of(
        cls, sets: Sets, bits_per_element: int, max_words: int = 1 << 20
    ) -> "Bitmaps":
        """Build a bitmap for each set, using a power-of-two number of 64-bit words."""
        target_widths = np.clip(sets.sizes * bits_per_element / 64, 1, max_words)
        widths = 1 << np.ceil(np.log2(target_widths)).astype(np.int64)
        offsets = sizes_to_offsets(64 * widths)
        bit_indices = sets.elements * STRIDE
        bit_indices >>= 32
        bit_indices &= np.repeat(64 * widths - 1, sets.sizes)
        bit_indices += np.repeat(offsets[:-1], sets.sizes)
        # NumPy's indexed add is much faster than indexed XOR. Counts may wrap; only parity matters.
        toggle_counts = np.zeros(offsets[-1], np.uint8)
        np.add.at(toggle_counts, bit_indices, np.uint8(1))
        return cls(
            np.packbits(toggle_counts & 1, bitorder="little").view(np.uint64), widths
        )

    @classmethod
    def from_column(cls, column: pa.ChunkedArray) -> "Bitmaps":
        """Decode the output of ``to_column``."""
        return cls(*from_binary(column, np.uint64))

    def to_column(self) -> pa.Array:
        """Encode each bitmap as a byte string."""
        return to_binary(self._words, self._widths)

    def in_one_word(self) -> np.ndarray:
        """XOR-fold each bitmap to 64 bits, which gives a looser Hamming distance bound."""
        return np.bitwise_xor.reduceat(self._words, self._starts)

    def least_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on ``Sets.differences``."""
        widths = np.minimum(self._widths[left], self._widths[right])
        width_mask = int(np.bitwise_or.reduce(widths))
        lower_bounds = np.zeros(len(left), np.int64)
        for width in (
            1 << bit for bit in range(width_mask.bit_length()) if width_mask >> bit & 1
        ):
            pair_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                pair_indices, 1 + len(pair_indices) * width // _WORD_BATCH_SIZE
            ):
                differing_bits = self._at_width(left[batch], width) ^ self._at_width(
                    right[batch], width
                )
                lower_bounds[batch] = np.bitwise_count(differing_bits).sum(axis=1)
        return lower_bounds

    def _at_width(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Return the selected bitmaps folded to ``width``. Large requests fold and cache all."""
        if width not in self._folded:
            if len(indices) * _SPARSE_RATIO < len(self._widths):
                return self._fold(indices, width)
            is_foldable = self._widths >= width
            self._folded[width] = (
                self._fold(np.flatnonzero(is_foldable), width),
                np.cumsum(is_foldable) - 1,
            )
        matrix, row_indices = self._folded[width]
        return matrix.take(row_indices[indices], 0)

    def _fold(self, indices: np.ndarray, width: int) -> np.ndarray:
        widths = self._widths[indices]
        words = self._words[concat_ranges(self._starts[indices], widths)]
        return np.bitwise_xor.reduceat(
            words.reshape(-1, width), sizes_to_offsets(widths // width)[:-1]
        )
