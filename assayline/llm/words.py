"""Split batches of text into words and hash them, without creating a Python object per word.

Words are compared by 63-bit hashes unless an operator documents otherwise.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assayline.llm.arrays import (
    STRIDE,
    from_binary,
    hash_int64,
    sizes_to_offsets,
    concat_ranges,
    sum_runs,
    to_binary,
)

# Bytes of text a task processes at a time, regardless of partition size.
BATCH_BYTES = 4 << 20
# The fraction of a batch that fits in the CPU cache during word splitting.
CACHE_BATCH_SCALE = 1 / 4

# Inclusive (first, last) ranges of the bytes that count as word characters.
type Letters = Sequence[bytes]
NON_WHITESPACE = (b"\x00\x08", b"\x0e\x1f", b"\x21\xff")
ALPHANUMERIC = (b"09", b"AZ", b"az", b"\x80\xff")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(8)] + [-1])
_LONG_WORD_BYTES = 32
# Hashing makes many passes over its arrays, so keep them small enough to fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 15


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, scale: float = 1
) -> Iterator[pa.Table]:
    """Split or merge batches to ``scale * BATCH_BYTES`` of ``column``, plus at most one row."""
    target_bytes = scale * BATCH_BYTES
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            # Add a fixed overhead per row so that batches of empty texts are bounded too.
            end_offsets = np.cumsum(
                np.asarray(pc.binary_length(batch[column])), dtype=np.int64
            )
            end_offsets += 16 * np.arange(1, len(end_offsets) + 1)
            num_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, batch.num_rows
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - end_offsets[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts: ``counts`` per text, and each word's byte range in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        byte_ranges: Letters = NON_WHITESPACE,
        lower: bool = True,
    ) -> "Words":
        """Split into maximal runs of bytes in ``byte_ranges``, lowercasing A-Z if ``lower``."""
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        data, sizes = from_binary(
            pc.binary_join_element_wise(texts, empty, space), np.uint8
        )
        # The padding lets eight bytes be read at once from the start of any word.
        data = np.concatenate((data, np.frombuffer(b" " * 8, np.uint8)))
        boundaries = np.flatnonzero(
            np.diff(_in_byte_ranges(data, byte_ranges), prepend=False)
        )
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, sizes_to_offsets(sizes)))
        if lower:
            data += _in_byte_ranges(data, [b"AZ"]).view(np.uint8) * (
                ord("a") - ord("A")
            )
        return cls(data, starts, boundaries[1::2] - starts, counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, computed over all of its bytes."""
        hashes = np.empty(len(self.starts), np.int64)
        for start in range(0, len(hashes), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            hashes[batch] = self._hashes(self.starts[batch], self.lengths[batch])
        return hashes

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        hashes = hash_int64(
            (int64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths * STRIDE
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = int64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = hash_int64(hashes[pending] ^ chunk)
            pending = pending.compress(remaining_bytes > 8)
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + length]) >> 1
            for start, length in zip(
                starts[pending].tolist(), lengths[pending].tolist()
            )
        ]
        return hashes

    def passages(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of ``sizes`` words from each start index, with trailing separators."""
        spans = np.diff(self.starts, prepend=0, append=len(self.data) - 8)
        data, lengths = from_binary(
            to_binary(self.data, spans).take(concat_ranges(start_indices + 1, sizes)),
            np.uint8,
        )
        return to_binary(data, sum_runs(lengths, sizes))


def _in_byte_ranges(data: np.ndarray, byte_ranges: Letters) -> np.ndarray:
    # Unsigned subtraction wraps for bytes below the range, so one comparison checks both bounds.
    mask, *other_masks = (data - first <= last - first for first, last in byte_ranges)
    for other_mask in other_masks:
        mask |= other_mask
    return mask


def window_starts(word_counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``width``-word window within a text, and the count per text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    return (
        concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts),
        window_counts,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word sliding window starting at each word, ignoring text boundaries."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= STRIDE
        combined[:-offset] += hashes[offset:]
    return hash_int64(combined)
