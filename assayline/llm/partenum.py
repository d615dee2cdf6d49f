"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006). Similar sets always share a signature.

Sets are grouped into size bands, so that any larger similar set is in the same band or the next.
Within those two bands, the similarity threshold bounds the symmetric difference of a pair by
some k. Elements are hashed into more than k / 2 partitions, so some partition has at most one
differing element. Each partition is split into cells, and each leave-one-out combination of cells
gives a signature. The combination that excludes the differing element is the same for both sets.
"""

from functools import cache

import numpy as np

from assayline.llm.arrays import (
    hash_int64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
)
from assayline.llm.sets import Sets, Similarity

CELLS = 4


@cache
def band_limits(similarity: Similarity) -> np.ndarray:
    """Return the maximum set size of each band. Very strict thresholds still get bands 1% wide."""
    limits = [0]
    while limits[-1] < 1 << 31:
        limits.append(
            max(similarity.largest_partner(limits[-1] + 1), limits[-1] * 101 // 100)
        )
    return np.array(limits)


def compute_signatures(
    sets: Sets, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and hash of each signature. Elements must already be hashed.

    Empty sets have no signatures.
    """
    bands = band_limits(similarity).searchsorted(sets.sizes)
    own_band, previous_band = (
        _compute_band_signatures(sets, np.maximum(band, 0), similarity)
        for band in (bands, bands - 1)
    )
    return tuple(map(np.concatenate, zip(own_band, previous_band)))


def _compute_band_signatures(
    sets: Sets, bands: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the signatures used to match each set against the sets of the given band."""
    limits = band_limits(similarity)[bands]
    max_diffs = similarity.largest_partner(limits) - limits
    partition_counts = (max_diffs + 1) // 2 + max_diffs // 32 + 2
    set_indices = sizes_to_run_ids(partition_counts)

    cell_ids = np.repeat(CELLS * sizes_to_offsets(partition_counts)[:-1], sets.sizes)
    cell_ids += (sets.elements >> 32) * np.repeat(
        CELLS * partition_counts, sets.sizes
    ) >> 31
    cell_sums = np.zeros(CELLS * len(set_indices), np.int64)
    np.add.at(cell_sums, cell_ids, sets.elements)
    cell_sums = cell_sums.reshape(-1, CELLS)
    partition_seeds = hash_int64(
        (bands[set_indices] << 32) + concat_ranges(0, partition_counts)
    )
    hashes = hash_int64(
        (
            (partition_seeds + cell_sums.sum(axis=1))[:, None]
            - cell_sums
            + np.arange(CELLS)
        ).ravel()
    )

    # Empty signatures would match unrelated sets. Changing all non-empty signatures of a partition
    # takes two differences if it has two filled cells, and one if it has one. A set omits its empty
    # signatures when k differences cannot do that in every partition; the extra partitions make
    # this true for nearly all sets. Two sets that cannot omit them both keep all their signatures.
    is_filled = np.zeros(cell_sums.shape, bool)
    is_filled.ravel()[cell_ids] = True
    filled_counts = is_filled.sum(axis=1)
    needs_empty_signatures = (
        sum_runs(np.minimum(filled_counts, 2), partition_counts) <= max_diffs
    )
    is_needed = (filled_counts[:, None] > is_filled) | needs_empty_signatures[
        set_indices, None
    ]
    is_needed = (is_needed & (bands > 0)[set_indices, None]).ravel()
    return np.repeat(set_indices, CELLS)[is_needed], hashes[is_needed]
