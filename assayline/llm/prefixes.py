"""Task-local filters for an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008).

With each set's tokens sorted by ascending frequency, two similar sets must share a token in their
prefixes (the first few tokens of each). An entry represents one prefix token of one line.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from assayline.llm.arrays import (
    columns_to_numpy,
    downcast_integers,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
    stable_argsort,
)
from assayline.llm.sets import Bitmaps, Sets, Similarity

_PAIR_BATCH_SIZE = 1 << 19
# A line's bitmap is copied into each of its entries, so its size must be capped.
_MAX_BITMAP_WORDS = 64


def build_prefix_entries(
    lines: pa.Table, similarity: Similarity, token_filter: pd.Index | None = None
) -> pa.Table:
    """Build entries for lines (``doc_id``, ``line``, ``tokens``); rarer tokens have higher codes.

    An entry's ``reach`` is the maximum partner size under the positional filter. If its token is
    the first that two sets share, their overlap is limited to the tokens from there on, which is
    too few for any larger partner.
    Its ``token`` is the low 32 bits of the code; colliding codes share a posting list, which can
    only add candidates. If ``token_filter`` is given, entries are built only for those tokens.
    """
    sets = Sets.from_compact(lines["tokens"])
    prefix_lengths = sets.sizes - similarity.smallest_partner(sets.sizes) + 1
    set_indices = sizes_to_run_ids(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    offsets = sizes_to_offsets(sets.sizes)
    tokens = sets.elements[offsets[set_indices + 1] - 1 - positions].astype(np.int32)
    if token_filter is not None:
        selected = np.flatnonzero(token_filter.get_indexer(tokens) >= 0)
        used_sets, set_indices = np.unique(set_indices[selected], return_inverse=True)
        lines = lines.take(used_sets)
        tokens = tokens[selected]
        positions = positions[selected]
        sets = Sets(
            sets.elements[concat_ranges(offsets[used_sets], sets.sizes[used_sets])],
            sets.sizes[used_sets],
        )
    sizes = sets.sizes[set_indices]
    max_partner_sizes = (sizes - positions) * (
        similarity.of + similarity.shared
    ) // similarity.shared - sizes
    return pa.table(
        {
            "token": tokens,
            "doc_id": downcast_integers(np.asarray(lines["doc_id"])).take(set_indices),
            "line": downcast_integers(np.asarray(lines["line"])).take(set_indices),
            "size": downcast_integers(sets.sizes).take(set_indices),
            "reach": downcast_integers(
                np.minimum(max_partner_sizes, np.iinfo(np.int32).max)
            ),
            "bitmap": Bitmaps.of(sets, 1, _MAX_BITMAP_WORDS)
            .to_column()
            .take(set_indices),
        }
    )


def find_earlier_candidates(
    entries: pa.Table,
    num_indexed: int,
    probe_mask: np.ndarray,
    similarity: Similarity,
    max_candidates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search the first ``num_indexed`` entries for earlier lines that may match each probe entry.

    Returns pairs of entry indices, up to ``max_candidates`` per probe, and the probes that may
    have more. A posting list scan stops at that limit, so many near duplicates cost no more than
    a few.
    """
    tokens, doc_ids, lines = columns_to_numpy(entries, "token", "doc_id", "line")
    sizes, max_partner_sizes = columns_to_numpy(entries, "size", "reach")
    bitmaps = Bitmaps.from_column(entries["bitmap"])
    postings = _sort_and_drop_singletons(tokens, sizes)
    # These columns reject most pairs, so lay them out in scan order.
    token_keys = tokens.take(postings).astype(np.int64) << 32
    short_bitmaps = bitmaps.in_one_word().take(postings)
    sizes = sizes.take(postings).astype(np.int64)
    max_partner_sizes = max_partner_sizes.take(postings)
    index = np.flatnonzero(postings < num_indexed)
    index_keys = (token_keys + sizes).take(index)
    index_bitmaps = short_bitmaps.take(index)
    cursors = index_keys.searchsorted(token_keys + similarity.smallest_partner(sizes))
    ends = index_keys.searchsorted(token_keys + max_partner_sizes, "right")
    # Allowed difference from a probe's largest partner, capped at the 64 bits of a bitmap word.
    max_hamming = np.minimum(
        similarity.most_differences(sizes + max_partner_sizes), 64
    ).astype(np.uint8)

    matches = [np.empty((3, 0), np.int64)]
    match_counts = np.zeros(len(postings), np.int64)
    is_probe = probe_mask.take(postings)
    active = np.flatnonzero(is_probe & (cursors < ends))
    step = 4
    while len(active):
        for batch in np.array_split(active, 1 + len(active) * step // _PAIR_BATCH_SIZE):
            starts = cursors[batch]
            steps = np.minimum(ends[batch] - starts, step)
            probes = np.repeat(batch, steps)
            positions = concat_ranges(starts, steps)
            cursors[batch] = starts + steps
            hamming = np.bitwise_count(
                short_bitmaps.take(probes) ^ index_bitmaps.take(positions)
            )
            within_hamming = np.flatnonzero(hamming <= max_hamming.take(probes))
            probes = probes[within_hamming]
            candidates = index[positions[within_hamming]]
            within_size = np.flatnonzero(
                (probes != candidates)
                & (sizes[probes] <= max_partner_sizes[candidates])
            )
            probes = probes[within_size]
            candidates = candidates[within_size]
            left = postings[probes]
            right = postings[candidates]
            is_earlier_in_doc = (doc_ids[right] == doc_ids[left]) & (
                lines[right] < lines[left]
            )
            earlier = np.flatnonzero(
                (doc_ids[right] < doc_ids[left]) | is_earlier_in_doc
            )
            probes = probes[earlier]
            left = left[earlier]
            right = right[earlier]
            min_diffs = bitmaps.least_differences(left, right)
            max_diffs = similarity.most_differences(
                sizes[probes] + sizes[candidates[earlier]]
            )
            accepted = np.flatnonzero(min_diffs <= max_diffs)
            matches.append(
                np.stack((left[accepted], right[accepted], min_diffs[accepted]))
            )
            np.add.at(match_counts, probes[accepted], 1)
        active = active[
            (cursors[active] < ends[active]) & (match_counts[active] < max_candidates)
        ]
        step = min(2 * step, _PAIR_BATCH_SIZE)

    left, right, min_diffs = np.concatenate(matches, axis=1)
    nearest_first = np.lexsort((min_diffs, left))
    run_starts = find_run_starts(left[nearest_first])
    selected = nearest_first[
        concat_ranges(
            run_starts,
            np.minimum(np.diff(run_starts, append=len(left)), max_candidates),
        )
    ]
    return (
        left[selected],
        right[selected],
        postings[is_probe & ((cursors < ends) | (match_counts > max_candidates))],
    )


def _sort_and_drop_singletons(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return entry indices sorted by token and size, excluding tokens that occur only once."""
    by_size = stable_argsort(sizes)
    # NumPy's sort is much faster than argsort, so pack each position into the key's low bits.
    keys = (tokens.take(by_size).astype(np.int64) << 32) + np.arange(len(tokens))
    keys.sort()
    sorted_tokens = keys >> 32
    same_as_previous = np.zeros(len(keys) + 1, bool)
    same_as_previous[1:-1] = sorted_tokens[1:] == sorted_tokens[:-1]
    return by_size.take(
        keys.compress(same_as_previous[1:] | same_as_previous[:-1]) & 0xFFFFFFFF
    )
