"""One shard of an inverted index, searched with block-max WAND (Ding and Suel, 2011).

WAND defers posting lists whose combined score upper bounds are below the threshold, since a pivot
must then come from another list. Each pivot is checked against its block-max scores, and the
deferred lists are only advanced to it if it passes. Each step is vectorised over an array of
pivots, because advancing a cursor in Python would cost more than the skipping saves.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from assayline.llm.arrays import (
    columns_to_numpy,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)

DOCUMENTS_PER_BLOCK = 8
# Posting lists covering at least one in this many documents get block maxima and random access.
_LONG_LIST_RATIO = 8
_SCORE_RESOLUTION = 2.0**-18


@dataclass(frozen=True)
class Bm25:
    """BM25 ranking, with term frequency saturation ``k1`` and length normalisation ``b``.

    Both factors of a term's score are rounded to 18 fractional bits. Scores up to 131,072 are then
    exact in any summation order, so duplicate documents tie regardless of how their shards prune.
    """

    k1: float = 1.2
    b: float = 0.75

    def weights(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return IDF weights from document frequencies and the total number of ``documents``."""
        return _quantize(np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5)))

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length-normalised term frequency factor that multiplies the IDF weight."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return _quantize(term_freqs * (self.k1 + 1) / (term_freqs + length_norm))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(values / _SCORE_RESOLUTION), 1) * _SCORE_RESOLUTION


def build_inverted_index(
    hashes: np.ndarray, doc_lengths: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    """Build a sorted lexicon and concatenated posting lists from the documents' word hashes."""
    codes, terms = pd.factorize(hashes, sort=True)
    pairs = np.sort(codes * len(doc_lengths) + sizes_to_run_ids(doc_lengths))
    run_starts = find_run_starts(pairs)
    term_indices, doc_indices = np.divmod(pairs[run_starts], len(doc_lengths))
    term_freqs = np.diff(run_starts, append=len(pairs))
    return (
        pa.table({"term": terms, "size": np.bincount(term_indices)}),
        pa.table(
            {
                "document": doc_indices.astype(np.int32),
                "count": term_freqs.astype(np.int32),
            }
        ),
    )


def find_term_indices(terms: np.ndarray, query_terms: np.ndarray) -> np.ndarray:
    """Return the index of each query term in the sorted ``terms``, or -1 if it is missing."""
    indices = terms.searchsorted(query_terms)
    return np.where(np.append(terms, -1)[indices] == query_terms, indices, -1)


class TopKCollector:
    """A query's current top ``k`` documents and the score ``threshold`` for new candidates."""

    def __init__(self, k: int, threshold: float):
        self.k, self.threshold = k, threshold
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge documents that meet the threshold into the top ``k``, breaking ties by lower id."""
        qualifies = scores >= self.threshold
        if qualifies.any():
            doc_ids = np.concatenate((self.doc_ids, doc_ids[qualifies]))
            scores = np.concatenate((self.scores, scores[qualifies]))
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


class Shard:
    """Posting lists for a subset of documents, scored using the corpus-wide ``mean_length``."""

    def __init__(
        self,
        documents: pa.Table,
        lexicon: pa.Table,
        postings: pa.Table,
        scorer: Bm25,
        mean_length: float,
    ):
        self._doc_ids, lengths = columns_to_numpy(documents, "doc_id", "length")
        self.terms, self._sizes = columns_to_numpy(lexicon, "term", "size")
        self._documents, term_freqs = columns_to_numpy(postings, "document", "count")
        self._impacts = scorer.impacts(
            term_freqs, (lengths / mean_length)[self._documents]
        )
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._starts)

        long_lists = np.flatnonzero(self._sizes * _LONG_LIST_RATIO >= len(lengths))
        self._row_of = np.full(len(self.terms), -1)
        self._row_of[long_lists] = np.arange(len(long_lists))
        num_blocks = -(-len(lengths) // DOCUMENTS_PER_BLOCK)
        dense_impacts = np.zeros((num_blocks, DOCUMENTS_PER_BLOCK, len(long_lists)))
        self._by_document = dense_impacts.reshape(
            num_blocks * DOCUMENTS_PER_BLOCK, len(long_lists)
        )
        posting_indices = concat_ranges(
            self._starts[long_lists], self._sizes[long_lists]
        )
        coords = self._documents[posting_indices], sizes_to_run_ids(
            self._sizes[long_lists]
        )
        self._by_document[coords] = self._impacts[posting_indices]
        self._block_max = dense_impacts.max(axis=1).T.copy()

    def search(
        self, term_indices: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Pass every possible top-k document to ``collector`` and return the number fully scored.

        ``term_indices`` identifies the query's posting lists, ordered by ascending ``weights``.
        """
        rows = self._row_of[term_indices]
        bounds = weights * self._list_max[term_indices]
        if bounds.sum() < collector.threshold:
            return 0
        is_deferred = (rows >= 0) & (
            (bounds * (rows >= 0)).cumsum() < collector.threshold
        )
        rows = rows[is_deferred]
        deferred_weights = weights[is_deferred]
        essential_lists = term_indices[~is_deferred]

        sizes = self._sizes[essential_lists]
        posting_indices = concat_ranges(self._starts[essential_lists], sizes)
        term_scores = self._impacts.take(posting_indices) * weights[
            ~is_deferred
        ].repeat(sizes)
        partial_scores = np.bincount(
            self._documents.take(posting_indices), term_scores, len(self._doc_ids)
        )
        pivots = np.flatnonzero(
            (partial_scores > 0)
            & (partial_scores >= collector.threshold - bounds[is_deferred].sum())
        )

        pivot_bounds = (
            partial_scores[pivots]
            + (deferred_weights @ self._block_max[rows])[pivots // DOCUMENTS_PER_BLOCK]
        )
        candidates = np.flatnonzero(pivot_bounds >= collector.threshold)
        candidates = candidates[np.argsort(-pivot_bounds[candidates])]
        num_scored, batch_size = 0, 2 * collector.k
        while len(candidates):
            batch = pivots[candidates[:batch_size]]
            remaining = candidates[batch_size:]
            collector.offer(
                self._doc_ids[batch],
                partial_scores[batch]
                + self._by_document[batch][:, rows] @ deferred_weights,
            )
            candidates = remaining[pivot_bounds[remaining] >= collector.threshold]
            num_scored = num_scored + len(batch)
            batch_size = 4 * batch_size
        return num_scored
