"""Exact batch BM25 search over a sharded inverted index.

Each shard finds its top-k documents with block-max WAND. Term weights use corpus-wide statistics,
so scores are comparable across shards and the merged result matches that of a single index.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import columns_to_numpy, sizes_to_offsets, sizes_to_run_ids
from assayline.llm.blocks import pack, unpack
from assayline.llm.corpus import Corpus, Keep, stored, wide_row_settings, workspace
from assayline.llm.sets import Sets
from assayline.llm.wand import (
    Bm25,
    Shard,
    TopKCollector,
    build_inverted_index,
    find_term_indices,
)
from assayline.llm.words import ALPHANUMERIC, Words, rebatch
from assayline.operators.ordered import top_n_per_group

# Queries are broadcast in blocks of this many terms, exceeded by at most one batch of texts.
TERMS_PER_QUERY_BLOCK = 1 << 20
# One in this many shards is searched first to set initial score thresholds for the rest.
SCOUTS_ONE_IN = 16

_SHARD_SCHEMA = "shard long, n_documents long, n_words long, documents binary, lexicon binary, postings binary"
_HIT_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class _QueryBlock:
    """Queries encoded as runs of indices into ``terms``, with a minimum hit score per query."""

    ids: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one row per shard, which can be saved, reloaded and appended to.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "SearchIndex":
        """Index all words of all documents without a shuffle. See ``Corpus`` for invalid rows."""
        return cls(
            stored(Corpus.of(docs).texts.mapInArrow(_build_shards, _SHARD_SCHEMA))
        )

    def search(
        self, queries: DataFrame, k: int = 10, ranking: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the top ``k`` documents per query (``query_id``, ``text``), with 1-based ``rank``.

        Each distinct query term counts once. A document must match at least one term, so an empty
        query or index returns no rows. Ties are broken by ascending ``doc_id``. Invalid query rows
        are handled in the same way as documents in ``Corpus``.
        """
        spark = self.shards.sparkSession
        num_documents, num_words = self.shards.agg(
            F.sum("n_documents"), F.sum("n_words")
        ).first()
        mean_length = num_words / num_documents if num_words else 1.0
        texts = Corpus.of(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        ).texts
        with workspace(spark) as materialize:
            hit_dfs = [spark.createDataFrame(_build_hit_table([], []))]
            for rows in _iter_query_blocks(
                materialize(texts.mapInArrow(_extract_query_terms, "terms binary"))
            ):
                block = self._weighed(rows, ranking, num_documents or 0)
                hit_dfs.append(
                    self._search_block(block, k, ranking, mean_length, materialize)
                )
            top_hits = _select_top_hits(reduce(DataFrame.unionByName, hit_dfs), k)
            return stored(
                top_hits.select(
                    "query_id", F.col("place").alias("rank"), "doc_id", "score"
                )
            )

    def _weighed(self, rows: pa.Table, ranking: Bm25, documents: int) -> _QueryBlock:
        """Weight terms by corpus-wide document frequency and sort each query's terms by weight."""
        term_sets = Sets.from_column(rows["terms"])
        terms, term_indices = np.unique(term_sets.elements, return_inverse=True)
        broadcast_terms = self.shards.sparkSession.sparkContext.broadcast(terms)
        partial_counts = self.shards.select("lexicon").mapInArrow(
            partial(_count_document_frequencies, broadcast_terms),
            "term long, documents long",
        )
        with wide_row_settings(self.shards.sparkSession):
            totals = (
                partial_counts.groupBy("term")
                .agg(F.sum("documents").alias("documents"))
                .toArrow()
            )
        broadcast_terms.unpersist()
        doc_freqs = np.zeros(len(terms), np.int64)
        doc_freqs[np.asarray(totals["term"], np.int64)] = np.asarray(
            totals["documents"]
        )
        weights = ranking.weights(doc_freqs, documents)
        term_indices = term_indices[
            np.lexsort((weights[term_indices], sizes_to_run_ids(term_sets.sizes)))
        ]
        query_ids = np.asarray(rows["query_id"])
        return _QueryBlock(
            query_ids,
            term_sets.sizes,
            term_indices,
            terms,
            weights,
            np.zeros(len(query_ids)),
        )

    def _search_block(
        self,
        block: _QueryBlock,
        k: int,
        ranking: Bm25,
        mean_length: float,
        materialize: Keep,
    ) -> DataFrame:
        def search_shards(shards: DataFrame, queries: _QueryBlock) -> DataFrame:
            broadcast_queries = shards.sparkSession.sparkContext.broadcast(queries)
            hits = materialize(
                shards.mapInArrow(
                    partial(_search, broadcast_queries, k, ranking, mean_length),
                    _HIT_SCHEMA,
                )
            )
            broadcast_queries.unpersist()
            return hits

        is_sampled = F.pmod(F.xxhash64("shard"), F.lit(SCOUTS_ONE_IN)) == 0
        sample_hits = search_shards(self.shards.filter(is_sampled), block)
        kth_hits = _select_top_hits(sample_hits, k).filter(F.col("place") == k)
        kth_scores = dict(kth_hits.select("query_id", "score").collect())
        min_scores = np.array(
            [kth_scores.get(query_id, 0.0) for query_id in block.ids.tolist()]
        )
        remaining_hits = search_shards(
            self.shards.filter(~is_sampled), replace(block, floors=min_scores)
        )
        return sample_hits.unionByName(remaining_hits)


def _select_top_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, ["query_id"], [F.desc("score"), "doc_id"], k)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", 2):
        words = Words.of(batch["text"], ALPHANUMERIC)
        lexicon, postings = build_inverted_index(words.hashes(), words.counts)
        shard = {
            "shard": batch["doc_id"][0].as_py(),
            "n_documents": batch.num_rows,
            "n_words": len(words.starts),
            "documents": pack(
                pa.table({"doc_id": batch["doc_id"], "length": words.counts})
            ),
            "lexicon": pack(lexicon, ["term"]),
            "postings": pack(postings),
        }
        yield pa.RecordBatch.from_pylist([shard])


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        words = Words.of(batch["text"], ALPHANUMERIC)
        terms = Sets.of(words.hashes(), words.counts).to_column()
        block = pack(pa.table({"query_id": batch["doc_id"], "terms": terms}))
        yield pa.record_batch({"terms": [block]})


def _iter_query_blocks(batches: DataFrame) -> Iterator[pa.Table]:
    """Fetch queries to the driver one partition at a time and yield size-bounded blocks."""
    buffered = []
    for (batch,) in batches.toLocalIterator():
        buffered.append(unpack(pa.scalar(bytes(batch))))
        if sum(table.nbytes for table in buffered) >= 8 * TERMS_PER_QUERY_BLOCK:
            yield pa.concat_tables(buffered)
            buffered = []
    if buffered:
        yield pa.concat_tables(buffered)


def _count_document_frequencies(
    terms: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(terms.value), np.int64)
    for batch in batches:
        for lexicon in map(unpack, batch["lexicon"]):
            shard_terms, posting_counts = columns_to_numpy(lexicon, "term", "size")
            lexicon_indices = find_term_indices(shard_terms, terms.value)
            doc_freqs[lexicon_indices >= 0] += posting_counts[
                lexicon_indices[lexicon_indices >= 0]
            ]
    matched_indices = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"term": matched_indices, "documents": doc_freqs[matched_indices]}
    )


def _search(
    queries: Broadcast,
    k: int,
    ranking: Bm25,
    mean_length: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block = queries.value
    offsets = sizes_to_offsets(block.sizes).tolist()
    collectors = [TopKCollector(k, min_score) for min_score in block.floors]
    for batch in batches:
        for packed_tables in zip(
            batch["documents"], batch["lexicon"], batch["postings"]
        ):
            shard = Shard(*map(unpack, packed_tables), ranking, mean_length)
            lexicon_indices = find_term_indices(shard.terms, block.terms)
            for collector, start, end in zip(collectors, offsets, offsets[1:]):
                term_indices = block.places[start:end]
                term_indices = term_indices[lexicon_indices[term_indices] >= 0]
                shard.search(
                    lexicon_indices[term_indices],
                    block.weights[term_indices],
                    collector,
                )
    yield from _build_hit_table(block.ids, collectors).to_batches()


def _build_hit_table(
    query_ids: np.ndarray, collectors: list[TopKCollector]
) -> pa.Table:
    return pa.table(
        {
            "query_id": np.repeat(
                np.array(query_ids, int),
                [len(collector.doc_ids) for collector in collectors],
            ),
            "doc_id": np.concatenate(
                [np.empty(0, int), *(collector.doc_ids for collector in collectors)]
            ),
            "score": np.concatenate(
                [np.empty(0), *(collector.scores for collector in collectors)]
            ),
        }
    )
