"""Exact substring deduplication across documents using super-k-mer partitioning.

A window's minimiser is its short word n-gram with the lowest hash. Identical windows have the same
minimiser, so they go to the same bucket. Consecutive windows usually share a minimiser and are
shuffled as a single substring rather than one per window (Deorowicz et al., 2015). Each bucket
sorts its windows and compares them word by word, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    columns_to_numpy,
    hash_int64,
    sizes_to_offsets,
    sizes_to_run_ids,
    find_run_starts,
)
from assayline.llm.blocks import BLOCK_SCHEMA, Buckets, Received
from assayline.llm.corpus import Corpus, find_hot_keys, stored, join_doc_results
from assayline.llm.words import Words, rebatch, window_hashes, window_starts

# Each bucket receives about three times this many bytes because adjacent substrings overlap.
TEXT_BYTES_PER_BUCKET = 3 << 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPAN_SCHEMA = "doc_id long, start int, end int"


@dataclass(frozen=True)
class _MinimiserPartitioner:
    """Assigns each window a partition key based on its minimiser.

    Windows whose minimiser is a hot key (listed in ``crowded``) use their full hash instead. This
    avoids skew from common phrases while still sending identical windows to the same bucket.
    """

    window: int
    crowded: np.ndarray

    def runs(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, text index, start and word count of each run of same-key windows."""
        hashes = words.hashes()
        minimiser_width = max(1, self.window // 3)
        starts, windows_per_text = window_starts(words.counts, self.window)
        min_hashes = window_hashes(hashes, minimiser_width)
        for _ in range(self.window - minimiser_width):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        keys = min_hashes[starts]
        text_indices = sizes_to_run_ids(windows_per_text)
        if (is_hot_key := pd.Index(keys).isin(self.crowded)).any():
            keys[is_hot_key] = window_hashes(hashes, self.window)[starts[is_hot_key]]
        run_starts = find_run_starts(keys, text_indices)
        sizes = np.diff(run_starts, append=len(keys)) + self.window - 1
        return keys[run_starts], text_indices[run_starts], starts[run_starts], sizes


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a lower ID.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and
    repeats within one document are retained. Returns each ``doc_id`` with its ``n_words``,
    ``n_removed``, the ``kept`` word spans (``start``, exclusive ``end``), and the remaining words
    joined by spaces as ``text``. Invalid rows are handled as described in ``Corpus``.
    """
    corpus = Corpus.of(docs)
    base_partitioner = _MinimiserPartitioner(window, np.empty(0, np.int64))
    hot_keys = find_hot_keys(
        corpus.texts,
        lambda sample: sample.mapInArrow(
            partial(_emit_minimiser_keys, base_partitioner), "key long"
        ),
    )
    partitioner = _MinimiserPartitioner(window, np.asarray(hot_keys["key"], np.int64))
    buckets = Buckets.holding(corpus.bytes, TEXT_BYTES_PER_BUCKET)
    # Map-side deduplication depends on batch contents, so sort to keep task retries deterministic.
    sorted_texts = corpus.texts.sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(
        partial(_scatter_substrings, partitioner, buckets), BLOCK_SCHEMA
    )
    duplicate_spans = stored(
        buckets.gather(blocks, partial(_find_repeated_spans, window), _SPAN_SCHEMA)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    def extract_span_text(span: Column) -> Column:
        return F.array_join(
            F.slice("words", span.start + 1, span.end - span.start), " "
        )

    n_kept = F.aggregate(
        "kept", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        join_doc_results(corpus.texts, duplicate_spans)
        .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        .withColumn("kept", _find_gaps(F.coalesce("spans", F.array()), F.size("words")))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            (F.size("words") - n_kept).cast("long").alias("n_removed"),
            "kept",
            F.array_join(F.transform("kept", extract_span_text), " ").alias("text"),
        )
    )


def _find_gaps(spans: Column, size: Column) -> Column:
    """Return the gaps in [0, ``size``) around sorted ``spans``, which may overlap but not nest."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], size),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap.start < gap.end)


def _emit_minimiser_keys(
    minimisers: _MinimiserPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        keys, *_ = minimisers.runs(Words.of(batch["text"], lower=False))
        yield pa.record_batch({"key": keys})


def _scatter_substrings(
    minimisers: _MinimiserPartitioner,
    buckets: Buckets,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition each text's substrings into buckets. Input must be sorted by ``doc_id``."""
    recent_duplicates = pa.array([], pa.binary())
    for batch in rebatch(batches, "text"):
        words = Words.of(batch["text"], lower=False)
        keys, text_indices, word_offsets, sizes = minimisers.runs(words)
        doc_ids = np.asarray(batch["doc_id"])[text_indices]
        passages = words.passages(word_offsets, sizes)
        starts = word_offsets - sizes_to_offsets(words.counts)[text_indices]
        spans = _build_span_table(doc_ids, starts, starts + sizes)

        # A substring seen in an earlier document of this task is a duplicate and adds no new
        # matches. Shuffle only its span, so that heavily duplicated text cannot skew a bucket.
        is_duplicate = doc_ids > _min_doc_id_per_class(
            passages.dictionary_encode().indices, doc_ids
        )
        is_duplicate |= np.asarray(pc.is_in(passages, recent_duplicates))
        recent_duplicates = passages.filter(is_duplicate).unique()
        records = spans.drop_columns("end").append_column("passage", passages)
        records = records.filter(~is_duplicate)
        keys = keys[~is_duplicate]
        yield from buckets.scatter("open", records, keys).to_batches()
        arbitrary_keys = np.repeat(hash_int64(doc_ids[:1]), is_duplicate.sum())
        yield from buckets.scatter(
            "repeats", spans.filter(is_duplicate), arbitrary_keys
        ).to_batches()


def _find_repeated_spans(window: int, _: int, received: Received) -> pa.Table:
    span_tables = [received["repeats"]] if "repeats" in received else []
    if "open" in received:
        doc_ids, offsets = columns_to_numpy(received["open"], "doc_id", "start")
        passages = received.pop("open")["passage"].combine_chunks().view(pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(passages))
        word_counts = np.asarray(words.value_lengths())
        starts, windows_per_passage = window_starts(word_counts, window)
        passage_indices = sizes_to_run_ids(windows_per_passage)
        word_ids = np.asarray(words.flatten().dictionary_encode().indices)
        class_ids = factorize_windows(word_ids, starts, window)
        is_duplicate = doc_ids[passage_indices] > _min_doc_id_per_class(
            class_ids, doc_ids[passage_indices]
        )

        starts = starts[is_duplicate]
        passage_indices = passage_indices[is_duplicate]
        run_starts = find_run_starts(starts - np.arange(len(starts)), passage_indices)
        sizes = np.diff(run_starts, append=len(starts)) + window - 1
        passage_indices = passage_indices[run_starts]
        starts = (
            starts[run_starts]
            - sizes_to_offsets(word_counts)[passage_indices]
            + offsets[passage_indices]
        )
        span_tables.append(
            _build_span_table(doc_ids[passage_indices], starts, starts + sizes)
        )
    return pa.concat_tables(span_tables)


def factorize_windows(
    word_ids: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Assign the window of ``word_ids`` at each start a class ID shared only by identical windows.

    Windows are grouped by sorting on their hash. A hash collision triggers a retry with a new seed.
    """
    for seed in count():
        hashes = window_hashes(hash_int64(word_ids + np.int64(seed << 32)), window)[
            starts
        ]
        order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        class_ids = np.empty_like(order)
        class_ids[order] = np.repeat(
            order[run_starts], np.diff(run_starts, append=len(order))
        )
        candidate_indices = np.flatnonzero(class_ids != np.arange(len(class_ids)))
        candidate_starts, canonical_starts = (
            starts[candidate_indices],
            starts[class_ids[candidate_indices]],
        )
        if all(
            np.array_equal(
                word_ids[candidate_starts + i], word_ids[canonical_starts + i]
            )
            for i in range(window)
        ):
            return class_ids


def _min_doc_id_per_class(
    class_ids: np.ndarray | pa.Array, doc_ids: np.ndarray
) -> np.ndarray:
    class_ids = np.asarray(class_ids)
    min_doc_ids = np.full(len(class_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return min_doc_ids[class_ids]


def _build_span_table(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )
