"""Corpus-wide removal of near-duplicate lines using an exact set similarity join.

Lines with identical token sets are deduplicated, keeping the first. The rest are joined on their
rarest tokens, pruned by the filters in ``prefixes``, and verified on their full token sets. One
match with an earlier line is enough to mark a duplicate, so each line first checks only its top
few candidates. Unmatched lines then fetch more from the posting lists they have not exhausted.
A line is kept only after all of its candidates have been checked.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    columns_to_numpy,
    hash_int64,
    sizes_to_run_ids,
    concat_ranges,
)
from assayline.llm.blocks import BLOCK_SCHEMA, Buckets, Received, concat_and_promote
from assayline.llm.corpus import (
    Corpus,
    Keep,
    find_hot_keys,
    stored,
    join_doc_results,
    workspace,
)
from assayline.llm.prefixes import find_earlier_candidates, build_prefix_entries
from assayline.llm.sets import Sets, Similarity
from assayline.llm.vocabulary import WordCodes
from assayline.llm.words import CACHE_BATCH_SCALE, Words, rebatch
from assayline.operators.skew import lookup_join, never_broadcast

TEXT_BYTES_PER_BUCKET = 16 << 20
ENTRIES_PER_LANE = 2_000
# Caps the token filter sent to each task at 4 MB. Above this limit, all tokens are reindexed.
MAX_WANTED_TOKENS = 1 << 20
_QUOTA_GROWTH_FACTOR = 32

_LINE_KEY = ["doc_id", "line"]
_LINE_SCHEMA = "doc_id long, line int"
_LINE_ARROW_SCHEMA = pa.schema({"doc_id": pa.int64(), "line": pa.int32()})
_CANDIDATE_SCHEMA = f"{_LINE_SCHEMA}, other_doc long, other_line int, unfinished int"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class _Index:
    """Partitioning scheme for the inverted index of prefix entries.

    The posting lists of hot tokens (``crowded``) are salted across several shards (``lanes``).
    If ``wanted`` is set, only those tokens are indexed.
    """

    similarity: Similarity
    buckets: Buckets
    crowded: np.ndarray
    lanes: np.ndarray
    wanted: pd.Index | None = None

    def narrowed_to(self, tokens: DataFrame) -> "_Index":
        """Return an index restricted to ``tokens``, or this index if there are too many."""
        distinct_tokens = (
            tokens.distinct().limit(MAX_WANTED_TOKENS + 1).toArrow()["token"]
        )
        if len(distinct_tokens) > MAX_WANTED_TOKENS:
            return self
        return replace(self, wanted=pd.Index(np.asarray(distinct_tokens)))

    def lanes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of shards (consecutive buckets) for each token's posting list."""
        return np.append(self.lanes, 1)[pd.Index(self.crowded).get_indexer(tokens)]

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the lines by routing each prefix entry to one shard of its token."""
        for lines in rebatch(batches, "tokens"):
            entries = build_prefix_entries(lines, self.similarity, self.wanted)
            tokens, doc_ids, line_numbers = columns_to_numpy(
                entries, "token", *_LINE_KEY
            )
            partition_keys = hash_int64(tokens) // 2
            shard_counts = self.lanes_of(tokens)
            hot_rows = np.flatnonzero(shard_counts > 1)
            partition_keys[hot_rows] += (
                hash_int64(hash_int64(doc_ids[hot_rows]) + line_numbers[hot_rows])
                % shard_counts[hot_rows]
            )
            yield from self.buckets.scatter(
                "index", entries, partition_keys
            ).to_batches()

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit probes by replicating each prefix entry to every shard of its token."""
        for lines in rebatch(batches, "tokens", 1 / self.lanes.max(initial=1)):
            entries = build_prefix_entries(lines, self.similarity, self.wanted)
            shard_counts = self.lanes_of(np.asarray(entries["token"]))
            entries = entries.take(sizes_to_run_ids(shard_counts))
            partition_keys = hash_int64(
                np.asarray(entries["token"])
            ) // 2 + concat_ranges(0, shard_counts)
            yield from self.buckets.scatter(
                "probes", entries, partition_keys
            ).to_batches()

    def candidates(self, iteration: int, _: int, received: Received) -> pa.Table:
        """Return a bucket's candidate pairs, plus a row with the token of each unfinished search.

        In the first iteration, every entry searches its own shard. After that, only probes do.
        """
        num_indexed = received["index"].num_rows if "index" in received else 0
        entries = concat_and_promote([received[kind] for kind in sorted(received)])
        tokens = np.asarray(entries["token"])
        if iteration:
            has_probed_token = pd.Index(tokens).isin(tokens[num_indexed:])
            entries = entries.filter(has_probed_token)
            num_indexed = int(has_probed_token[:num_indexed].sum())
            tokens = tokens[has_probed_token]
        is_probe = np.arange(entries.num_rows) >= (num_indexed if iteration else 0)
        probe_rows, candidate_rows, unfinished_rows = find_earlier_candidates(
            entries,
            num_indexed,
            is_probe,
            self.similarity,
            _QUOTA_GROWTH_FACTOR**iteration,
        )
        if not iteration:
            unfinished_rows = np.union1d(
                unfinished_rows, np.flatnonzero(self.lanes_of(tokens) > 1)
            )
        is_unfinished = np.arange(len(probe_rows) + len(unfinished_rows)) >= len(
            probe_rows
        )
        line_keys = entries.select(_LINE_KEY).cast(_LINE_ARROW_SCHEMA)
        output_rows = np.concatenate((probe_rows, unfinished_rows))
        probe_keys = line_keys.take(output_rows)
        unfinished_tokens = pa.array(tokens[output_rows], mask=~is_unfinished)
        candidate_keys = line_keys.take(
            pa.array(
                np.concatenate((candidate_rows, unfinished_rows)), mask=is_unfinished
            )
        )
        column_names = [*_LINE_KEY, "other_doc", "other_line", "unfinished"]
        return pa.table(
            [*probe_keys.columns, *candidate_keys.columns, unfinished_tokens],
            column_names,
        )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` without near-duplicates of earlier corpus lines.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Two lines match if
    their word sets, with A-Z lowercased, have a Jaccard similarity of at least ``threshold``.
    Matching uses the original input, so a removed line can still cause later ones to be removed.
    Blank lines are kept. ``n_lines`` counts all input lines, and ``removed_lines`` holds the
    zero-based indices of the ``n_removed`` dropped lines.

    See ``Corpus`` for null and duplicate handling, except that null text stays null and has no
    lines.
    """
    return _apply_line_dedup(Corpus.of(docs), threshold).select(
        "doc_id",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def deduplicate_document_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_similar_lines``, preserving all other columns.

    Documents that become blank as a result are dropped.
    """
    return (
        _apply_line_dedup(Corpus.of(docs), threshold)
        .where(
            F.col("originals").isNotNull() | F.col("text").eqNullSafe(F.col("row.text"))
        )
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _apply_line_dedup(corpus: Corpus, threshold: float) -> DataFrame:
    """Return each ``row`` with its ``lines``, ``removed_lines`` indices and remaining ``text``."""
    originals_df = _find_original_lines(corpus, Similarity.at_least(threshold))
    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    duplicate_or_blank = F.array_except(
        line_numbers, F.coalesce("originals", F.array())
    )
    removed_line_numbers = F.filter(
        duplicate_or_blank, lambda i: lines[i].rlike(_NON_WHITESPACE_PATTERN)
    )
    retained_lines = F.transform(
        F.array_except(line_numbers, "removed_lines"), lambda i: lines[i]
    )
    return (
        join_doc_results(
            corpus.rows.select("doc_id", F.struct("*").alias("row")), originals_df
        )
        # Referencing this column twice stops Spark from inlining it and re-splitting per line.
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("removed_lines", F.coalesce(removed_line_numbers, F.array()))
        .withColumn(
            "text",
            F.when(F.size("removed_lines") == 0, F.col("row.text")).otherwise(
                F.array_join(retained_lines, "\n")
            ),
        )
    )


def _find_original_lines(corpus: Corpus, similarity: Similarity) -> DataFrame:
    """Return the indices of lines with no earlier match, for each document that has any."""
    codes = corpus.spark.sparkContext.broadcast(WordCodes.of(corpus))
    with workspace(corpus.spark, plain=True) as checkpoint:
        lines_df = corpus.texts.mapInArrow(
            partial(_build_token_sets, codes), f"{_LINE_SCHEMA}, tokens binary"
        )
        # Token sets are unique within a document, so doc_id alone determines the first occurrence.
        first_occurrence_aggs = [
            F.min("doc_id").alias("doc_id"),
            F.min_by("line", "doc_id").alias("line"),
        ]
        token_sets_df = checkpoint(
            lines_df.groupBy("tokens").agg(*first_occurrence_aggs)
        )
        codes.unpersist()
        buckets = Buckets.holding(corpus.bytes, TEXT_BYTES_PER_BUCKET, plain=True)
        index = _plan_index(token_sets_df, similarity, buckets)
        matched_dfs = _find_matched_lines(
            token_sets_df, index, corpus.in_few_files(checkpoint)
        )
        duplicates_df = reduce(DataFrame.unionByName, matched_dfs).toDF(
            "doc_id", "matched"
        )
        originals = F.array_except(F.collect_list("line"), F.collect_set("matched"))
        return corpus.in_few_files(stored)(
            token_sets_df.select(_LINE_KEY)
            .unionByName(duplicates_df, allowMissingColumns=True)
            # A document's lines are spread across partitions, so map-side aggregation won't help.
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(originals.alias("originals"))
            .where(F.size("originals") > 0)
        )


def _plan_index(
    token_sets_df: DataFrame, similarity: Similarity, buckets: Buckets
) -> _Index:
    def extract_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in rebatch(batches, "tokens"):
            yield pa.record_batch(
                {"key": np.asarray(build_prefix_entries(lines, similarity)["token"])}
            )

    hot_keys = find_hot_keys(
        token_sets_df,
        lambda sample_df: sample_df.mapInArrow(extract_prefix_tokens, "key int"),
    )
    shard_counts = np.ceil(np.asarray(hot_keys["estimate"]) / ENTRIES_PER_LANE).astype(
        np.int64
    )
    hot_tokens = np.asarray(hot_keys["key"], np.int32)
    return _Index(
        similarity, buckets, hot_tokens, np.minimum(shard_counts, buckets.count)
    )


def _find_matched_lines(
    token_sets_df: DataFrame, index: _Index, checkpoint: Keep
) -> Iterator[DataFrame]:
    """Yield the lines matched in each iteration until all searches are complete."""
    blocks_df = entries_df = token_sets_df.mapInArrow(index.file, BLOCK_SCHEMA)
    for iteration in count():
        candidate = F.when(F.isnull("unfinished"), F.struct("other_doc", "other_line"))
        candidates = F.array_sort(F.collect_set(candidate)).alias("partners")
        searches_df = checkpoint(
            index.buckets.gather(
                blocks_df, partial(index.candidates, iteration), _CANDIDATE_SCHEMA
            )
            .groupBy(_LINE_KEY)
            .agg(
                candidates,
                F.array_sort(F.collect_set("unfinished")).alias("unfinished"),
            )
        )
        pairs_df = searches_df.select(*_LINE_KEY, F.inline("partners"))
        active_keys_df = (
            searches_df.select(_LINE_KEY)
            .union(pairs_df.select("other_doc", "other_line"))
            .distinct()
        )
        active_sets_df = checkpoint(
            lookup_join(token_sets_df, active_keys_df, _LINE_KEY, "left_semi")
        )
        candidate_sets_df = active_sets_df.select(*_LINE_KEY, "tokens").toDF(
            "other_doc", "other_line", "other_tokens"
        )
        pairs_with_tokens_df = lookup_join(
            pairs_df, candidate_sets_df, ["other_doc", "other_line"]
        ).join(active_sets_df.hint("shuffle_hash"), _LINE_KEY)
        matched_df = checkpoint(
            pairs_with_tokens_df.mapInArrow(
                partial(_verify_candidates, index.similarity), _LINE_SCHEMA
            )
        )
        yield matched_df

        unfinished_df = searches_df.where(F.size("unfinished") > 0).drop("partners")
        pending_df = unfinished_df.join(
            never_broadcast(matched_df), _LINE_KEY, "left_anti"
        )
        probes_df = checkpoint(
            active_sets_df.join(never_broadcast(pending_df), _LINE_KEY)
        )
        if probes_df.isEmpty():
            return
        # Each iteration searches a subset of the previous posting lists, so reindex them only once.
        was_full_index = index.wanted is None
        index = index.narrowed_to(
            probes_df.select(F.explode("unfinished").alias("token"))
        )
        if was_full_index and index.wanted is not None:
            entries_df = checkpoint(token_sets_df.mapInArrow(index.file, BLOCK_SCHEMA))
        blocks_df = entries_df.unionByName(
            probes_df.drop("unfinished").mapInArrow(index.probe, BLOCK_SCHEMA)
        )


def _build_token_sets(
    codes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct token sets, with the line on which each first occurs."""
    for batch in rebatch(batches, "text", CACHE_BATCH_SCALE):
        lines = pc.split_pattern(batch["text"].combine_chunks(), "\n")
        lines_per_doc = np.asarray(lines.value_lengths())
        words = Words.of(lines.flatten())
        token_sets = Sets.of_codes(codes.value.encode(words), words.counts)
        columns = {
            "doc_id": np.repeat(np.asarray(batch["doc_id"]), lines_per_doc),
            "line": concat_ranges(0, lines_per_doc).astype(np.int32),
            "tokens": token_sets.to_compact(),
        }
        grouped = (
            pa.table(columns)
            .filter(token_sets.sizes > 0)
            .group_by(["doc_id", "tokens"], False)
        )
        first_occurrences = grouped.aggregate([("line", "min")]).rename_columns(
            {"line_min": "line"}
        )
        yield from first_occurrences.select([*columns]).to_batches()


def _verify_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        token_sets = Sets.from_compact(
            pa.chunked_array([pairs["tokens"], pairs["other_tokens"]])
        )
        left, right = np.arange(2 * pairs.num_rows).reshape(2, -1)
        max_differences = similarity.most_differences(
            token_sets.sizes[left] + token_sets.sizes[right]
        )
        yield pairs.select(_LINE_KEY).filter(
            token_sets.differences(left, right) <= max_differences
        )
