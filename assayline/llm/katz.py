"""Distributed training and scoring of a word n-gram model with Katz backoff (Katz, 1987).

The probability of an observed n-gram comes from its Good-Turing discounted count. Each context's
leftover probability mass is distributed over the words never observed after it, in proportion to
their lower-order probability. At the unigram level, it goes to a single out-of-vocabulary class.

Discounted counts are fixed-point values in units of ``1 / COUNT_SCALE``. Backoff weights therefore
use exact integer sums, and every distribution sums to 1 regardless of Spark's aggregation order.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
Rare n-grams are not pruned.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm import ngrams
from assayline.llm.arrays import columns_to_numpy, sizes_to_offsets, sum_runs
from assayline.llm.blocks import (
    BLOCK_SCHEMA,
    Buckets,
    Received,
    build_block_table,
    pack,
    unpack,
)
from assayline.llm.corpus import Corpus, stored, wide_row_settings, workspace
from assayline.llm.ngrams import BEGIN, NgramPartitioner, word_columns
from assayline.llm.vocabulary import WordCodes
from assayline.llm.words import Words, rebatch
from assayline.sources import storage

COUNT_SCALE = 1 << 16
# Following Katz, higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

TEXT_BYTES_PER_BUCKET = 6 << 20
TEXT_BYTES_PER_CHUNK = 5 << 20

# Sums stored per context: the raw counts of the n-grams that extend it, their discounted counts,
# and the discounted counts of the corresponding lower-order n-grams.
_CONTEXT_SUM_COLUMNS = ("total", "kept", "covered")
_TOTALS_SCHEMA = f"{BLOCK_SCHEMA}, sum long, having array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata and global statistics. ``discounted`` is indexed by ``[length - 1][count]``."""

    order: int
    buckets: int
    tokens: int
    vocabulary: int
    kept_by_words: int
    discounted: list[list[int]]

    def discount(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted n-gram counts, scaled by ``COUNT_SCALE``."""
        discounted = np.array(self.discounted[length - 1]).take(counts, mode="clip")
        return np.where(counts > MAX_DISCOUNTED_COUNT, counts * COUNT_SCALE, discounted)


def compute_good_turing_counts(count_freqs: Sequence[int]) -> list[int]:
    """Discount the counts from 0 to ``MAX_DISCOUNTED_COUNT`` and scale them by ``COUNT_SCALE``.

    ``count_freqs[r]`` is the number of n-grams with count ``r``. A count is left undiscounted if
    sparse data yields a discount factor outside (0, 1).
    """
    katz_correction = (
        (MAX_DISCOUNTED_COUNT + 1)
        * count_freqs[MAX_DISCOUNTED_COUNT + 1]
        / count_freqs[1]
        if count_freqs[1]
        else 1
    )
    discounted = [0]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        factor = 1
        if count_freqs[count] and katz_correction < 1:
            good_turing_ratio = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            )
            factor = (good_turing_ratio - katz_correction) / (1 - katz_correction)
        discounted.append(
            max(1, round(count * COUNT_SCALE * (factor if 0 < factor < 1 else 1)))
        )
    return discounted


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored at ``path``, in tables partitioned by kind and n-gram length."""

    spark: SparkSession
    path: str
    summary: ModelSummary
    codes: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame, path: str, order: int = 2) -> "KatzModel":
        """Count all n-grams in ``docs`` up to ``order`` words and save the model to a new folder.

        See ``Corpus`` for null and duplicate handling. If the corpus is empty, every token is
        out of vocabulary and has probability 1.
        """
        corpus = Corpus.of(docs)
        spark = corpus.spark
        model_buckets = Buckets.holding(corpus.bytes, TEXT_BYTES_PER_BUCKET)
        route = NgramPartitioner(model_buckets, model_buckets)
        vocabulary = WordCodes.of(corpus)
        codes = spark.sparkContext.broadcast(vocabulary)
        with wide_row_settings(spark):
            vocabulary_table = pa.table({"ranked": [vocabulary.ranked.tobytes()]})
            spark.createDataFrame(vocabulary_table).write.parquet(f"{path}/words")
            partial_counts_df = corpus.texts.mapInArrow(
                partial(_count_ngrams, route, codes, order), BLOCK_SCHEMA
            )
            totals_df = model_buckets.gather(
                partial_counts_df, _sum_counts, _TOTALS_SCHEMA, adding=["count"]
            )
            totals_df.write.partitionBy("kind").parquet(f"{path}/counts")
            counts_df = spark.read.schema(totals_df.schema).parquet(f"{path}/counts")
            model = cls(
                spark, path, _summarize(counts_df, order, model_buckets.count), codes
            )
            model._weigh_contexts().write.partitionBy("kind").parquet(
                f"{path}/contexts"
            )
        storage.write_text(
            spark, f"{path}/summary.json", json.dumps(asdict(model.summary))
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the model that ``fit`` saved to ``path``."""
        summary_json = storage.read_text(spark, f"{path}/summary.json")
        if summary_json is None:
            raise FileNotFoundError(f"There is no finished model at {path}.")
        vocabulary = WordCodes(
            np.frombuffer(spark.read.parquet(f"{path}/words").first()[0], np.int64)
        )
        return cls(
            spark,
            path,
            ModelSummary(**json.loads(summary_json)),
            spark.sparkContext.broadcast(vocabulary),
        )

    def score(self, docs: DataFrame, num_passes: int = 2) -> DataFrame:
        """Compute each document's ``score``, the log10 probability of its full text.

        ``n_tokens`` includes the end-of-text token, and ``n_known`` counts the tokens seen in
        training. ``base_score`` is a unigram baseline with add-0.5 smoothing. Documents are
        scored in ``num_passes`` sequential passes; more passes use less shuffle space but scan
        the model tables more often. See ``Corpus`` for null and duplicate handling.
        """
        corpus, summary = Corpus.of(docs), self.summary
        chunks = Buckets.holding(
            corpus.bytes + 16 * corpus.documents, TEXT_BYTES_PER_CHUNK
        )
        route = NgramPartitioner(self._homes, chunks)
        model_df = self._table("counts").unionByName(self._table("contexts"))
        chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(chunks.count))
        by_chunk = corpus.texts.withColumn("chunk", chunk_id).groupBy("chunk")
        codes = self.codes

        def score_chunks(encoded_df: DataFrame) -> DataFrame:
            requests_df = encoded_df.filter(F.col("kind") == "tokens").mapInArrow(
                partial(_request_token_ngrams, route, summary.order), BLOCK_SCHEMA
            )
            serve_lookups = partial(_serve_lookups, route, summary)
            responses_df = route.homes.gather(
                requests_df, serve_lookups, BLOCK_SCHEMA, model_df
            )
            return chunks.gather(
                responses_df,
                partial(_score_chunk, route, summary),
                _SCORE_SCHEMA,
                encoded_df,
            )

        with workspace(self.spark) as checkpoint:
            encoded_df = checkpoint(
                by_chunk.applyInArrow(
                    lambda table: _encode_chunk(codes, summary, table), BLOCK_SCHEMA
                )
            )
            num_passes = min(num_passes, chunks.count)
            pass_dfs = [
                encoded_df.filter(F.col("bucket") % num_passes == i)
                for i in range(num_passes)
            ]
            return reduce(
                DataFrame.unionByName,
                [stored(score_chunks(pass_df)) for pass_df in pass_dfs],
            )

    @property
    def _homes(self) -> Buckets:
        return Buckets.holding(self.summary.buckets, 1)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(f"{self.path}/{name}")

    def _weigh_contexts(self) -> DataFrame:
        """Look up each n-gram's (n - 1)-word suffix count and aggregate backoff sums by context."""
        model_buckets = self._homes
        summary = self.summary
        counts_df = self._table("counts")
        route = NgramPartitioner(model_buckets, model_buckets)
        higher_order_df = counts_df.filter(F.col("kind") != "counts1")
        lower_order_df = counts_df.filter(F.col("kind") != f"counts{summary.order}")
        requests_df = higher_order_df.mapInArrow(
            partial(_request_suffix_counts, route), BLOCK_SCHEMA
        )
        responses_df = model_buckets.gather(
            requests_df,
            partial(_serve_lookups, route, summary),
            BLOCK_SCHEMA,
            lower_order_df,
        )
        partial_sums_df = model_buckets.gather(
            responses_df,
            partial(_emit_context_partials, route, summary),
            BLOCK_SCHEMA,
            higher_order_df,
        )
        return model_buckets.gather(
            partial_sums_df, _sum_contexts, BLOCK_SCHEMA, adding=_CONTEXT_SUM_COLUMNS
        )


def _count_ngrams(
    route: NgramPartitioner,
    codes: Broadcast,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        words = Words.of(batch["text"])
        tokens = ngrams.add_boundary_tokens(
            codes.value.encode(words), words.counts, order
        )
        for grams, ngram_indices in ngrams.iter_ngrams_by_length(tokens, order):
            counts, is_target = np.bincount(ngram_indices), grams[-1] != BEGIN
            grams = [column[is_target] for column in grams]
            yield from route.send("counts", grams, count=counts[is_target]).to_batches()


def _sum_counts(bucket: int, received: Received) -> pa.Table:
    rows, sums, count_freqs = [], [], []
    for kind, records in received.items():
        totals, block = ngrams.sum_and_pack(records, records.num_columns - 1)
        counts = np.asarray(totals["count"])
        rows.append((bucket, kind, block))
        sums.append(counts.sum())
        overflow_bin = MAX_DISCOUNTED_COUNT + 2
        count_freqs.append(
            np.bincount(np.minimum(counts, overflow_bin), minlength=overflow_bin + 1)
        )
    return (
        build_block_table(*rows)
        .append_column("sum", [sums])
        .append_column("having", [count_freqs])
    )


def _summarize(counts_df: DataFrame, order: int, num_buckets: int) -> ModelSummary:
    count_bins = range(MAX_DISCOUNTED_COUNT + 3)
    stats_df = counts_df.groupBy("kind").agg(
        F.sum("sum"), *(F.sum(F.col("having")[r]) for r in count_bins)
    )
    stats_by_kind = {kind: values for kind, *values in stats_df.collect()}
    empty_stats = [0] * (1 + len(count_bins))
    stats_by_length = [
        stats_by_kind.get(f"counts{length}", empty_stats)
        for length in range(1, order + 1)
    ]
    discounted = [
        compute_good_turing_counts(count_freqs) for _, *count_freqs in stats_by_length
    ]
    num_tokens, *unigram_count_freqs = stats_by_length[0]
    leftover_mass = sum(
        unigram_count_freqs[count] * (count * COUNT_SCALE - retained)
        for count, retained in enumerate(discounted[0])
    )
    return ModelSummary(
        order,
        num_buckets,
        num_tokens,
        sum(unigram_count_freqs),
        num_tokens * COUNT_SCALE - leftover_mass,
        discounted,
    )


def _get_ngrams(counts: pa.Table) -> ngrams.Grams:
    return columns_to_numpy(counts, *word_columns(counts.num_columns - 1))


def _request_suffix_counts(
    route: NgramPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, block in zip(batch["bucket"].to_pylist(), batch["block"]):
            suffixes, _ = ngrams.distinct(_get_ngrams(unpack(block))[1:])
            yield from route.ask(bucket, suffixes).to_batches()


def _serve_lookups(
    route: NgramPartitioner, summary: ModelSummary, _: int, received: Received
) -> pa.Table:
    blocks = [build_block_table()]
    for length in range(1, summary.order + 1):
        if (requests := received.pop(f"ask{length}", None)) is None:
            continue
        values = ngrams.lookup_ngram_values(
            requests, length, received.pop(f"counts{length}", None), ["count"]
        )
        if length < summary.order:
            contexts = received.pop(f"contexts{length}", None)
            values |= ngrams.lookup_ngram_values(
                requests, length, contexts, _CONTEXT_SUM_COLUMNS
            )
        blocks.append(route.answer(requests, length, values))
    return pa.concat_tables(blocks)


def _emit_context_partials(
    route: NgramPartitioner, summary: ModelSummary, _: int, received: Received
) -> pa.Table:
    blocks = [build_block_table()]
    for length in range(2, summary.order + 1):
        if (table := received.pop(f"counts{length}", None)) is None:
            continue
        grams = _get_ngrams(table)
        counts = np.asarray(table["count"])
        suffixes, suffix_indices = ngrams.distinct(grams[1:])
        discounted_suffix_counts = summary.discount(
            length - 1, route.answers(received, suffixes)["count"]
        )
        contexts, context_indices = ngrams.distinct(grams[:-1])
        sums = {
            name: np.zeros(len(contexts[0]), np.int64) for name in _CONTEXT_SUM_COLUMNS
        }
        np.add.at(sums["total"], context_indices, counts)
        np.add.at(sums["kept"], context_indices, summary.discount(length, counts))
        np.add.at(
            sums["covered"], context_indices, discounted_suffix_counts[suffix_indices]
        )
        blocks.append(route.send("contexts", contexts, **sums))
    return pa.concat_tables(blocks)


def _sum_contexts(bucket: int, received: Received) -> pa.Table:
    rows = []
    for kind, records in received.items():
        _, block = ngrams.sum_and_pack(
            records, records.num_columns - len(_CONTEXT_SUM_COLUMNS)
        )
        rows.append((bucket, kind, block))
    return build_block_table(*rows)


def _encode_chunk(codes: Broadcast, summary: ModelSummary, texts: pa.Table) -> pa.Table:
    words = Words.of(texts["text"])
    chunk_id = texts["chunk"][0].as_py()
    tokens = ngrams.add_boundary_tokens(
        codes.value.encode(words), words.counts, summary.order
    )
    documents = pa.table({"doc_id": texts["doc_id"], "n_tokens": words.counts + 1})
    return build_block_table(
        (chunk_id, "documents", pack(documents)),
        (chunk_id, "tokens", pack(pa.table({"token": tokens}))),
    )


def _request_token_ngrams(
    route: NgramPartitioner, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, block in zip(batch["bucket"].to_pylist(), batch["block"]):
            for grams, _ in ngrams.iter_ngrams_by_length(
                np.asarray(unpack(block)["token"]), order
            ):
                yield from route.ask(chunk_id, grams).to_batches()


def _score_chunk(
    route: NgramPartitioner, summary: ModelSummary, _: int, received: Received
) -> pa.Table:
    tokens = np.asarray(received["tokens"]["token"])
    lookups_by_length = [
        (route.answers(received, grams), ngram_indices)
        for grams, ngram_indices in ngrams.iter_ngrams_by_length(tokens, summary.order)
    ]

    def lookup_values(name: str, length: int, end_positions: np.ndarray) -> np.ndarray:
        values, ngram_indices = lookups_by_length[length - 1]
        return values[name][ngram_indices[end_positions]]

    def get_context_mass(
        length: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and retained mass of the ``length``-word context before each token."""
        if length:
            total, retained_mass = (
                lookup_values(name, length, positions - 1) for name in ("total", "kept")
            )
        else:
            total, retained_mass = (
                np.full(len(positions), x)
                for x in (summary.tokens, summary.kept_by_words)
            )
        # If nothing was discounted, add a pseudocount to reserve mass for unseen words.
        return (
            total + (retained_mass == total * COUNT_SCALE)
        ) * COUNT_SCALE, retained_mass

    def compute_log_probs(length: int, positions: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding ``length - 1`` tokens."""
        counts, (total_mass, retained_mass) = lookup_values(
            "count", length, positions
        ), get_context_mass(length - 1, positions)
        log_probs = np.log10(
            np.where(
                counts, summary.discount(length, counts), total_mass - retained_mass
            )
            / total_mass
        )
        if length > 1:
            unseen_positions = positions[counts == 0]
            lower_order_mass, _ = get_context_mass(length - 2, unseen_positions)
            normalizer = (
                lower_order_mass
                - lookup_values("covered", length - 1, unseen_positions - 1)
            ) / lower_order_mass
            log_probs[counts == 0] += compute_log_probs(
                length - 1, unseen_positions
            ) - np.log10(normalizer)
        return log_probs

    doc_ids, n_tokens = columns_to_numpy(received["documents"], "doc_id", "n_tokens")
    target_positions = np.flatnonzero(tokens != BEGIN)
    doc_offsets = sizes_to_offsets(n_tokens)[:-1]
    unigram_counts = lookup_values("count", 1, target_positions)
    baseline_log_probs = np.log10(
        (unigram_counts + 0.5) / (summary.tokens + 0.5 * (summary.vocabulary + 1))
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "n_known": sum_runs(unigram_counts > 0, n_tokens),
            "base_score": np.add.reduceat(baseline_log_probs, doc_offsets),
            "score": np.add.reduceat(
                compute_log_probs(summary.order, target_positions), doc_offsets
            ),
        }
    )
