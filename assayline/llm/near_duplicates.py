"""An exact Jaccard join of documents on word shingles, returned as connected components.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Documents that share a PartEnum signature form a candidate group. Groups with the same lowest
   id are merged, so near duplicates, which share hundreds of signatures, form only a few groups.
3. A bitmap filter clusters the group members into families. It separates documents that only
   share a passage, and never separates two similar documents.
4. Full shingle sets are recomputed for family members only, and used to verify each link.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    STRIDE,
    columns_to_numpy,
    hash_int64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_runs,
)
from assayline.llm.blocks import BLOCK_SCHEMA, Buckets, Received, sum_by_key
from assayline.llm.corpus import Corpus, find_hot_keys, stored, workspace
from assayline.llm.linking import Linker, LinkTest
from assayline.llm.partenum import compute_signatures
from assayline.llm.sets import Bitmaps, Sets, Similarity
from assayline.llm.words import Words, rebatch, window_hashes
from assayline.operators.skew import lookup_join

SIGNATURES_PER_BUCKET = 1 << 20
# Bits used to distinguish signatures within a bucket. A collision only adds a candidate.
_SIGNATURE_BITS = 40
# Multiplier on the allowed set difference when forming families. Documents just below the
# threshold then join a family immediately, and are compared only there instead of in every group.
_FAMILY_SLACK = 2

_PROFILE_SCHEMA = "doc_id long, size long, digest1 long, digest2 long, payload binary"
_MEMBER_SCHEMA = "leader long, doc_id long"


@dataclass(frozen=True)
class _Shingler:
    """Executor-side computations on shingles of ``width`` words."""

    width: int
    similarity: Similarity

    def sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, Sets]]:
        """Yield the document ids and shingle hash sets of each batch."""
        for batch in rebatch(batches, "text"):
            words = Words.of(batch["text"])
            # Zero-pad each text so that one shorter than the width becomes a single shingle.
            offsets = sizes_to_offsets(words.counts + self.width - 1)
            padded = np.zeros(offsets[-1], np.int64)
            padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
            counts = np.maximum(
                words.counts - self.width + 1, np.minimum(words.counts, 1)
            )
            shingles = window_hashes(padded, self.width)[
                concat_ranges(offsets[:-1], counts)
            ]
            yield np.asarray(batch["doc_id"]), Sets.of(shingles, counts)

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, 128-bit digest and bitmap of each shingle set."""
        for doc_ids, sets in self.sets(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": sets.sizes,
                    "digest1": sum_runs(sets.elements, sets.sizes),
                    "digest2": sum_runs(hash_int64(sets.elements * STRIDE), sets.sizes),
                    "payload": Bitmaps.of(sets, 2).to_column(),
                }
            )

    def whole_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size and elements of each shingle set."""
        for doc_ids, sets in self.sets(batches):
            columns = {
                "doc_id": doc_ids,
                "size": sets.sizes,
                "payload": sets.to_column(),
            }
            yield pa.record_batch(columns)

    def signed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one (``key``, ``doc_id``) row per signature."""
        for doc_ids, sets in self.sets(batches):
            set_indices, keys = compute_signatures(sets, self.similarity)
            yield pa.record_batch({"key": keys, "doc_id": doc_ids[set_indices]})

    def family_test(self, payloads: pa.ChunkedArray, sizes: np.ndarray) -> LinkTest:
        """Build a bitmap predicate with no false negatives and few false positives."""
        bitmaps = Bitmaps.from_column(payloads)

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_diffs = self.similarity.most_differences(sizes[left] + sizes[right])
            return bitmaps.least_differences(left, right) <= _FAMILY_SLACK * max_diffs

        return is_candidate

    def exact_test(self, payloads: pa.ChunkedArray, sizes: np.ndarray) -> LinkTest:
        """Build an exact similarity predicate over full shingle sets."""
        sets = Sets.from_column(payloads)
        bitmaps = Bitmaps.of(sets, 4)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_diffs = self.similarity.most_differences(sizes[left] + sizes[right])
            is_match = bitmaps.least_differences(left, right) <= max_diffs
            is_match[is_match] = (
                sets.differences(left[is_match], right[is_match]) <= max_diffs[is_match]
            )
            return is_match

        return is_similar


def near_duplicate_components(
    docs: DataFrame | Corpus, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's lowest id.

    Documents are linked, directly or transitively, if their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``threshold``. Words are split on ASCII
    whitespace, with A-Z lowercased. A shorter text is a single shingle, and a text without words
    has no shingles and no links. See ``Corpus`` for how irregular rows are handled.
    """
    corpus = Corpus.of(docs)
    similarity = Similarity.at_least(threshold)
    shingling = _Shingler(shingle_words, similarity)
    digest_cols = ["size", "digest1", "digest2"]
    with workspace(corpus.spark) as materialize:
        materialize_compact = corpus.in_few_files(materialize)
        profiles = materialize(
            corpus.texts.mapInArrow(shingling.profiles, _PROFILE_SCHEMA)
        )
        duplicate_digests = materialize_compact(
            profiles.where(F.col("size") > 0)
            .groupBy(digest_cols)
            .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        documents = materialize_compact(
            lookup_join(
                profiles.drop("payload"), duplicate_digests, digest_cols, "left"
            ).select(
                "doc_id", "size", F.coalesce("original", "doc_id").alias("original")
            )
        )
        duplicate_ids = documents.where(F.col("doc_id") != F.col("original")).select(
            "doc_id"
        )
        unique_texts = lookup_join(corpus.texts, duplicate_ids, ["doc_id"], "left_anti")
        num_shingles = documents.agg(F.sum("size")).first()[0] or 0
        groups = _build_candidate_groups(unique_texts, shingling, num_shingles)

        bitmaps = profiles.select("doc_id", "size", "payload")
        families = Linker(
            bitmaps, shingling.family_test, similarity, materialize_compact
        ).components(groups)
        candidate_texts = lookup_join(
            corpus.texts, families.select("doc_id"), ["doc_id"], "left_semi"
        )
        sets = materialize(
            candidate_texts.mapInArrow(shingling.whole_sets, bitmaps.schema)
        )
        linked = Linker(
            sets, shingling.exact_test, similarity, materialize_compact
        ).components(families)

        component_ids = linked.groupBy("leader").agg(
            F.min("doc_id").alias("component_id")
        )
        labels = lookup_join(
            linked.withColumnRenamed("doc_id", "original"), component_ids, ["leader"]
        )
        return stored(
            lookup_join(
                documents,
                materialize_compact(labels.drop("leader")),
                ["original"],
                "left",
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "original").alias("component_id"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate component, with all its columns."""
    corpus = Corpus.of(docs)
    components = near_duplicate_components(corpus, **options)
    return corpus.without(components.where(F.col("doc_id") != F.col("component_id")))


def _build_candidate_groups(
    texts: DataFrame, shingling: _Shingler, num_shingles: int
) -> DataFrame:
    """Return group memberships such that any two documents with a common signature share a group.

    Hot signatures are not shuffled to a bucket. One document with the signature is chosen as its
    leader up front, and each task assigns its own documents to that leader.
    """
    hot_keys = find_hot_keys(
        texts,
        lambda sample: sample.mapInArrow(shingling.signed, "key long, doc_id long"),
        F.min("doc_id").alias("leader"),
    )
    # Each set emits about two signatures per allowed difference, for each of two bands.
    expected_signatures = (
        4 * (shingling.similarity.largest_partner(num_shingles) - num_shingles)
        + num_shingles // 8
    )
    buckets = Buckets.holding(expected_signatures, SIGNATURES_PER_BUCKET)
    blocks = texts.mapInArrow(
        partial(_scatter_signatures, shingling, hot_keys, buckets), BLOCK_SCHEMA
    )
    return buckets.gather(blocks, _group_by_signature, _MEMBER_SCHEMA).distinct()


def _scatter_signatures(
    shingling: _Shingler,
    crowded: pa.Table,
    buckets: Buckets,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hot_key_index = pd.Index(np.asarray(crowded["key"], np.int64))
    for signatures in shingling.signed(batches):
        keys, doc_ids = columns_to_numpy(signatures, "key", "doc_id")
        positions = hot_key_index.get_indexer(keys)
        is_hot = positions >= 0
        hot_members = {
            "leader": crowded["leader"].take(positions[is_hot]),
            "doc_id": doc_ids[is_hot],
        }
        members = sum_by_key(pa.table(hot_members), ["leader", "doc_id"])
        doc_hashes = hash_int64(np.asarray(members["doc_id"]))
        yield from buckets.scatter("members", members, doc_hashes).to_batches()

        keys, doc_ids = keys[~is_hot], doc_ids[~is_hot]
        records = pa.table({"key": keys >> (63 - _SIGNATURE_BITS), "doc_id": doc_ids})
        yield from buckets.scatter("signatures", records, keys, ["doc_id"]).to_batches()


def _group_by_signature(_: int, received: Received) -> pa.Table:
    members = [received["members"]] if "members" in received else []
    if "signatures" in received:
        keys, doc_ids = columns_to_numpy(received["signatures"], "key", "doc_id")
        order = np.argsort(keys)
        doc_ids = doc_ids[order]
        starts = find_run_starts(keys[order])
        sizes = np.diff(starts, append=len(keys))
        leaders = np.minimum.reduceat(doc_ids, starts)
        starts = starts[sizes > 1]
        leaders = leaders[sizes > 1]
        sizes = sizes[sizes > 1]
        candidates = {
            "leader": np.repeat(leaders, sizes),
            "doc_id": doc_ids[concat_ranges(starts, sizes)],
        }
        members.append(sum_by_key(pa.table(candidates), ["leader", "doc_id"]))
    return pa.concat_tables(members)
