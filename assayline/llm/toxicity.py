"""Multi-label toxicity scoring with a classifier chain (Read, 2011).

Each category has a linear model whose inputs are a document's selected features and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
models rely on them only to the extent that they generalise to unseen documents.

A term is a word or a short byte prefix that acts as its stem. Features are binary and indicate
that a term is present or reaches a frequency threshold, since some words are only toxic when
frequent. The selected features (``markers``) are those significantly overrepresented in at least
one category.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    from_binary,
    hash_int64,
    sizes_to_run_ids,
    stable_argsort,
    to_binary,
)
from assayline.llm.corpus import Corpus, stored, wide_row_settings, workspace
from assayline.llm.linear import LinearModel, Presence
from assayline.llm.words import ALPHANUMERIC, Words, rebatch
from assayline.operators.skew import lookup_join

_STEM_BYTES = range(4, 9)
# Term frequency levels as (minimum count, minimum fraction of the text's words). A feature is
# encoded as the term hash with the level index in the two lowest bits.
_GRADES = ((1, 0), (1, 0.005), (2, 0.003), (3, 0.002))
_TERM_MASK = ~3
# High enough that few of a million features reach it by chance.
_MIN_Z_SCORE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on a chain's training data; scoring always covers every document.

    Up to ``max_examples`` labelled documents are sampled by id hash and used to select up to
    ``max_markers`` features. Examples are then taken in the same order up to a total of
    ``max_entries`` nonzero feature entries, which bounds memory use during fitting.
    """

    folds: int = 3
    max_examples: int = 30_000
    max_markers: int = 50_000
    max_entries: int = 4_000_000


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, over the sorted feature hashes in ``markers``."""

    categories: tuple[str, ...]
    markers: np.ndarray
    models: tuple[LinearModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame | Corpus,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "ClassifierChain":
        """Fit the chain on ``labels``, which has a ``doc_id`` and a 0/1 column for each category.

        A null label excludes the document from that category only. Duplicate labels resolve to
        the maximum. Labels with no matching document are ignored. A category with no examples
        always scores near 0. Irregular documents are handled as described in ``Corpus``.
        """
        corpus = Corpus.of(docs)
        label_cols = [f"label{i}" for i in range(len(categories))]
        with workspace(corpus.spark) as materialize, wide_row_settings(corpus.spark):
            sampled_labels = materialize(
                _draw(
                    corpus,
                    labels,
                    dict(zip(label_cols, categories)),
                    config.max_examples,
                )
            )
            examples = materialize(
                lookup_join(corpus.texts, sampled_labels, ["doc_id"])
            )
            markers = _select_features(examples, label_cols, config.max_markers)
            schema = examples.drop("text").schema.add("markers", "binary")
            encoded_df = materialize(
                examples.mapInArrow(partial(_encode_selected_features, markers), schema)
            )
            window = Window.partitionBy(F.lit(0)).orderBy(
                F.xxhash64("doc_id"), "doc_id"
            )
            running_entries = (
                F.sum(F.octet_length("markers") / 4).over(window).alias("entries")
            )
            training_ids = encoded_df.select("doc_id", running_entries).where(
                F.col("entries") <= config.max_entries
            )
            training_df = encoded_df.join(
                F.broadcast(training_ids), "doc_id", "left_semi"
            )
            table = training_df.toArrow().sort_by("doc_id")

        feature_indices, sizes = from_binary(table["markers"], np.int32)
        presence = Presence(
            sizes_to_run_ids(sizes), feature_indices, table.num_rows, len(markers)
        )
        fold_ids = hash_int64(np.asarray(table["doc_id"], np.int64)) % config.folds
        targets = [np.asarray(table[name], float) for name in label_cols]
        return cls(
            tuple(categories), markers, fit_chain_models(presence, targets, fold_ids)
        )

    def score(self, docs: DataFrame | Corpus) -> DataFrame:
        """Score each document's full text, returning ``doc_id`` and ``p_<category>`` columns."""
        schema = ", ".join(
            ["doc_id long", *(f"`p_{name}` double" for name in self.categories)]
        )
        return stored(Corpus.of(docs).texts.mapInArrow(self._score_batches, schema))

    def drop(
        self, docs: DataFrame | Corpus, categories: Sequence[str], threshold=0.5
    ) -> DataFrame:
        """Drop documents scoring above ``threshold`` in any of ``categories``; keep all columns."""
        corpus = Corpus.of(docs)
        is_harmful = reduce(
            Column.__or__, (F.col(f"`p_{name}`") > threshold for name in categories)
        )
        return corpus.without(self.score(corpus).where(is_harmful))

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for texts, presence in _iter_feature_presence(self.markers, batches):
            probs = []
            for model in self.models:
                probs.append(model.predict(presence, probs))
            names = ["doc_id", *(f"p_{name}" for name in self.categories)]
            yield pa.record_batch([np.asarray(texts["doc_id"]), *probs], names)


def fit_chain_models(
    presence: Presence, targets: Sequence[np.ndarray], fold_ids: np.ndarray
) -> tuple[LinearModel, ...]:
    """Fit one model per target (NaN if unlabelled), chaining out-of-fold predictions in order."""
    models, previous_probs = [], []

    def fit(labels: np.ndarray, mask: np.ndarray) -> LinearModel:
        subset = presence.of_documents(mask)
        labels = labels[mask]
        base_rate = labels.mean() if len(labels) else 0
        z_scores = _feature_z_score(
            subset.per_marker(labels),
            subset.per_marker(np.ones(subset.height)),
            base_rate,
        )
        is_significant = z_scores >= _MIN_Z_SCORE
        return LinearModel.fit(
            subset, [probs[mask] for probs in previous_probs], labels, is_significant
        )

    for labels in targets:
        has_label = ~np.isnan(labels)
        models.append(fit(labels, has_label))
        if len(models) < len(targets):
            out_of_fold_probs = np.zeros(presence.height)
            for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
                inputs = presence.of_documents(held_out), [
                    probs[held_out] for probs in previous_probs
                ]
                out_of_fold_probs[held_out] = fit(
                    labels, has_label & ~held_out
                ).predict(*inputs)
            previous_probs.append(out_of_fold_probs)
    return tuple(models)


def _feature_z_score(positives, total, base_rate: float):
    """Return the z-score of a feature's positive count against twice the baseline odds.

    Accepts both NumPy arrays and Spark columns.
    """
    doubled_odds_rate = 2 * base_rate / (1 + base_rate)
    return (positives - total * doubled_odds_rate) / (
        total * base_rate * (1 - base_rate) + 1e-9
    ) ** 0.5


def _draw(
    corpus: Corpus, labels: DataFrame, columns: dict[str, str], limit: int
) -> DataFrame:
    max_labels = (
        F.max(F.col(source).cast("double")).alias(name)
        for name, source in columns.items()
    )
    return (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(*max_labels)
        .dropna(how="all", subset=list(columns))
        .join(corpus.texts.select("doc_id").hint("merge"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def _extract_features(
    texts: pa.Table, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of document index and feature, limited to ``vocabulary`` if given."""
    words = Words.of(texts["text"], ALPHANUMERIC)
    word_to_doc = sizes_to_run_ids(words.counts)
    occurrences = []
    for stem_size in (0, *_STEM_BYTES):
        word_indices = np.flatnonzero(words.lengths > stem_size)
        lengths = np.full(len(word_indices), stem_size) if stem_size else words.lengths
        stems = replace(words, starts=words.starts[word_indices], lengths=lengths)
        terms = (stems.hashes() ^ stem_size << 2) & _TERM_MASK
        selected = ... if vocabulary is None else vocabulary.get_indexer(terms) >= 0
        occurrences.append((word_to_doc[word_indices[selected]], terms[selected]))

    doc_indices, terms = map(np.concatenate, zip(*occurrences))
    term_indices, terms = pd.factorize(terms)
    pairs, counts = np.unique(
        term_indices * texts.num_rows + doc_indices, return_counts=True
    )
    term_indices, doc_indices = np.divmod(pairs, texts.num_rows)
    freqs = counts / words.counts[doc_indices]
    levels, entries = np.nonzero(
        [(counts >= min_count) & (freqs >= min_freq) for min_count, min_freq in _GRADES]
    )
    return doc_indices[entries], terms[term_indices[entries]] | levels


def _iter_feature_presence(
    markers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, Presence]]:
    feature_lookup = pd.Index(markers)
    terms = pd.Index(np.unique(markers & _TERM_MASK))
    for texts in rebatch(batches, "text", 0.5):
        doc_indices, features = _extract_features(texts, terms)
        feature_indices = feature_lookup.get_indexer(features)
        matched = feature_indices >= 0
        yield texts, Presence(
            doc_indices[matched], feature_indices[matched], texts.num_rows, len(markers)
        )


def _encode_selected_features(
    markers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, presence in _iter_feature_presence(markers, batches):
        feature_indices = presence.markers[stable_argsort(presence.documents)].astype(
            np.int32
        )
        column = to_binary(
            feature_indices, np.bincount(presence.documents, minlength=texts.num_rows)
        )
        yield from texts.drop_columns("text").append_column(
            "markers", column
        ).to_batches()


def _count_features(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in rebatch(batches, "text", 0.5):
        doc_indices, doc_features = _extract_features(texts)
        codes, features = pd.factorize(doc_features)
        counts = {"feature": features}
        for name in names:
            labels = np.asarray(texts[name], float)[doc_indices]
            for kind, mask in (("positives", labels > 0), ("total", labels >= 0)):
                counts[f"{name}_{kind}"] = np.bincount(
                    codes[mask], minlength=len(features)
                )
        yield pa.record_batch(counts)


def _select_features(
    examples: DataFrame, names: Sequence[str], limit: int
) -> np.ndarray:
    base_rates = examples.agg(*map(F.avg, names)).first()
    count_cols = [f"{name}_{kind}" for name in names for kind in ("positives", "total")]
    schema = ", ".join(f"{name} long" for name in ["feature", *count_cols])
    z_scores = [
        _feature_z_score(
            F.sum(f"{name}_positives"), F.sum(f"{name}_total"), base_rate or 0
        )
        for name, base_rate in zip(names, base_rates)
    ]
    top_features = (
        examples.mapInArrow(partial(_count_features, names), schema)
        .groupBy("feature")
        .agg(F.array_max(F.array(*z_scores)).alias("strength"))
        .where(F.col("strength") >= _MIN_Z_SCORE)
        .orderBy(F.desc("strength"), "feature")
        .limit(limit)
    )
    return np.sort(np.asarray(top_features.toArrow()["feature"], np.int64))
