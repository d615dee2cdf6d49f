"""Test the toxicity classifier chain's accuracy on held-out documents."""

import random

import numpy as np
import pytest

from assayline.llm.linear import Presence
from assayline.llm.toxicity import ClassifierChain, TrainingConfig, fit_chain_models
from tests.llm.texts import collect_by_doc_id, documents, generate_words

LABEL_SCHEMA = "doc_id long, insult int, threat int, text string"


def test_detects_unseen_inflections_anywhere_in_text(spark):
    # The stems "grubl" and "zorch" are made up for this test and stand for insults and threats.
    rng, texts, labels = random.Random(0), {}, []
    for doc_id in range(900):
        words = generate_words(rng, 60)
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 7 == 0
        words += [f"Grubl{doc_id}!"] * is_insult + [f"zorch{doc_id}"] * is_threat
        texts[doc_id] = " ".join(words)
        labels.append(
            (
                doc_id,
                int(is_insult),
                None if doc_id % 11 == 0 else int(is_threat),
                "extra",
            )
        )
    texts[875] = "w1 " * 200_000 + texts[875]
    dirty_labels = [
        (None, 1, 1, None),
        (5000, 1, 1, None),
        (0, 0, None, None),
        (1, None, None, None),
    ]
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(labels[:600] + dirty_labels, LABEL_SCHEMA)

    chain = ClassifierChain.fit(
        docs_df, labels_df, ["insult", "threat"], TrainingConfig(max_examples=500)
    )
    for doc_id, row in collect_by_doc_id(chain.score(docs_df)).items():
        assert (row.p_insult > 0.5, row.p_threat > 0.5) == (
            doc_id % 5 == 0,
            doc_id % 7 == 0,
        )
    filtered_df = chain.drop(docs_df, ["insult", "threat"])
    assert filtered_df.columns == docs_df.columns
    assert collect_by_doc_id(filtered_df).keys() == {
        doc_id for doc_id in texts if doc_id % 5 and doc_id % 7
    }


@pytest.mark.parametrize("labels", [[], [(1, 0, None, None), (2, 0, None, None)]])
def test_all_scores_are_low_without_positive_examples(spark, texts, labels):
    docs_df = documents(spark, texts)
    chain = ClassifierChain.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), ["insult", "threat"]
    )
    scores = collect_by_doc_id(chain.score(docs_df))
    assert scores.keys() == texts.keys()
    assert all(
        0 <= row.p_insult < 0.05 and 0 <= row.p_threat < 0.05 for row in scores.values()
    )


def test_sparsely_labelled_category_learns_from_upstream_predictions():
    insult_labels = np.arange(2000) % 10 == 0
    positive_rows = np.flatnonzero(insult_labels)
    features = Presence(positive_rows, np.arange(len(positive_rows)) % 20, 2000, 20)
    toxic_labels = np.where(np.arange(2000) < 100, insult_labels, np.nan)
    upstream, downstream = fit_chain_models(
        features, [insult_labels.astype(float), toxic_labels], np.arange(2000) % 3
    )
    probabilities = downstream.predict(features, [upstream.predict(features, [])])
    assert not downstream.weights.any() and np.array_equal(
        probabilities > 0.5, insult_labels
    )


def test_downstream_model_does_not_rely_on_overfitted_upstream_model():
    labels = np.arange(2000) % 40 == 0
    positive_rows = np.flatnonzero(labels)
    features = Presence(
        positive_rows, np.arange(len(positive_rows)), 2000, len(positive_rows)
    )
    upstream, downstream = fit_chain_models(
        features, [labels.astype(float)] * 2, np.arange(2000) % 3
    )
    assert upstream.weights.all() and downstream.earlier_weights[0] <= 0
