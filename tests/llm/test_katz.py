"""Test Katz backoff against a reference model that normalises by summing over the vocabulary."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from assayline.llm.katz import COUNT_SCALE, KatzModel, compute_good_turing_counts
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    split_on_whitespace,
    build_ngrams,
)

# Words never contain spaces, so these boundary tokens cannot collide with them.
BEGIN, END = " begin", " end"


def build_padded_ngrams(text: str | None, order: int) -> list[tuple]:
    return build_ngrams(
        [BEGIN] * (order - 1) + split_on_whitespace(lowercase_ascii(text)) + [END],
        order,
    )


def build_reference_model(texts, order: int):
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram for text in texts for ngram in build_padded_ngrams(text, order)
    ):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    counts_of_counts = [Counter() for _ in range(order)]
    for context, counts in counts_by_context.items():
        counts_of_counts[len(context)].update(counts.values())
    good_turing_counts = [
        compute_good_turing_counts([counts[r] for r in range(8)])
        for counts in counts_of_counts
    ]

    @cache
    def get_discounted_probs(context: tuple) -> dict[str, float]:
        counts = counts_by_context[context]
        discounted = {
            word: good_turing_counts[len(context)][n] / COUNT_SCALE if n <= 5 else n
            for word, n in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        return {word: value / total for word, value in discounted.items()}

    @cache
    def get_backoff_weight(context: tuple) -> float:
        lower_order_mass = (
            math.fsum(
                get_prob(context[1:], word) for word in get_discounted_probs(context)
            )
            if context
            else 0
        )
        return (1 - math.fsum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_prob(context: tuple, word: str) -> float:
        if word in get_discounted_probs(context):
            return get_discounted_probs(context)[word]
        return get_backoff_weight(context) * (
            get_prob(context[1:], word) if context else 1
        )

    return get_prob, counts_by_context[()]


def assert_scores_match(spark, texts: dict, order: int, path: str) -> None:
    training_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    KatzModel.fit(documents(spark, training_texts), path, order)
    scores = collect_by_doc_id(
        KatzModel.load(spark, path).score(documents(spark, texts))
    )
    get_prob, unigram_counts = build_reference_model(training_texts.values(), order)
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        ngrams = build_padded_ngrams(texts[doc_id], order)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(g[-1] in unigram_counts for g in ngrams),
        )
        base_score = sum(
            math.log10((unigram_counts[ngram[-1]] + 0.5) / smoothed_total)
            for ngram in ngrams
        )
        score = sum(math.log10(get_prob(ngram[:-1], ngram[-1])) for ngram in ngrams)
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_trigram_scores_match_reference_model(spark, texts, tmp_path):
    assert_scores_match(spark, texts, 3, str(tmp_path))


@pytest.mark.parametrize(
    "texts", [{1: "a b a", 4: "a c"}, {4: "nothing to learn from"}]
)
def test_unigram_scores_match_with_little_or_no_training_data(spark, texts, tmp_path):
    assert_scores_match(spark, texts, 1, str(tmp_path))


def test_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35, 200]
    total_discount = sum(
        counts_of_counts[r] * (r - discounted / COUNT_SCALE)
        for r, discounted in enumerate(compute_good_turing_counts(counts_of_counts))
    )
    assert total_discount == pytest.approx(counts_of_counts[1], rel=1e-4)


def test_bigram_model_outperforms_unigram_baseline_on_held_out_text(spark, tmp_path):
    rng = random.Random(1)

    def generate_sentence() -> str:
        start = rng.randrange(200)
        return " ".join(
            f"w{(start + step + (rng.random() < 0.1)) % 200}" for step in range(30)
        )

    model = KatzModel.fit(
        documents(spark, {n: generate_sentence() for n in range(300)}), str(tmp_path)
    )
    for row in model.score(
        documents(spark, {n: generate_sentence() for n in range(20)})
    ).collect():
        assert row.base_score < 0.6 * row.base_score < row.score < 0
