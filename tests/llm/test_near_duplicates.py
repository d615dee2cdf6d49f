"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.linking import connect_components
from assayline.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from assayline.llm.partenum import compute_signatures
from assayline.llm.sets import Sets, Similarity
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    split_on_whitespace,
    build_ngrams,
)


def compute_reference_components(
    texts: dict, width: int, percent: int
) -> dict[int, tuple[int, int]]:
    words_by_doc = {
        doc_id: split_on_whitespace(lowercase_ascii(text))
        for doc_id, text in texts.items()
    }
    shingles = {
        n: set(build_ngrams(words, min(width, len(words)) or 1))
        for n, words in words_by_doc.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, texts, width, percent):
    actual = collect_by_doc_id(
        near_duplicate_components(documents(spark, texts), width, percent / 100)
    )
    assert {n: row[1:] for n, row in actual.items()} == compute_reference_components(
        texts, width, percent
    )


def test_keeps_one_document_from_transitive_duplicate_chain(spark, as_if_huge_corpus):
    ids = random.Random(0).sample(range(40), 40)
    texts = {
        n: " ".join(f"w{4 * i + offset}" for offset in range(60))
        for i, n in enumerate(ids)
    }
    docs_df = documents(spark, texts | {50: None, 51: None})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_doc_id(
        deduplicated_df
    ).keys() == {0, 50, 51}


@settings(max_examples=1000, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([0.3, 0.8, 0.9, 1]),
    st.floats(0, 1),
    st.integers(0),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, threshold, split_ratio, seed
):
    similarity = Similarity.at_least(threshold)
    union = np.random.default_rng(seed).integers(
        1 << 63, size=similarity.largest_partner(overlap)
    )
    left_only_count = round(split_ratio * (len(union) - overlap))
    left = union[: overlap + left_only_count]
    right = union[left_only_count:]
    sets = Sets.of(np.concatenate((left, right)), np.array([len(left), len(right)]))
    set_indices, hashes = compute_signatures(sets, similarity)
    assert set(hashes[set_indices == 0]) & set(hashes[set_indices == 1])


def test_signatures_of_unrelated_sets_rarely_collide():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 200, 5000)
    sets = Sets.of(rng.integers(1 << 63, size=sizes.sum()), sizes)
    _, hashes = compute_signatures(sets, Similarity.at_least(0.8))
    assert len(hashes) - len(set(hashes)) < 10


def test_fully_connected_component_needs_about_one_comparison_per_item():
    comparison_counts = []

    def is_link(left: np.ndarray, _: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    assert not connect_components(
        np.arange(50_000), np.full(50_000, 50_000), is_link
    ).any()
    assert sum(comparison_counts) < 50_000
