"""Test substring deduplication against a reference that tracks all earlier windows in a set."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm import substrings
from assayline.llm.blocks import Buckets, unpack
from assayline.llm.substrings import factorize_windows, remove_repeated_passages
from assayline.llm.words import window_hashes
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    split_on_whitespace,
    build_ngrams,
)


@pytest.mark.parametrize("width", [1, 13])
def test_passage_deduplication_matches_reference(spark, texts, width):
    actual = collect_by_doc_id(remove_repeated_passages(documents(spark, texts), width))
    seen_windows = set()
    assert actual.keys() == texts.keys()
    for doc_id, row in sorted(actual.items()):
        words, removed_indices = split_on_whitespace(texts[doc_id]), set()
        for start, window in enumerate(build_ngrams(words, width)):
            removed_indices.update(
                range(start, start + width * (window in seen_windows))
            )
        seen_windows.update(build_ngrams(words, width))
        retained_indices = [i for i in range(len(words)) if i not in removed_indices]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [i for span in row.kept for i in range(*span)] == retained_indices
        assert row.text == " ".join(words[i] for i in retained_indices)


def test_factorize_windows_resolves_hash_collisions(monkeypatch):
    hash_functions = iter([lambda hashes, _: np.zeros_like(hashes), window_hashes])
    monkeypatch.setattr(
        substrings, "window_hashes", lambda *args: next(hash_functions)(*args)
    )
    first, second, third, fourth = factorize_windows(
        np.array([1, 2, 1, 2, 3]), np.arange(4), 2
    )
    assert first == third and len({first, second, fourth}) == 3


def test_repeated_passage_is_shuffled_once_per_task(monkeypatch):
    monkeypatch.setattr("assayline.llm.words.BATCH_BYTES", 500)
    batch = pa.record_batch(
        {"doc_id": range(100), "text": [" ".join("abcdefghijklm")] * 100}
    )
    partitioner = substrings._MinimiserPartitioner(13, np.empty(0, np.int64))
    row_counts = Counter()
    for blocks in substrings._scatter_substrings(partitioner, Buckets(3), [batch]):
        for kind, block in zip(blocks["kind"].to_pylist(), blocks["block"]):
            row_counts[kind] += unpack(block).num_rows
    assert row_counts == {"open": 1, "repeats": 99}
