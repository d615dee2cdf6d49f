"""Corpus operator fixtures: input texts, and low thresholds that trigger large-corpus code paths."""

import pytest
from hypothesis import HealthCheck, settings

from assayline.llm import (
    blocks,
    corpus,
    katz,
    lines,
    linking,
    near_duplicates,
    packing,
    quotations,
    search,
    substrings,
    vocabulary,
)
from tests.llm.texts import generate_edge_case_texts

# Disable Hypothesis deadlines because Spark's background CPU load makes timings unreliable.
settings.register_profile(
    "unhurried", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("unhurried")


@pytest.fixture
def as_if_huge_corpus(as_if_huge, monkeypatch) -> None:
    """Force many buckets, two-stage shuffles, hot keys and split groups, with no broadcast joins."""
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    monkeypatch.setattr(corpus, "CROWD_SAMPLE", 0.5)
    monkeypatch.setattr(corpus, "CROWD_SAMPLE_HITS", 5)
    monkeypatch.setattr(vocabulary, "RANKED_WORDS", 100)
    monkeypatch.setattr(katz, "TEXT_BYTES_PER_CHUNK", 50_000)
    for module in (katz, lines, substrings):
        monkeypatch.setattr(module, "TEXT_BYTES_PER_BUCKET", 30_000)
    monkeypatch.setattr(lines, "ENTRIES_PER_LANE", 8)
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BUCKET", 5_000)
    monkeypatch.setattr(linking, "SLICE_BYTES", 60_000)
    monkeypatch.setattr(packing, "ITEMS_PER_PARTITION", 40)
    monkeypatch.setattr(quotations, "TURNS_PER_BLOCK", 4)
    monkeypatch.setattr(search, "TERMS_PER_QUERY_BLOCK", 100)
    monkeypatch.setattr(search, "SCOUTS_ONE_IN", 2)


@pytest.fixture(params=["small", "huge", "empty"])
def texts(request) -> dict[int, str | None]:
    """Return edge-case texts with default or lowered thresholds, or an empty corpus."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge_corpus")
    return {} if request.param == "empty" else generate_edge_case_texts()
