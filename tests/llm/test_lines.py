"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm.blocks import Buckets, unpack
from assayline.llm.lines import remove_similar_lines, deduplicate_document_lines
from assayline.llm.prefixes import find_earlier_candidates, build_prefix_entries
from assayline.llm.sets import Sets, Similarity
from assayline.sources.scratch import materialize
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    lowercase_ascii,
    generate_words,
    split_on_whitespace,
)


def assert_matches_all_pairs(spark, texts: dict, threshold: float) -> None:
    actual = collect_by_doc_id(remove_similar_lines(documents(spark, texts), threshold))
    seen_sets = []
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(left: set, right: set) -> bool:
        return (denominator + numerator) * len(left & right) >= numerator * (
            len(left) + len(right)
        )

    assert actual.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            if words := set(split_on_whitespace(lowercase_ascii(line))):
                removed += [line_number] * any(
                    is_similar(words, other) for other in seen_sets
                )
                seen_sets.append(words)
        expected_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        assert actual[doc_id][1:] == (len(lines), len(removed), removed, expected_text)


def test_removed_lines_match_all_pairs(spark, texts):
    assert_matches_all_pairs(spark, texts, 0.8)


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1])
def test_finds_all_matches_among_many_near_misses(spark, as_if_huge_corpus, threshold):
    rng = random.Random(4)
    base_words = generate_words(rng, 60, 10**6)
    lines = [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(8, 40)))
        for _ in range(300)
    ]
    texts = {doc_id: "\n".join(lines[doc_id::100]) for doc_id in range(100)}
    assert_matches_all_pairs(spark, texts, threshold)


def make_texts_with_near_misses() -> dict[int, str]:
    """Build texts where document 61's only match follows 60 near misses, plus unrelated lines."""
    shared = [f"shared{n}" for n in range(53)]
    misses = [[f"own{line}-{n}" for n in range(7)] for line in range(60)]
    matches = [
        ["both", "have", *(f"own{line}-{n}" for n in range(6))] for line in (60, 61)
    ]
    # Repeat the differing words to make them the most frequent, so all prefixes are identical.
    candidates = [shared + 100 * suffix for suffix in misses + matches]
    unrelated = [[f"other{line}-{n}" for n in range(60)] for line in range(300)]
    return {
        doc_id: " ".join(words) for doc_id, words in enumerate(candidates + unrelated)
    }


def test_later_passes_shuffle_only_pending_posting_lists(spark, monkeypatch):
    original_gather = Buckets.gather
    shuffled_row_counts = []

    def spy_gather(buckets, blocks, *args, **kwargs):
        if index_blocks := blocks.filter("kind = 'index'").toArrow()["block"]:
            shuffled_row_counts.append(
                sum(unpack(block).num_rows for block in index_blocks)
            )
        return original_gather(buckets, blocks, *args, **kwargs)

    monkeypatch.setattr(Buckets, "gather", spy_gather)
    assert_matches_all_pairs(spark, make_texts_with_near_misses(), 0.8)
    first_count, *later_counts = shuffled_row_counts
    assert later_counts and max(later_counts) < first_count / 4


def test_finds_match_when_pending_tokens_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr("assayline.llm.lines.MAX_WANTED_TOKENS", 0)
    result_df = remove_similar_lines(documents(spark, make_texts_with_near_misses()))
    assert [row.doc_id for row in result_df.filter("n_removed > 0").collect()] == [61]


def test_identical_token_sets_are_deduplicated_without_sorting(spark, monkeypatch):
    plans = []

    def spy_materialize(df, folder):
        if "tokens" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, folder)

    monkeypatch.setattr("assayline.llm.corpus.materialize", spy_materialize)
    rows = [(3, "b a\nc"), (2, "x\na b\nB a a\nx\na b"), (7, "c\na b")]
    actual = collect_by_doc_id(
        remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    )
    assert {n: row.removed_lines for n, row in actual.items()} == {
        2: [2, 3, 4],
        3: [0],
        7: [0, 1],
    }
    assert "Sort" not in plans[0]


@pytest.mark.parametrize("paths", ["as_if_huge", "as_if_huge_corpus"])
def test_handles_ids_line_numbers_and_sizes_of_mixed_integer_widths(
    spark, request, paths
):
    request.getfixturevalue(paths)
    words = [f"w{n}" for n in range(160)]
    sizes = {
        -(2**63): 80,
        -129: 100,
        0: 125,
        127: 127,
        128: 128,
        2**31: 160,
        2**63 - 1: 63,
    }
    texts = {
        doc_id: "\n" * size + " ".join(words[:size]) for doc_id, size in sizes.items()
    }
    assert_matches_all_pairs(spark, texts, 0.8)


def test_posting_list_collisions_do_not_drop_candidates():
    codes = np.array([*range(1, 11), *range(21, 31), *range(1, 10)]) << 32
    tokens = Sets.of_codes(codes, np.array([10, 10, 9])).to_compact()
    lines = pa.table({"doc_id": [1, 2, 3], "line": [0, 0, 0], "tokens": tokens})
    similarity = Similarity.at_least(0.8)
    entries = build_prefix_entries(lines, similarity)
    doc_ids = np.asarray(entries["doc_id"])
    mask = np.ones(entries.num_rows, bool)
    left, right, unfinished = find_earlier_candidates(
        entries, len(entries), mask, similarity, 9
    )
    assert len(entries["token"].unique()) == 1 and not len(unfinished)
    assert (3, 1) in zip(doc_ids[left], doc_ids[right]) and (
        doc_ids[right] < doc_ids[left]
    ).all()


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    texts = {
        1: "a b c d\nx",
        2: "D c b a e\n\nx",
        3: "a b c d e f\nnew\n",
        4: None,
        5: " ",
    }
    docs_df = documents(spark, texts)
    deduplicated_df = deduplicate_document_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = collect_by_doc_id(deduplicated_df)
    assert {n: row.text for n, row in rows.items()} == {
        1: texts[1],
        3: "new\n",
        4: None,
        5: " ",
    }
    assert all(
        (row.kept, row.lines, row.row) == ("kept", "lines", "row")
        for row in rows.values()
    )
