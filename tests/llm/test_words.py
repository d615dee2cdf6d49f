"""Test task-local word, set and block operations against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from assayline.llm.blocks import Buckets, pack, unpack
from assayline.llm.sets import Bitmaps, Sets
from assayline.llm.vocabulary import WordCodes, _count_words_per_batch
from assayline.llm.words import ALPHANUMERIC, BATCH_BYTES, Words, rebatch
from tests.llm.texts import lowercase_ascii, plain_words, split_on_whitespace

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aA \t\n\x0b\x1c\x00.É😀", "b" * 15])).map("".join)
)
CODES = st.integers(0, 2**63 - 1) | st.sampled_from([2**15, 2**30, 2**30 - 1])
RUNS = st.lists(st.lists(CODES | st.integers(2**26 - 2, 2**26 + 1)), min_size=1)
SETS = st.lists(
    st.sets(st.integers(0, 300), min_size=1, max_size=200), min_size=2, max_size=5
)


def build_sets(sets: list[set[int]]) -> Sets:
    values = np.array([value for elements in sets for value in elements], np.int64)
    return Sets.of(values, np.array([len(elements) for elements in sets]))


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(texts, pa.string())
    for words, expected in (
        (
            Words.of(column),
            [split_on_whitespace(lowercase_ascii(text)) for text in texts],
        ),
        (Words.of(column, lower=False), [split_on_whitespace(text) for text in texts]),
        (Words.of(column, ALPHANUMERIC), [plain_words(text) for text in texts]),
    ):
        flat_words = sum(expected, [])
        hashes = words.hashes().tolist()
        assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
        assert (
            len(set(flat_words))
            == len(set(hashes))
            == len(set(zip(flat_words, hashes)))
        )


def test_word_hash_is_independent_of_position():
    text = "".join(f"{'w' * length} " for length in range(1, 42))
    base_hashes, repeated_hashes = (
        Words.of(pa.array([text * repeats])).hashes() for repeats in (1, 2_000)
    )
    assert np.array_equal(repeated_hashes, np.tile(base_hashes, 2_000))


@given(st.integers(0, 500))
def test_vocabulary_words_encode_to_rank_and_others_to_unique_higher_codes(vocab_size):
    words = Words.of(pa.array([f"w{n}" for n in range(500)]))
    codes = WordCodes(words.hashes()[:vocab_size]).encode(words).tolist()
    assert codes[:vocab_size] == list(range(vocab_size))
    assert len(set(codes)) == 500 and all(
        code >= vocab_size for code in codes[vocab_size:]
    )


def test_word_counts_are_aggregated_across_batches_before_shuffle():
    repeats = BATCH_BYTES // 8
    batches = pa.table({"text": ["one two " * repeats] * 3}).to_batches(1)
    (block,) = pa.Table.from_batches(_count_words_per_batch(Buckets(1), batches))[
        "block"
    ]
    assert unpack(block)["count"].to_pylist() == [3 * repeats] * 2


@given(TEXTS, st.integers(1, 5))
def test_rebatch_preserves_all_texts_in_order(texts, batch_rows):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(batch_rows)
    groups = [
        table["text"].to_pylist()
        for table in rebatch(batches, "text", 60 / BATCH_BYTES)
    ]
    assert sum(groups, []) == texts
    assert all(len("".join(group[:-1]).encode()) < 60 for group in groups)


@given(SETS)
def test_symmetric_difference_sizes_are_exact_and_bitmaps_give_lower_bounds(input_sets):
    sets, (left, right) = build_sets(input_sets), np.triu_indices(len(input_sets))
    expected = [len(input_sets[a] ^ input_sets[b]) for a, b in zip(left, right)]
    assert (
        Sets.from_column(sets.to_column()).differences(left, right).tolist() == expected
    )
    bitmaps = Bitmaps.from_column(Bitmaps.of(sets, 8).to_column())
    assert (bitmaps.least_differences(left, right) <= expected).all()


@given(SETS)
def test_bitmap_bounds_are_independent_of_batch_size(input_sets):
    left, right = np.triu_indices(len(input_sets))
    small_batch, large_batch = (
        Bitmaps.of(build_sets(input_sets * repeats), 1) for repeats in (1, 100)
    )
    bounds = small_batch.least_differences(left, right)
    folded_bitmaps = small_batch.in_one_word()
    assert np.array_equal(large_batch.least_differences(left, right), bounds)
    assert (
        np.bitwise_count(folded_bitmaps[left] ^ folded_bitmaps[right]) <= bounds
    ).all()


@given(RUNS, st.integers(1, 70))
def test_code_runs_are_sorted_and_deduplicated_independently(runs, repeats):
    runs = runs * repeats
    codes = np.array([code for run in runs for code in run], np.int64)
    sets = Sets.of_codes(codes, np.array([len(run) for run in runs]))
    assert sets.sizes.tolist() == [len(set(run)) for run in runs]
    assert sets.elements.tolist() == [code for run in runs for code in sorted(set(run))]


def test_compact_sets_preserve_values_at_integer_width_boundaries():
    boundaries = [0, 2**16 - 1, 2**16, 2**32 - 1, 2**32, 2**63 - 1]
    assert (
        Sets.from_compact(build_sets([set(boundaries)]).to_compact()).elements.tolist()
        == boundaries
    )


def test_block_serialization_round_trip():
    records = pa.table(
        {"id": [-(2**63), 2**63 - 1, 0], "n": [3, 2, 1], "b": [b"", b"\0", b"x"]}
    )
    assert unpack(pa.scalar(pack(records, ["id"]))).equals(records)


@given(st.lists(st.sets(CODES), min_size=1))
def test_compact_sets_round_trip(input_sets):
    sets = Sets.from_compact(build_sets(input_sets).to_compact())
    assert sets.sizes.tolist() == [len(elements) for elements in input_sets]
    assert sets.elements.tolist() == [
        value for elements in input_sets for value in sorted(elements)
    ]
