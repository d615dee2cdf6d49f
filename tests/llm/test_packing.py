"""Test tokenization and sequence packing for lossless round trips and packing efficiency."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayline.llm import tokens
from assayline.llm.packing import assemble_sequences, best_fit, pack_pieces
from assayline.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.texts import generate_edge_case_texts, documents


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_packed_sequences_round_trip_every_document(spark, texts):
    encoder = Encoder(tokenizer_path(), word_by_word=True)
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), encoder, 256, 0), 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = {}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids = restored.setdefault(row.doc_id, [])
        assert row.start == len(ids) == 256 * row.piece
        ids += sequences[row.sequence_id][row.offset : row.offset + row.length]
    expected = [
        [*ids, 0] for ids in encode_reference_ids(tokenizer_path(), texts.values())
    ]
    assert restored == dict(zip(texts, expected))
    assert all(len(ids) <= 256 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(map(len, expected))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_across_cache_evictions(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 200)
    texts = [text or "" for text in generate_edge_case_texts().values()]
    texts += ["a<|endoftext|>b <|ENDOFTEXT|>", "e ́ é ΟΔΟΣ it's 's 123", "   "]
    encoder = Encoder(tokenizer_path(name), by_word)
    actual = [encoder.encode(pa.chunked_array([[text]]))[0].tolist() for text in texts]
    assert actual == encode_reference_ids(tokenizer_path(name), texts)


def test_word_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_path("byte_bpe_50k.json"), word_by_word=True)


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert offset == bin_loads.get(bin_id, 0)
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        bin_loads[bin_id] = offset + length


def test_underfilled_sequences_are_merged_across_partitions(spark, as_if_huge_corpus):
    lengths = [random.Random(seed).randint(1, 9) for seed in range(2000)]
    rows = [
        (doc_id, 0, length, "extra", "extra") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id long, piece int, length long, offset string, bin string"
    packed_rows = pack_pieces(spark.createDataFrame(rows, schema), 1000).collect()
    assert len(packed_rows) == len(rows) and {row.bin for row in packed_rows} == {
        "extra"
    }
    assert len({row.sequence_id for row in packed_rows}) <= 1.25 * sum(lengths) / 1000


def test_packing_terminates_when_no_pieces_can_share_a_sequence(
    spark, as_if_huge_corpus
):
    pieces_df = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "60L AS length"
    )
    assert pack_pieces(pieces_df, 100).select("sequence_id").distinct().count() == 200
