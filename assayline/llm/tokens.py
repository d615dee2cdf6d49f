"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from assayline.llm.arrays import sizes_to_offsets, concat_ranges, sum_runs, to_binary
from assayline.llm.corpus import Corpus
from assayline.llm.words import Words, rebatch

# Limit each Python worker's token cache to about 80 MB.
MAX_CACHED_TOKEN_IDS = 8_000_000
REMEMBERED_WORDS = 2_000_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 256
_PROBE_TEXT = " One  word,\tthen\nanother. "


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` file, which only needs to exist on the driver.

    Many tokenizers discard whitespace, so a word's token ids do not depend on its context. For
    those, ``word_by_word`` caches the ids of each distinct word, which is about ten times as fast.
    """

    def __init__(self, path: str, word_by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = word_by_word
        self._forget()
        if word_by_word:
            encode = partial(
                Tokenizer.from_str(self._definition).encode, add_special_tokens=False
            )
            if (
                encode(_PROBE_TEXT).ids
                != encode(_PROBE_TEXT.split(), is_pretokenized=True).ids
            ):
                raise ValueError(
                    f"The ids of {path} depend on white space between the words."
                )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text."""
        if not self._word_by_word:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            ids = [np.array(encode(text).ids, np.uint32) for text in texts.to_pylist()]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

        if len(self._ids) > MAX_CACHED_TOKEN_IDS or len(self._known) > REMEMBERED_WORDS:
            self._forget()
        words = Words.of(texts, lower=False)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        is_new = (
            self._known.take(self._known.searchsorted(hashes), mode="clip") != hashes
        )
        self._learn(
            hashes[is_new],
            words.passages(word_indices[is_new], np.ones(is_new.sum(), int)),
        )
        cache_indices = self._known.searchsorted(hashes)
        starts = self._starts[cache_indices][codes]
        sizes = self._sizes[cache_indices][codes]
        return self._ids[concat_ranges(starts, sizes)], sum_runs(sizes, words.counts)

    def _forget(self) -> None:
        """Reset the cache to a single sentinel entry whose hash matches no word."""
        self._known, self._ids = np.array([-1]), np.empty(0, np.uint32)
        self._starts, self._sizes = np.zeros(1, np.int32), np.zeros(1, np.int32)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        ids, sizes = [self._ids], []
        for batch in batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        sizes = np.fromiter(chain.from_iterable(sizes), np.int32)
        positions = self._known.searchsorted(hashes)
        self._known = np.insert(self._known, positions, hashes)
        self._starts = np.insert(
            self._starts, positions, len(self._ids) + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, positions, sizes)
        self._ids = np.concatenate(ids)


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only if it exceeds ``capacity``.

    Each row has a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. Irregular rows are handled as
    described in ``Corpus``, so an empty text yields one piece containing only the end id.
    """
    corpus = Corpus.of(docs)
    broadcast_encoder = corpus.spark.sparkContext.broadcast(encoder)
    return corpus.texts.mapInArrow(
        partial(_tokenize_and_split, broadcast_encoder, capacity, end_id), _PIECE_SCHEMA
    )


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in rebatch(batches, "text", 0.5):
        ids, token_counts = encoder.value.encode(texts["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            np.repeat(token_counts, piece_counts) - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(np.asarray(texts["doc_id"]), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary(ids.astype("<u4", copy=False), lengths),
            }
        )
