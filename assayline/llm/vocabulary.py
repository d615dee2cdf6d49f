"""Encode a corpus's words as integers ranked by descending frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from assayline.llm.arrays import downcast_integers
from assayline.llm.blocks import BLOCK_SCHEMA, Buckets, Received, sum_by_key
from assayline.llm.corpus import Corpus, workspace
from assayline.llm.words import CACHE_BATCH_SCALE, Words, rebatch

# Limits the vocabulary sent to each executor to 8 MB.
RANKED_WORDS = 1 << 20
_TEXT_BYTES_PER_BUCKET = 32 << 20
_UNRANKED = 1 << 62
_SLOTS_PER_WORD = 4
# Pre-aggregate counts over this many megabytes of text, so each word is shuffled once per group.
# The hashes take at most four times as much memory as the text.
_PARTS_COUNTED_TOGETHER = 16


@dataclass(frozen=True)
class WordCodes:
    """Integer word codes: the frequency rank for the most frequent words, otherwise a hash.

    Hash codes are greater than all ranks, so rarer words get larger codes, and codes compress to
    about two bytes per word. Every word gets a code, regardless of vocabulary size.
    """

    ranked: np.ndarray

    @classmethod
    def of(cls, corpus: Corpus) -> "WordCodes":
        """Count all words in the corpus and rank up to ``RANKED_WORDS`` of the most frequent."""
        buckets = Buckets.holding(corpus.bytes, _TEXT_BYTES_PER_BUCKET, plain=True)
        blocks = corpus.texts.mapInArrow(
            partial(_count_words_per_batch, buckets), BLOCK_SCHEMA
        )
        totals = buckets.gather(
            blocks, _sum_word_counts, "word long, count long", adding=["count"]
        )
        with workspace(corpus.spark, plain=True) as materialize:
            counts = materialize(totals).withColumn(
                "grade", F.floor(8 * F.log2("count"))
            )
            selected_bins, remaining = [], RANKED_WORDS
            for freq_bin, num_words in sorted(
                counts.groupBy("grade").count().collect(), reverse=True
            ):
                remaining -= num_words
                if remaining >= 0:
                    selected_bins.append(freq_bin)
            top_words = (
                counts.where(F.col("grade").isin(selected_bins))
                .select("word", "count")
                .toArrow()
            )
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(np.asarray(top_words["word"], dtype=np.int64))

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.ranked)

    @cached_property
    def _guesses(self) -> np.ndarray:
        """A direct-mapped rank cache, indexed by the low bits of a word's hash.

        Each slot stores hash XOR rank for the most frequent word that maps to it. XOR with that
        word's hash recovers its rank; any other hash gives a value outside the range of ranks.
        """
        cache = np.full(1 << (_SLOTS_PER_WORD * len(self.ranked) - 1).bit_length(), -1)
        slots = self.ranked & (len(cache) - 1)
        np.minimum.at(
            cache.view(np.uint64), slots, np.arange(len(slots), dtype=np.uint64)
        )
        ranks = cache[slots]
        cache[slots] = self.ranked[ranks] ^ ranks
        return cache

    def encode(self, words: Words) -> np.ndarray:
        """Return a non-negative code for each word."""
        hashes = words.hashes()
        if not len(self.ranked):
            return hashes | _UNRANKED
        # Probing the cache is much cheaper than an index lookup, so only look up the misses.
        codes = self._guesses.take(hashes & (len(self._guesses) - 1)) ^ hashes
        misses = np.flatnonzero(codes.view(np.uint64) >= len(self.ranked))
        ranks = self._ranks.get_indexer(hashes[misses])
        codes[misses] = np.where(ranks >= 0, ranks, hashes[misses] | _UNRANKED)
        return codes


def _count_words_per_batch(
    buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hashes = (
        Words.of(texts["text"]).hashes()
        for texts in rebatch(batches, "text", CACHE_BATCH_SCALE)
    )
    for hash_arrays in batched(hashes, _PARTS_COUNTED_TOGETHER):
        words, frequencies = np.unique(np.concatenate(hash_arrays), return_counts=True)
        counts = pa.table({"word": words, "count": downcast_integers(frequencies)})
        yield from buckets.scatter("words", counts, words).to_batches()


def _sum_word_counts(_: int, received: Received) -> pa.Table:
    return sum_by_key(received["words"], ["word"])
