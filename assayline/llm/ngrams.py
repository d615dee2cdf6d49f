"""Hash-partitioned n-gram tables and distributed lookups against them.

Each n-gram is bucketed by the hash of all its words. Counts are pre-aggregated and lookup requests
are deduplicated before the shuffle, so even the most frequent bigram causes no skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from assayline.llm.arrays import (
    hash_int64,
    sizes_to_offsets,
    concat_ranges,
    stable_argsort,
)
from assayline.llm.blocks import Buckets, Received, pack, sum_by_key

# Codes of the two boundary tokens around a text. Word codes start after them.
BEGIN, END = 0, 1
_NUM_SPECIAL_TOKENS = 2

# N-grams of equal length in columnar form: one array of word codes per position.
type Grams = list[np.ndarray]


def word_columns(length: int) -> list[str]:
    """Return the column names for an n-gram of the given length."""
    return [f"word{position}" for position in range(length)]


def add_boundary_tokens(
    codes: np.ndarray, word_counts: np.ndarray, order: int
) -> np.ndarray:
    """Return each text's tokens: ``order - 1`` ``BEGIN`` tokens, its words, and one ``END``."""
    offsets = sizes_to_offsets(word_counts + order)
    tokens = np.full(offsets[-1], BEGIN)
    tokens[concat_ranges(offsets[:-1] + order - 1, word_counts)] = (
        codes + _NUM_SPECIAL_TOKENS
    )
    tokens[offsets[1:] - 1] = END
    return tokens


def distinct(ngrams: Grams) -> tuple[Grams, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    inverse, words = pd.factorize(ngrams[0], sort=True)
    unique_ngrams = [words]
    for column in ngrams[1:]:
        unique_ngrams, inverse = _extend_ngrams(
            unique_ngrams, inverse, *pd.factorize(column, sort=True)
        )
    return unique_ngrams, inverse


def iter_ngrams_by_length(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[Grams, np.ndarray]]:
    """Yield ``distinct`` of the n-grams ending at each token, for lengths 1 to ``order``."""
    word_indices, words = pd.factorize(tokens, sort=True)
    ngrams, inverse = [words], word_indices
    yield ngrams, inverse
    for _ in range(1, order):
        ngrams, inverse = _extend_ngrams(
            ngrams, np.roll(inverse, 1), word_indices, words
        )
        yield ngrams, inverse


def _extend_ngrams(
    ngrams: Grams, inverse: np.ndarray, word_indices: np.ndarray, words: np.ndarray
) -> tuple[Grams, np.ndarray]:
    pair_keys, inverse = np.unique(
        inverse * len(words) + word_indices, return_inverse=True
    )
    prefix_indices, last_word_indices = np.divmod(pair_keys, max(len(words), 1))
    return [
        *(column[prefix_indices] for column in ngrams),
        words[last_word_indices],
    ], inverse


def sum_and_pack(records: pa.Table, length: int) -> tuple[pa.Table, bytes]:
    """Sum records by n-gram and return the result as both a table and a serialized block."""
    keys = word_columns(length)
    sums = sum_by_key(records, keys)
    sums = sums.take(np.argsort(np.asarray(sums[keys[0]])))
    return sums, pack(sums, keys[:1])


def lookup_ngram_values(
    requests: pa.Table, length: int, table: pa.Table | None, value_cols: Sequence[str]
) -> dict:
    """Look up ``value_cols`` in ``table`` for each requested n-gram, defaulting to 0 if missing."""
    values = {name: np.zeros(requests.num_rows, np.int64) for name in value_cols}
    if table is not None:
        join_keys = word_columns(length)
        indexed_requests = requests.select(join_keys).append_column(
            "question", [np.arange(requests.num_rows)]
        )
        matches = indexed_requests.join(
            table, join_keys, join_type="inner", use_threads=False
        )
        for name in value_cols:
            values[name][np.asarray(matches["question"], np.int64)] = np.asarray(
                matches[name]
            )
    return values


@dataclass(frozen=True)
class NgramPartitioner:
    """Routes n-grams to their buckets (``homes``) and lookup results to requesters (``askers``)."""

    homes: Buckets
    askers: Buckets

    def send(self, kind: str, ngrams: Grams, **values: np.ndarray) -> pa.Table:
        """Hash-partition n-grams, sorted ascending, and their ``values`` into shuffle blocks."""
        records = pa.table(dict(zip(word_columns(len(ngrams)), ngrams)) | values)
        sorted_cols = ("word0", "asker", "number")
        return self.homes.scatter(
            f"{kind}{len(ngrams)}", records, _hashes(ngrams), sorted_cols
        )

    def ask(self, requester_id: int, ngrams: Grams) -> pa.Table:
        """Build the lookup request blocks for distinct n-grams."""
        order = self._asking_order(ngrams)
        request_ids = np.empty_like(order)
        request_ids[order] = np.arange(len(order))
        return self.send(
            "ask",
            ngrams,
            asker=np.full(len(order), requester_id, np.int32),
            number=request_ids,
        )

    def answer(self, requests: pa.Table, length: int, values: dict) -> pa.Table:
        """Build the response blocks that return ``values`` to the requesters."""
        responses = pa.table({"number": requests["number"]} | values)
        requester_ids = np.asarray(requests["asker"])
        return self.askers.scatter(
            f"answer{length}", responses, requester_ids, ["number"]
        )

    def answers(self, received: Received, ngrams: Grams) -> dict[str, np.ndarray]:
        """Pop the lookup responses from ``received`` and align their values with ``ngrams``."""
        responses = received.pop(f"answer{len(ngrams)}")
        row_indices = np.empty(responses.num_rows, np.int64)
        row_indices[self._asking_order(ngrams)[np.asarray(responses["number"])]] = (
            np.arange(len(row_indices))
        )
        return {
            name: np.asarray(responses[name])[row_indices]
            for name in responses.column_names[1:]
        }

    def _asking_order(self, ngrams: Grams) -> np.ndarray:
        """Order requests by target bucket, since consecutive ids compress to almost nothing."""
        return stable_argsort(_hashes(ngrams) % self.homes.count)


def _hashes(ngrams: Grams) -> np.ndarray:
    hashes = hash_int64(ngrams[0])
    for column in ngrams[1:]:
        hashes = hash_int64(hashes ^ column)
    return hashes
