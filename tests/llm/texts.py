"""Synthetic documents and pure Python reference tokenizers for testing the corpus operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row words lines kept size shard position place label tokens spans chunk _salt".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def build_ngrams(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 3000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3)
        )
    return words


def generate_edge_case_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate edge-case texts keyed by document ID.

    Includes nulls, blanks, unusual characters, exact and near duplicates, and two very long texts.
    """
    rng = random.Random(seed)
    passage = generate_words(rng, 30)
    long_doc_words = generate_words(rng, 12_000, 200_000)
    texts = [None, "", " \t\n\r\x0b\x0c ", "one", "ONE", "one two", " ".join("a" * 16)]
    texts += [
        "É é İ ß x y\x1fz \x00 😀 " * 5,
        "x" * 99 + "a",
        "x" * 99 + "b",
        "a " * 40,
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 20)),
    ]
    for length in (3, 8, 14, 25, 60, 150):
        for _ in range(2):
            words = generate_words(rng, length)
            texts += [
                " ".join(apply_random_edits(rng, words, i // 2)) for i in range(8)
            ]
    base_words = generate_words(rng, 90)
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(4)))
        for _ in range(60)
    ]
    for _ in range(30):
        lines = [
            generate_words(rng, rng.randrange(12), 30),
            passage,
            [],
            generate_words(rng, 20),
        ]
        texts.append(
            "\n".join(rng.choice([" ", "  ", "\t"]).join(line) for line in lines)
        )
    ids = [-(2**63), -5, 2**63 - 1, *range(len(texts) - 3)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``.

    Adds duplicate rows, rows with nulls and extra columns, none of which may affect any result.
    """
    rows = list(texts.items())
    if rows:
        rows += [*rows[:3], (rows[-1][0], None), (None, rows[-1][1]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    null_lang_column = {"lang": F.lit(None).cast("string")}
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | null_lang_column
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
