"""Prepare a corpus for training: filter it, deduplicate it and pack it into sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return documents. Every stage
handles irregular rows as ``assayline.llm.corpus.Corpus`` documents, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.corpus import Corpus, stored, workspace
from assayline.llm.decontamination import drop_contaminated
from assayline.llm.lines import deduplicate_document_lines
from assayline.llm.near_duplicates import drop_near_duplicates
from assayline.llm.packing import pack_pieces
from assayline.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    build_token_pieces,
    train_toxicity_chain,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a classifier chain trained on the labelled documents."""
    corpus = Corpus.of(docs)
    return train_toxicity_chain(corpus, read_table(spark, sf_dir, "labels")).drop(
        corpus, ["toxic"]
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates of earlier lines, and documents that lose all their words as a result."""
    length_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduplicate_document_lines(docs).withColumns(length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with its position in a training sequence."""
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
