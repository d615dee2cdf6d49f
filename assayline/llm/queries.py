"""The corpus operators with production settings, each a function of (spark, folder).

The folder holds ``documents``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm import sharding
from assayline.llm.corpus import Corpus, stored
from assayline.llm.decontamination import find_contamination
from assayline.llm.katz import KatzModel
from assayline.llm.lines import remove_similar_lines
from assayline.llm.near_duplicates import near_duplicate_components
from assayline.llm.packing import pack_pieces
from assayline.llm.search import SearchIndex
from assayline.llm.substrings import remove_repeated_passages
from assayline.llm.tokens import Encoder, tokenize_into_pieces
from assayline.llm.toxicity import ClassifierChain
from assayline.sources.scratch import create_scratch_folder

NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a Katz model trained on 80% of them, to detect unnatural text."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = KatzModel.fit(
        docs.filter(~is_held_out), create_scratch_folder(spark, "katz").path
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards; ``slot`` is its row in the shard."""
    records = sharding.assign_virtual_slots(read_table(spark, folder, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    records = stored(records.withColumn("text_crc32", checksum).drop("text"))
    map_store = sharding.SlotMapStore(
        spark, create_scratch_folder(spark, "slot-maps").path
    )
    slot_map = map_store.revise(records, NUM_SHARDS)
    return sharding.place(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces of at most 2,048 tokens, each with a checksum of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, Encoder(path, word_by_word=True), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, splitting only those longer than a sequence."""
    pieces = build_token_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def most_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches for every 100th document, using its full text as the query."""
    docs = read_table(spark, folder, "documents")
    queries = docs.selectExpr("doc_id AS query_id", "text").filter("query_id % 100 = 0")
    return SearchIndex.build(docs).search(queries, k=10)


def train_toxicity_chain(
    docs: DataFrame | Corpus, labels: DataFrame
) -> ClassifierChain:
    """Train a classifier chain on ``labels`` that predicts low quality first, then toxicity."""
    targets = labels.select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    return ClassifierChain.fit(docs, targets, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and predict toxicity for every document."""
    corpus = Corpus.of(read_table(spark, folder, "documents"))
    scores = train_toxicity_chain(corpus, read_table(spark, folder, "labels")).score(
        corpus
    )
    is_toxic = (F.col("p_toxic") > 0.5).alias("toxic")
    return scores.select("doc_id", is_toxic, "p_toxic", "p_low_quality")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_similar_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_components(docs, shingle_words=3, threshold=0.9)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
