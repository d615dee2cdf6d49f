"""Pairwise item co-occurrence counts across sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.skew import lookup_join, never_broadcast
from assayline.session import get_shuffle_partitions

CHUNK_ITEMS = 256


def count_cooccurrences(set_items: DataFrame) -> DataFrame:
    """Count the ``sets`` that contain each item pair, where ``item_a`` < ``item_b``.

    The input must have distinct (``set_id``, ``item``) rows. Large sets are hashed into chunks of
    about ``CHUNK_ITEMS`` items and processed by chunk pair, so no task holds or explodes a whole
    large set. Identical chunk pairs are merged and weighted by their count. The exploded items
    feed directly into a partial aggregate, so only per-pair counts are shuffled.
    """
    large_sets = (
        set_items.groupBy("set_id")
        .agg(F.ceil(F.count("*") / CHUNK_ITEMS).cast("int").alias("chunk_count"))
        .filter(F.col("chunk_count") > 1)
    )
    chunks = (
        lookup_join(set_items, large_sets, ["set_id"], "left")
        .fillna(1, ["chunk_count"])
        .groupBy(
            "set_id",
            "chunk_count",
            F.pmod(F.hash("item"), "chunk_count").alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    single_chunk = chunks.filter((F.col("chunk_count") == 1) & (F.size("items") > 1))
    multi_chunk = chunks.filter(F.col("chunk_count") > 1)
    partners = multi_chunk.select("set_id", "chunk", "items").toDF(
        "set_id", "partner", "partners"
    )
    chunk_pairs = multi_chunk.withColumn(
        "partner", F.explode(F.sequence("chunk", F.col("chunk_count") - 1))
    ).join(never_broadcast(partners), ["set_id", "partner"])

    weighted_pairs = (
        single_chunk.select("items", F.col("items").alias("partners"))
        .unionByName(chunk_pairs.select("items", "partners"))
        .groupBy("items", "partners")
        .count()
        # Chunk pairs are small but costly to explode; a fixed partition count prevents coalescing.
        .repartition(
            get_shuffle_partitions(set_items.sparkSession), "items", "partners"
        )
    )
    return (
        weighted_pairs.withColumn(
            "two_chunks", F.col("items")[0] != F.col("partners")[0]
        )
        .withColumn("one", F.explode("items"))
        .withColumn("other", F.explode("partners"))
        .filter(F.col("two_chunks") | (F.col("one") < F.col("other")))
        .withColumns(
            {"item_a": F.least("one", "other"), "item_b": F.greatest("one", "other")}
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("sets"))
    )
