"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.schemas import BINARY, STRING
from assayline.session import get_shuffle_partitions

HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE = 0.001
# Any key ranked beyond this limit by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 16

TILE_ROWS = 1_000


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition that matches rows with hot keys, or None if there are no hot keys.

    Hot keys are estimated from a sample. The estimate only selects a row's execution path. Both
    paths are exact, so a misclassified key affects performance but never the result.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row["key"] for row in hot_keys]) if hot_keys else None


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table with a flat schema and return whether it is small enough to broadcast."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if field.dataType in (STRING, BINARY):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def never_broadcast(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting a join side that grows with the data.

    Without the hint, Spark estimates a narrow projection as a fraction of the compressed file
    size, and would broadcast millions of ids that take twenty times as much space in memory.
    """
    return table.hint("merge")


def prepare_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Choose a join strategy once and return a function that joins ``rows`` to a lookup table.

    Lookup tables must resemble ``table`` and have one row per key. If ``table`` is small enough,
    they are broadcast. Otherwise both sides are shuffled: rows with hot keys are salted across
    all tasks, and the matching lookup row is replicated for each salt.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return lambda lookup: rows.join(F.broadcast(lookup), keys, how)
    is_hot_key = build_hot_key_filter(rows, keys)
    if is_hot_key is None:
        return lambda lookup: rows.join(never_broadcast(lookup), keys, how)

    num_salts = F.when(
        is_hot_key, 4 * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Hashing in the partition id spreads identical rows and is stable across task retries.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
    )

    def join_with_salt(lookup: DataFrame) -> DataFrame:
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(never_broadcast(replicated), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return join_with_salt


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, handling key skew.

    Both sides may be read more than once, so materialize any input that is expensive to compute.
    """
    return prepare_lookup_join(rows, table, keys, how)(table)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may have many distinct rows on both sides.

    Each side of such a key is salted into buckets, and each pair of buckets can be joined by a
    different task. Both sides are read more than once.
    """
    keys, sides = list(keys), {"_left": left, "_right": right}
    tagged_keys = [
        rows.select(*keys, F.lit(side).alias("_side")) for side, rows in sides.items()
    ]
    num_salts = [
        F.ceil(F.count_if(F.col("_side") == side) / TILE_ROWS).alias(side)
        for side in sides
    ]
    hot_keys = (
        tagged_keys[0]
        .union(tagged_keys[1])
        .groupBy(keys)
        .agg(*num_salts)
        .filter("_left * _right > 1")
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, *sides]

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(sides[this_side], hot_keys, keys, "left")
            .fillna(1, list(sides))
            .withColumn(
                this_side,
                F.pmod(F.xxhash64(*sides[this_side].columns), F.col(this_side)),
            )
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            # Otherwise Spark would coalesce small partitions regardless of their join fan-out.
            .repartition(num_partitions, *salted_keys)
        )

    salted_left = salt_and_replicate("_left", "_right")
    salted_right = salt_and_replicate("_right", "_left")
    return salted_left.join(never_broadcast(salted_right), salted_keys).drop(*sides)
