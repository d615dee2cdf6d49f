"""Ordered window operations that scale to arbitrarily large groups.

A standard window sends a whole group to one task. Here, large groups are split into consecutive
blocks. Each block is aggregated, running totals are computed across blocks, and each block then
runs its own window, seeded with the total of the preceding blocks. The result is exact.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.operators.skew import build_hot_key_filter
from assayline.session import get_shuffle_partitions
from assayline.sources.scratch import materialize

# Maps a column name to its aggregate function. The function must be able to merge its own
# partial results, as ``F.sum``, ``F.min`` and ``F.max`` can.
Aggregations = Mapping[str, Callable[[str], Column]]


def add_running_aggregates_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_id: Column,
    aggs: Aggregations,
) -> DataFrame:
    """Add ``<name>_before`` (preceding rows) and ``<name>_overall`` (whole group) per aggregation.

    ``block_id`` assigns each row to a block and must be non-decreasing along ``order_by``. A task
    holds either one block of a group or one summary row for each of the group's blocks.
    """
    df = df.withColumn("_block", block_id)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(*(agg(name).alias(name) for name, agg in aggs.items()))
        .select(
            *keys,
            "_block",
            F.lit(True).alias("_opener"),
            *(
                agg(name).over(preceding_blocks).alias(name)
                for name, agg in aggs.items()
            ),
            *(
                agg(name).over(all_blocks).alias(f"{name}_overall")
                for name, agg in aggs.items()
            ),
        )
    )
    within_block = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_last("_opener"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        f"{name}_before": agg(name).over(within_block) for name, agg in aggs.items()
    }
    overall_cols = {
        f"{name}_overall": F.first(f"{name}_overall").over(within_block)
        for name in aggs
    }
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(running_cols | overall_cols)
        .filter(F.col("_opener").isNull())
        .drop("_opener", "_block")
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Aggregations,
) -> DataFrame:
    """Add ``<name>_before`` for each aggregation, computed over the group's preceding rows.

    Designed for skewed data with many small groups and a few huge ones. Small groups use a
    standard window. Hot keys are range-partitioned on ``order_by``, which should be unique within
    a group.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        f"{name}_before": agg(name).over(window) for name, agg in aggs.items()
    }
    is_hot_key = build_hot_key_filter(df, keys)
    if is_hot_key is None:
        return df.withColumns(running_cols)

    small_groups = df.filter(~is_hot_key).withColumns(running_cols)
    num_partitions = 4 * get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to give every reader the same block assignment.
    blocks = materialize(
        df.filter(is_hot_key)
        .repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    large_groups = add_running_aggregates_by_block(
        blocks, keys, order_by, F.col("_range"), aggs
    )
    return small_groups.unionByName(large_groups.select(*small_groups.columns))


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative counts to a histogram with one row per group and finite ``value_col`` value.

    Each count column gets ``<name>_before`` (rows with a lower value) and ``<name>_overall``.
    """
    # Log-scale blocks each span about 1% of their values' magnitude, which suits any price range.
    block_id = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * 100)
    totals = add_running_aggregates_by_block(
        histogram, keys, [value_col], block_id, dict.fromkeys(count_cols, F.sum)
    )
    return totals.fillna(0, [f"{name}_before" for name in count_cols])


def contains_median(count_col: str) -> Column:
    """Return whether an ``add_cumulative_counts`` row holds the median, at rank ceil(n/2) of n."""
    before = F.col(f"{count_col}_before")
    overall = F.col(f"{count_col}_overall")
    return (2 * before < overall) & (2 * (before + F.col(count_col)) >= overall)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a huge group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
