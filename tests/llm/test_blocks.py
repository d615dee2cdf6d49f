"""Test that blocks route every record to its bucket, for any number of buckets."""

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm.blocks import BLOCK_SCHEMA, Buckets


@pytest.mark.parametrize("count", [1, 4, 5, 70])
def test_routes_records_to_buckets_within_fan_out_limit(spark, count):
    buckets = Buckets(count, fan_out=4)

    def scatter(batches):
        for batch in batches:
            blocks = buckets.scatter("ids", pa.table(batch), np.asarray(batch["id"]))
            assert blocks.num_rows <= 4
            yield from blocks.to_batches()

    def add_bucket_column(bucket, tables):
        return tables["ids"].append_column(
            "bucket", [[bucket] * tables["ids"].num_rows]
        )

    blocks_df = spark.range(500, numPartitions=7).mapInArrow(scatter, BLOCK_SCHEMA)
    rows = buckets.gather(
        blocks_df, add_bucket_column, "id long, bucket long"
    ).collect()
    assert sorted(rows) == [(record_id, record_id % count) for record_id in range(500)]


def test_partially_aggregates_hot_keys_during_shuffle(spark):
    buckets = Buckets(16, fan_out=4)
    keys = np.arange(20)

    def scatter(_):
        counts = pa.table({"count": keys + 1, "key": keys})
        for _ in range(50):
            yield from buckets.scatter("counts", counts, keys).to_batches()

    blocks_df = spark.range(6, numPartitions=6).mapInArrow(scatter, BLOCK_SCHEMA)
    rows = buckets.gather(
        blocks_df,
        lambda _, tables: tables["counts"],
        "count long, key long",
        adding=["count"],
    ).collect()
    for key in keys:
        partial_sums = [row["count"] for row in rows if row.key == key]
        assert len(partial_sums) <= 4 and sum(partial_sums) == 300 * (key + 1)
