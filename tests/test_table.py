"""Tests for table reads, writes, partition rewrites and scratch storage."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayline.schemas import INT, STRING, build_schema
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.scratch import materialize
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table, PendingRewriteError
from tests.faults import SimulatedCrash, crash_in_publish
from tests.rows import make_dataframe, values

SCHEMA = build_schema(key=STRING, part=INT, value=INT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("part",))


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(
        spark, [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def read_table_rows(table: Table) -> list:
    return values(table.read(), *SCHEMA.names)


def test_missing_table_reads_as_empty_unless_required(spark, table):
    assert (table.read().dtypes, read_table_rows(table)) == (
        make_dataframe(spark, [], SCHEMA).dtypes,
        [],
    )
    with pytest.raises(FileNotFoundError):
        table.required()
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, table.path).silver.read()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_modes_affect_expected_partitions(table, rows, file_format):
    table = replace(table, format=file_format)
    assert table.append(rows(("a", 1, 1), ("b", 2, 2), ("c", None, 3))) == 3
    assert table.replace_partitions(rows(("d", 2, 4))) == 1
    assert read_table_rows(table) == [("a", 1, 1), ("c", None, 3), ("d", 2, 4)]
    assert values(table.read([None, 2, 7]), "key") == ["c", "d"]
    table.overwrite(rows(("e", 5, 5)))
    assert read_table_rows(table) == [("e", 5, 5)]


def test_overwrite_with_rebalance_preserves_existing_rows_on_query_failure(table, rows):
    table = replace(table, rebalance=True)
    table.overwrite(rows(("a", 1, 1)))
    failing_df = materialize(rows(("b", 1, 0))).withColumn(
        "value", (1 / F.col("value")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert read_table_rows(table) == [("a", 1, 1)]


def test_append_does_not_commit_orphaned_task_output(table, rows):
    orphaned_output = replace(
        table, path=f"{table.path}/_temporary/0/task_20250106_0001_m_000000"
    )
    orphaned_output.append(rows(("a", 1, 1)))
    assert read_table_rows(table) == []
    table.append(rows(("a", 1, 1)))
    assert read_table_rows(table) == [("a", 1, 1)]


def test_added_columns_are_readable_and_survive_a_rewrite(table, rows):
    table.append(rows(("a", 1, 1)))
    table.append(rows(("b", 1, 2)).withColumn("note", F.lit("new")))
    rewrite_partitions(table, table.read_evolved())
    assert values(table.read_evolved(), "key", "note") == [("a", None), ("b", "new")]


@pytest.mark.parametrize("whole", [False, True])
def test_rewrite_interrupted_during_publish_is_recoverable(table, rows, whole):
    table.append(rows(("a", 1, 1), ("b", 1, 2)))
    with crash_in_publish(table), pytest.raises(SimulatedCrash):
        rewrite_partitions(
            table, table.read().withColumn("value", F.col("value") * 10), whole=whole
        )
    assert len(read_table_rows(table)) == 1
    with pytest.raises(PendingRewriteError):
        table.append(rows(("c", 1, 3)))

    finish_pending_rewrites(table)
    table.append(rows(("c", 1, 3)))
    finish_pending_rewrites(table)
    assert read_table_rows(table) == [("a", 1, 10), ("b", 1, 20), ("c", 1, 3)]


def test_pending_rewrite_allows_appends_to_other_partitions(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2)))
    with crash_in_publish(table), pytest.raises(SimulatedCrash):
        rewrite_partitions(table, table.read())
    table.append(rows(("c", 2, 3)))
    table.append_to_partition(None, rows(("d", None, 4)))
    finish_pending_rewrites(table)
    assert read_table_rows(table) == [
        ("a", 1, 1),
        ("b", 1, 2),
        ("c", 2, 3),
        ("d", None, 4),
    ]


def test_scratch_tables_are_stored_in_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(Path(checkpoint_dir).name in file for file in files)
