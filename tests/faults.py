"""Fault injection helpers that simulate mid-write crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from assayline.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_in_write(table: Table, after_rows: int | None = None) -> Iterator[None]:
    """Make the next write to ``table`` raise after saving some or all of its rows."""
    original_save = Table.save

    def save_and_crash(self: Table, df, *args, **kwargs) -> int:
        if self.path != table.path:
            return original_save(self, df, *args, **kwargs)
        original_save(
            self, df if after_rows is None else df.limit(after_rows), *args, **kwargs
        )
        raise SimulatedCrash

    with patch.object(Table, "save", save_and_crash):
        yield


def crash_in_publish(table: Table):
    """Crash a rewrite of ``table`` after deleting the old rows and writing only one new row."""
    return crash_in_write(table, after_rows=1)


@contextmanager
def executors_lost_before_write(table: Table) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output before each write to ``table``."""
    original_save = Table.save
    spark_env = table.spark.sparkContext._jsc.sc().env()

    def drop_shuffle_output_and_save(self: Table, *args, **kwargs) -> int:
        if self.path == table.path:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_save(self, *args, **kwargs)

    with patch.object(Table, "save", drop_shuffle_output_and_save):
        yield
