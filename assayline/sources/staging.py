"""Staging directories that hold replacement data for a table or some of its partitions.

A stage is stored next to its table. It gets a ``_STAGED`` marker once fully written and a
``_PUBLISHED`` marker once copied to the table. In between it is pending: the table may be
partially overwritten, but publishing the stage again completes the overwrite.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from assayline.sources import storage

_WHOLE, _PARTIAL = "table", "partitions"
_STAGED, _PUBLISHED = "_STAGED", "_PUBLISHED"


@dataclass(frozen=True)
class Stage:
    """Staged data at ``path`` that replaces matching partitions, or the full table if ``whole``."""

    spark: SparkSession
    path: str
    whole: bool

    def is_pending(self) -> bool:
        """Return whether the stage is fully written but not yet fully published."""
        is_staged = storage.exists(self.spark, f"{self.path}/{_STAGED}")
        return is_staged and not storage.exists(self.spark, f"{self.path}/{_PUBLISHED}")

    def publish(self, copy_to_table: Callable[["Stage"], object]) -> None:
        """Copy the staged data to the table. If the copy is interrupted, the stage stays pending."""
        storage.touch(self.spark, f"{self.path}/{_STAGED}")
        copy_to_table(self)
        storage.touch(self.spark, f"{self.path}/{_PUBLISHED}")


@contextmanager
def new_stage(
    spark: SparkSession,
    table_path: str,
    whole: bool,
    copy_to_table: Callable[[Stage], object],
) -> Iterator[Stage]:
    """Yield an empty stage, then publish it if the block succeeds or delete it if the block fails."""
    folder = storage.ManagedFolder(
        spark, _staging_root(table_path), _WHOLE if whole else _PARTIAL
    )
    stage = Stage(spark, folder.path, whole)
    try:
        yield stage
    except Exception:
        folder.remove()
        raise
    stage.publish(copy_to_table)
    folder.remove()


def list_pending_stages(spark: SparkSession, table_path: str) -> list[Stage]:
    """List the table's stages whose publishing is in progress or was interrupted."""
    root = _staging_root(table_path)
    names = storage.list_dir(spark, root)
    stages = [Stage(spark, f"{root}/{name}", name.startswith(_WHOLE)) for name in names]
    return [stage for stage in stages if stage.is_pending()]


def _staging_root(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_rewrites"
