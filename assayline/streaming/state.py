"""State store defaults for streaming queries. Explicit session settings take precedence."""

from pyspark.sql import SparkSession

_PROVIDER_CLASS_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def get_rocksdb_state_config(spark: SparkSession, long_running: bool) -> dict[str, str]:
    """Return RocksDB settings that keep state on disk, so that it can exceed the heap size.

    Long-running queries use changelog checkpointing to keep commits short. Queries that exit when
    drained checkpoint full snapshots, or each run would replay the changelogs of all earlier runs.
    """
    defaults = {
        _PROVIDER_CLASS_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: str(long_running),
    }
    return {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
