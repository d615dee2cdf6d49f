"""Look up which event ids already exist in Silver without a full table scan per batch."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from assayline.jobs.silver import EVENT_KEY
from assayline.sources import storage
from assayline.sources.table import Partition, Table
from assayline.streaming.journal import Journal


class StoredIdJournal:
    """A journal of the event ids in all Silver partitions, for one run of a stream.

    It is built from the data files rather than the stream's intended writes, so it is accurate
    after a partial write or a load by another job. The first batch of a run lists all files.
    Tables have one writer at a time, so later batches list only the previous batch's partitions.
    """

    def __init__(self, silver: Table, path: str):
        self._silver = silver
        self._journal = Journal(silver.spark, path, EVENT_KEY)
        self._filings = int(storage.read_text(silver.spark, f"{path}/_filings") or 0)
        self._known_files = self._journal.sources(self._filings)
        self._days_to_list: list[Partition] | None = None

    def among(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored ids that a Bronze batch, about to be merged, may duplicate."""
        self._take_in_new_files()
        self._days_to_list = [
            row[0] for row in batch_df.select("ingest_date").distinct().collect()
        ]
        return self._journal.find(batch_df.select(EVENT_KEY), self._filings)

    def _take_in_new_files(self) -> None:
        listed_files = set(
            map(unquote, self._silver.read(self._days_to_list).inputFiles())
        )
        if self._days_to_list is None and not self._known_files <= listed_files:
            # Rebuild the journal: table maintenance replaced files and may have deleted events.
            self._known_files = set()
            self._count_filings(0)
        if new_files := sorted(listed_files - self._known_files):
            reader = self._silver.spark.read.schema("event_id string").format(
                self._silver.format
            )
            self._journal.file(reader.load(new_files), self._filings, new_files)
            self._known_files.update(new_files)
            self._count_filings(self._filings + 1)

    def _count_filings(self, entry_count: int) -> None:
        storage.write_text(
            self._silver.spark, f"{self._journal.path}/_filings", str(entry_count)
        )
        self._filings = entry_count
