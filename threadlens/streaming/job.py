"""Shared streaming logic: reading an inbox, deduplication, and exactly-once batch processing.

No job uses a watermark, because posts can arrive years late and must still be counted. Seen ids and results are
kept in stored tables, versioned by batch id.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from threadlens import schemas
from threadlens.operators.joins import is_small
from threadlens.operators.snapshots import keep_first
from threadlens.scratch import TEMP_WRITE_OPTIONS
from threadlens.sources.sinks import run_concurrently
from threadlens.sources.stored_table import StoredTable


def read_inbox(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of an archive table."""
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
        .options(**options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for resumable streaming jobs that keep their tables and checkpoint in one shared folder."""

    # The archive table of each input stream, in the order of the arguments to `prepare`.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to its inputs."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of prepared rows. If interrupted, it is retried with the same batch and id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results stored so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or process only available data if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, blocking until done."""
        self.start(*streams).awaitTermination()

    def stage(self, batch: DataFrame, name: str = "current_batch") -> DataFrame:
        """Materialize the batch as Parquet and read it back. A stateful job must do this first.

        This runs the stateful plan exactly once, even if the batch is already committed. Downstream queries get
        size statistics and adaptive query execution, which Spark disables in a stateful stream's own session.
        """
        path = f"{self.folder}/{name}"
        batch.write.options(**TEMP_WRITE_OPTIONS).parquet(path, mode="overwrite")
        return self.spark.read.schema(batch.schema).parquet(path)

    def table(
        self, name: str, key: Sequence[str], prefer: Sequence[Column | str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key, prefer)


class DeduplicatingStreamJob(StreamJob):
    """A job that deduplicates by id, keeping the row with the lowest `row_no` in the first batch containing the id.

    The only deduplication state is a sorted table of seen ids, from which each batch reads just the pages
    around its own ids. Rows with a null id are treated as duplicates of each other.
    """

    # The deduplication key columns, most selective first.
    identity: tuple[str, ...] = ("id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("seen", self.identity)

    def measure(self, new_records: DataFrame) -> DataFrame:
        """Return the `identity` columns and those that `add` needs. Drop text columns here to avoid staging them."""
        return new_records

    @abstractmethod
    def add(self, new_records: DataFrame, batch_id: int) -> None:
        """Write the deduplicated output of `measure`. If interrupted, it is retried with the same rows and batch id."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self.stage(
            self.measure(
                self._first_arrivals(batch.fillna("", self.identity), batch_id)
            )
        )
        mark_seen = partial(
            self.seen.upsert, new_records.select(*self.identity), batch_id
        )
        run_concurrently(
            self.spark, mark_seen, partial(self.add, new_records, batch_id)
        )

    def _first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate with one shuffle. The anti-join on seen ids precedes it, or reuses it if too large to broadcast."""
        key = self.seen.key
        if not self.seen.exists(before=batch_id):
            return keep_first(batch, key, ["row_no"])
        seen_keys = self.seen.stored_keys(near=batch, before=batch_id)
        if is_small(seen_keys):
            return keep_first(
                batch.join(broadcast(seen_keys), key, "left_anti"), key, ["row_no"]
            )
        return keep_first(batch, key, ["row_no"]).join(seen_keys, key, "left_anti")
