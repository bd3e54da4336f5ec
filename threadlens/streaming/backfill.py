"""Backfill a streaming job from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens import schemas
from threadlens.scratch import TEMP_WRITE_OPTIONS
from threadlens.sources.archive import Archive
from threadlens.sources.replay import split_into_batches
from threadlens.streaming.job import StreamJob, read_inbox

IDS_PER_STATE_PARTITION = 5_000_000
_MIN_FILE_ROWS = 2_000


def backfill(job: StreamJob, archive: Archive, num_batches: int) -> DataFrame:
    """Replay the archive through `<folder>/inbox/<table>` in load order and return the job's result."""
    row_counts = {name: archive.table(name).count() for name in job.inputs}
    batches = {
        name: split_into_batches(
            archive.table(name), col(schemas.LOAD_ORDER[name]), num_batches
        )
        for name in row_counts
    }
    session = _session_for_state(job.spark, sum(row_counts.values()))
    num_cores = job.spark.sparkContext.defaultParallelism

    def publish_batch(name: str, batch_index: int) -> DataFrame:
        """Write a batch to the inbox and return its stream. One task reads a small file, so aim for a file per core."""
        inbox = f"{job.folder}/inbox/{name}"
        rows_per_file = max(
            row_counts[name] // (num_batches * num_cores), _MIN_FILE_ROWS
        )
        batches[name][batch_index].write.options(
            **TEMP_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
        ).parquet(inbox, mode="append")
        return read_inbox(session, inbox, name)

    for batch_index in range(num_batches):
        job.catch_up(*(publish_batch(name, batch_index) for name in job.inputs))
    return job.result()


def _session_for_state(spark: SparkSession, num_ids: int) -> SparkSession:
    """Clone the session with enough shuffle partitions to hold the streaming state of `num_ids` ids.

    The partition count is fixed when a stream first starts, and adaptive query execution does not adjust it.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_ids // IDS_PER_STATE_PARTITION
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
