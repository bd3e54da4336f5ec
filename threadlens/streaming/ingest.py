"""The streaming job that ingests raw responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from threadlens import schemas
from threadlens.operators.snapshots import drop_redeliveries, union_listings
from threadlens.operators.taxonomy import Taxonomy
from threadlens.sources.sinks import read_table, run_concurrently, write_table
from threadlens.sources.thread_dumps import (
    OK,
    parse_dumps,
    rejected_dumps,
    thread_comments,
    thread_posts,
)
from threadlens.streaming.job import StreamJob


class ThreadIngest(StreamJob):
    """Splits raw responses into the 'posts', 'comments' and 'quarantine' tables, ingesting each dump once.

    The tables are partitioned by batch and listing. A retried batch overwrites its own partition.
    Dumps are deduplicated against the output of earlier batches, so the job needs no other state.
    """

    inputs = ("thread_dumps",)

    def __init__(self, spark: SparkSession, folder: str, taxonomy: Taxonomy):
        super().__init__(spark, folder)
        self._tables = {
            "posts": partial(thread_posts, taxonomy=taxonomy),
            "comments": partial(thread_comments, taxonomy=taxonomy),
            "quarantine": rejected_dumps,
        }

    def prepare(self, dumps: DataFrame) -> DataFrame:
        return dumps

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.stage(parse_dumps(self._unseen(batch, batch_id)))
        writes = (
            partial(
                write_table,
                transform(parsed),
                f"{self.folder}/{name}/batch={batch_id}",
                "parquet",
                ["listing"],
            )
            for name, transform in self._tables.items()
        )
        run_concurrently(self.spark, *writes)

    def written(self, name: str) -> DataFrame:
        """Read one of the three output tables."""
        empty_dumps = self.spark.createDataFrame(
            [], schemas.to_ddl(schemas.TABLES["thread_dumps"])
        )
        schema = self._tables[name](parse_dumps(empty_dumps)).schema
        return read_table(self.spark, f"{self.folder}/{name}", schema, "parquet")

    def result(self) -> DataFrame:
        """Return the `status`, post id and comment count of each ingested dump."""
        counts = (
            self.written("comments")
            .groupBy("dump_id")
            .agg(count("*").cast("int").alias("comment_count"))
        )
        return (
            self.written("posts")
            .select(
                "dump_id",
                "listing",
                lit(OK).alias("status"),
                col("id").alias("post_id"),
            )
            .join(counts, "dump_id", "left")
            .unionByName(
                self.written("quarantine").select("dump_id", "listing", "status"),
                allowMissingColumns=True,
            )
            .fillna({"comment_count": 0})
        )

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate dumps within and across batches. Ids are increasing, so a range filter skips most old files."""
        dumps = drop_redeliveries(batch, "dump_id")
        dump_id = col("dump_id")
        if batch_id == 0:
            return dumps
        min_id, max_id = batch.agg(F.min(dump_id), F.max(dump_id)).first()
        reader = self.spark.read.schema("dump_id bigint, batch bigint, listing string")
        written = union_listings(
            reader.parquet(f"{self.folder}/{name}") for name in ("posts", "quarantine")
        )
        already_ingested = written.filter(
            (col("batch") < batch_id) & dump_id.between(min_id, max_id)
        )
        return dumps.join(already_ingested, "dump_id", "left_anti")
