"""A folder of Parquet tables with a forum's snapshots, labels and language resources."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadlens import schemas
from threadlens.filesystem import Folder
from threadlens.operators.deletions import DELETION_MARKER_COLUMNS, redact_deleted
from threadlens.operators.features import (
    EnrichmentResources,
    enrich_comments,
    preprocess,
    score_posts,
    time_features,
    word_counts,
)
from threadlens.operators.scoring import Lexicon
from threadlens.operators.snapshots import get_first_snapshots, stack_kinds
from threadlens.operators.taxonomy import Taxonomy
from threadlens.operators.tokens import Vocabulary
from threadlens.scratch import scratch_folder
from threadlens.sources.packed_files import unpack_files


def deletion_markers_table(name: str) -> str:
    """Return the name of the table that stores a raw table's deletion markers after a purge."""
    return f"{name}_deleted"


class Archive:
    """Lazily reads the tables in `schemas.TABLES` from `<folder>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has_table(self, name: str) -> bool:
        return Folder(self.spark, self.folder).contains(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
            self.path(name)
        )

    def honour_deletions(self, name: str, snapshots: DataFrame) -> DataFrame:
        """Redact snapshots whose id has a deletion marker for the given raw table. No-op before the first purge."""
        if not self.has_table(deletion_markers_table(name)):
            return snapshots
        markers = self.spark.read.schema(
            schemas.to_ddl(schemas.DELETION_MARKER)
        ).parquet(self.path(deletion_markers_table(name)))
        return redact_deleted(snapshots, markers, DELETION_MARKER_COLUMNS[name])

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy(self.table("taxonomy"))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("lexicon"))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.table("stopwords"), self.table("lemmas"))

    @property
    def resources(self) -> EnrichmentResources:
        return EnrichmentResources(self.taxonomy, self.lexicon, self.vocabulary)

    def posts(self) -> DataFrame:
        """Return the first snapshot with a valid timestamp for each post."""
        return get_first_snapshots(self.table("raw_posts"))

    def comments(self) -> DataFrame:
        """Return the first snapshot with a valid timestamp for each comment."""
        return get_first_snapshots(self.table("raw_comments"))

    def scored_posts(self) -> DataFrame:
        return score_posts(self.posts(), self.lexicon)

    def scored_comments(self) -> DataFrame:
        return enrich_comments(self.comments(), self.lexicon)

    def scored_writings(self) -> DataFrame:
        """Return the union of scored posts and comments, distinguished by `kind`."""
        return stack_kinds(self.scored_posts(), self.scored_comments())

    def measured_posts(self) -> DataFrame:
        """Return scored posts with word counts and calendar features."""
        return time_features(word_counts(self.scored_posts()))

    def tokenized_posts(self) -> DataFrame:
        return preprocess(self.posts(), self.vocabulary)

    def tokenized_comments(self) -> DataFrame:
        return preprocess(self.comments(), self.vocabulary)

    def unpacked_listing_files(self) -> str:
        """Unpack the listing files into a directory tree in shared scratch space and return its root."""
        root = scratch_folder(self.spark, "listing-files")
        unpack_files(self.table("listing_files"), root)
        return root
