"""Propagate upstream deletions by writing a successor archive with deleted items' text and authors redacted.

A purge never modifies or deletes the source archive. The original text remains until the owner switches to the
successor and deletes the old folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from threadlens import schemas
from threadlens.filesystem import Folder
from threadlens.operators.deletions import (
    DELETION_MARKER_COLUMNS,
    find_deletion_markers,
    redact_deleted,
)
from threadlens.plans.dumps import TableImport
from threadlens.scratch import materialize
from threadlens.sources.archive import Archive, deletion_markers_table
from threadlens.sources.sinks import run_concurrently

# These tables embed text in raw responses and files, where a purge cannot redact it.
UNPARSED_TABLES = ("thread_dumps", "listing_files")


def purge_archive(archive: Archive, output: str) -> Archive:
    """Copy the archive to the empty folder `output`, redacting every snapshot of each deleted item.

    All rows and columns are preserved, as are titles and the comments on a deleted post. The successor stores the
    deletion markers, so later loads cannot restore redacted text, and inherits the ledger of imported dump files.
    `UNPARSED_TABLES` and quarantined lines are excluded because they may contain unparsed text.

    Each table is written atomically, and repeating the call resumes an interrupted purge. An output folder with any
    other content is rejected, including a previous purge of an archive that has since changed.
    """
    tables = [
        name
        for name in schemas.TABLES
        if name not in UNPARSED_TABLES and archive.has_table(name)
    ]
    if DELETION_MARKER_COLUMNS.keys().isdisjoint(tables):
        raise FileNotFoundError(f"{archive.folder} holds neither posts nor comments")
    if any(
        TableImport(archive, name).is_unfinished() for name in DELETION_MARKER_COLUMNS
    ):
        raise RuntimeError(
            f"complete the stopped import into {archive.folder} before purging it"
        )
    _claim_output_folder(Folder(archive.spark, output), archive, tables)
    successor = Archive(archive.spark, output)
    run_concurrently(
        archive.spark,
        *(partial(_copy_purged_table, archive, successor, name) for name in tables),
    )
    return successor


def unpurged_files(archive: Archive, table: str) -> DataFrame:
    """Return the `path` of each raw table file that a purge would change, with the number of affected `rows`."""
    text_col = DELETION_MARKER_COLUMNS[table]
    markers = materialize(
        find_deletion_markers(archive.table(table), text_col), "deletion-marks"
    )
    content = struct(text_col, "author")
    path = col("_metadata.file_path").alias("path")
    stored_df = archive.table(table).select(
        "id", "row_no", text_col, "author", content.alias("stored"), path
    )
    changed_df = redact_deleted(stored_df, markers, text_col).filter(
        ~content.eqNullSafe(col("stored"))
    )
    return changed_df.groupBy("path").agg(count("*").alias("rows"))


def _claim_output_folder(output: Folder, archive: Archive, tables: list[str]) -> None:
    """Mark the folder with a fingerprint of the archive's path and table sizes so that a retry can recognize it."""
    source = Folder(archive.spark, archive.folder)
    source_state = [
        source.path,
        *(f"{name} {source.size(f'{name}.parquet')}" for name in tables),
    ]
    marker_name = f"_purge-of-{hashlib.sha256(repr(source_state).encode()).hexdigest()}"
    if output.names() and not output.contains(marker_name):
        raise FileExistsError(
            f"{output.path} is neither empty nor a purge of {source.path} as it is now"
        )
    output.create(marker_name)


def _copy_purged_table(archive: Archive, successor: Archive, name: str) -> None:
    df = archive.table(name)
    if name not in DELETION_MARKER_COLUMNS:
        _write_if_absent(successor, name, lambda: df)
        return
    _write_if_absent(
        successor,
        deletion_markers_table(name),
        lambda: find_deletion_markers(df, DELETION_MARKER_COLUMNS[name]),
    )
    TableImport(successor, name).inherit(TableImport(archive, name))
    _write_if_absent(successor, name, lambda: successor.honour_deletions(name, df))


def _write_if_absent(
    archive: Archive, name: str, build_df: Callable[[], DataFrame]
) -> None:
    if not archive.has_table(name):
        staging_dir = f"_{name}-{uuid.uuid4().hex}"
        build_df().write.parquet(f"{archive.folder}/{staging_dir}")
        Folder(archive.spark, archive.folder).rename(staging_dir, f"{name}.parquet")
