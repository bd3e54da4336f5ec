"""Import posts and comments from JSON Lines dump files into an archive."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from threadlens import schemas
from threadlens.filesystem import Folder
from threadlens.functions.text import WHITE_SPACE
from threadlens.functions.values import parse_as_type
from threadlens.plans.collect import LATEST
from threadlens.sources.archive import Archive
from threadlens.sources.file_ledger import FILES_PER_BATCH, iter_unprocessed_batches
from threadlens.sources.file_tree import FileTree
from threadlens.sources.raw_records import next_row_number
from threadlens.sources.sinks import run_concurrently, write_table
from threadlens.sources.stored_table import StoredTable
from threadlens.sources.text_lines import read_numbered_lines
from threadlens.sources.thread_dumps import OK, with_json_object

# Maps each raw table to its source subfolder in the dump directory.
DUMP_FOLDERS = {"raw_posts": "posts", "raw_comments": "comments"}

# Matches the temporary file names that copy tools use while a write is in progress.
_UNFINISHED_FILE_PATTERN = r"(?:/[._][^/]*|\._COPYING_)\z"
_SKIPPED_FILES_PATH = "imports/skipped_files"


def import_dumps(
    archive: Archive, dump_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Append files under `<dump_dir>/posts` and `<dump_dir>/comments` that have not been imported yet.

    Files may be compressed. Large files are always parsed in parallel, and also read in parallel if they are
    splittable (uncompressed, bzip2 or multi-frame Zstandard). Rows are numbered by path and line within each batch,
    so the result does not depend on the input splits. See `skipped_files` for files that were not imported.
    """
    tree = FileTree(archive.spark, dump_dir)
    path = col("path")
    folder = regexp_extract(path, "^([^/]*)/", 1)
    reason = when(~folder.isin(*DUMP_FOLDERS.values()), "no_table").when(
        path.rlike(_UNFINISHED_FILE_PATTERN), "unfinished"
    )
    skipped_df = tree.files.withColumn("reason", reason).dropna(subset="reason")
    jobs = [
        partial(
            write_table,
            skipped_df,
            f"{archive.folder}/{_SKIPPED_FILES_PATH}",
            "parquet",
        )
    ]
    for table, subfolder in DUMP_FOLDERS.items():
        files = tree.files.filter(reason.isNull() & (folder == subfolder))
        jobs.append(
            partial(TableImport(archive, table).run, tree, files, files_per_batch)
        )
    run_concurrently(archive.spark, *jobs)


def skipped_files(archive: Archive) -> DataFrame:
    """Return the `path`, `size` and `reason` for each file skipped by the last import.

    The reason is 'no_table' for files outside the two source folders, or 'unfinished' for temporary file names.
    """
    return archive.spark.read.parquet(f"{archive.folder}/{_SKIPPED_FILES_PATH}")


class TableImport:
    """Appends dump files to one raw table with exactly-once semantics.

    Each batch is first recorded in the file ledger, then written to a hidden staging folder. Renaming that folder
    commits the batch, and its part files are then moved into the table. The next run resumes an interrupted import.

    Attributes:
        imported_files: Ledger with the `path` of every imported file.
        quarantine: Each invalid `line` with its `path`, `line_no` and `reason` ('malformed' or 'no_id').
    """

    def __init__(self, archive: Archive, table: str):
        self._archive, self._table = archive, table
        self._fields = {
            name: dtype
            for name, dtype in schemas.TABLES[table].items()
            if name != "row_no"
        }
        self._folder = Folder(archive.spark, archive.path(table))
        state_dir = f"{archive.folder}/imports/{table}"
        self.imported_files = StoredTable(archive.spark, f"{state_dir}/files", ["path"])
        self.quarantine = StoredTable(
            archive.spark, f"{state_dir}/quarantine", ["path", "line_no"]
        )

    def run(self, tree: FileTree, files: DataFrame, files_per_batch: int) -> None:
        for batch_id, batch_files in iter_unprocessed_batches(
            self.imported_files, files, files_per_batch
        ):
            batch_dir = _batch_folder(batch_id)
            if not self._folder.contains(batch_dir):
                lines = read_numbered_lines(tree, batch_files, self._parse)
                is_valid = col("status") == OK
                invalid_df = lines.filter(~is_valid).select(
                    "path", "line_no", col("status").alias("reason"), "line"
                )
                self.quarantine.upsert(invalid_df, batch_id)
                self._commit(lines.filter(is_valid), batch_dir)
            for file_name in self._folder.names(batch_dir):
                if file_name.startswith("part-"):
                    self._folder.rename(f"{batch_dir}/{file_name}", file_name)

    def is_unfinished(self) -> bool:
        """Return whether the last import recorded a batch but did not move all of its rows into the table."""
        if not self.imported_files.exists():
            return False
        batch_dir = _batch_folder(self.imported_files.next_version() - 1)
        return not self._folder.contains(batch_dir) or any(
            f.startswith("part-") for f in self._folder.names(batch_dir)
        )

    def inherit(self, source: TableImport) -> None:
        """Copy the file ledger of another archive's completed import, for a table seeded with that import's rows."""
        if source.imported_files.exists():
            files = source.imported_files.read()
            self.imported_files.upsert(files, 0)
            # Every import starts by resuming the last batch, so that batch must be empty.
            self.imported_files.upsert(files.limit(0), 1)

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Add the parsed `record` and its `status` (null for blank lines). Keep raw text only for invalid lines."""
        parsed_df = with_json_object(lines, "line", self._fields, "record")
        status = col("status")
        has_content = col("line").rlike(f"[^{WHITE_SPACE}]")
        return parsed_df.withColumns(
            {
                "line": when(status != OK, col("line")),
                "status": when(has_content, status),
            }
        )

    def _commit(self, lines: DataFrame, batch_dir: str) -> None:
        typed_cols = (
            parse_as_type(col("record")[name], dtype).alias(name)
            for name, dtype in self._fields.items()
        )
        row_no = col("ordinal") + next_row_number(self._archive, self._table)
        staging_dir = f"{batch_dir}-{uuid.uuid4().hex}"
        df = lines.select(row_no.alias("row_no"), *typed_cols).fillna(
            {"listing": LATEST}
        )
        self._archive.honour_deletions(self._table, df).write.parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        self._folder.rename(staging_dir, batch_dir)


def _batch_folder(batch_id: int) -> str:
    return f"_import-{batch_id:06d}"
