"""Write datasets and reports, and read written CSV datasets back.

A dataset is a directory of part files written in parallel. Each write overwrites the entire dataset.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import StructType

from threadlens.filesystem import Folder

Result = TypeVar("Result")

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Sentinel for options that cannot be disabled. Unicode reserves this code point, so it should not occur in text.
_UNICODE_NONCHARACTER = "\ufdd0"

# RFC 4180 with no trimming or conversion, so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": _UNICODE_NONCHARACTER,
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}
_CONCURRENT_JOBS = 8

# Entries that Spark writes to a dataset directory: marker files, checksums, part files and partitions.
_DATASET_ENTRY_PATTERN = r"[._].*|part-.*|\w+=.*"


def check_safe_to_overwrite(
    spark: SparkSession, path: str, *allowed_entries: str
) -> None:
    """Raise `FileExistsError` if overwriting `path` would delete anything but previous output or `allowed_entries`."""
    names = Folder(spark, path).names()
    if unexpected := [
        name
        for name in names
        if name not in allowed_entries
        and not re.fullmatch(_DATASET_ENTRY_PATTERN, name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of an earlier result"
        )


def write_table(
    df: DataFrame, path: str, file_format: str = "csv", partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the dataset at `path`. For CSV, array, struct and map columns are serialized as JSON."""
    check_safe_to_overwrite(df.sparkSession, path)
    options = {"partitionOverwriteMode": "STATIC", **_TIMESTAMP_OPTIONS}
    if file_format == "csv":
        nested_columns = [
            name
            for name, data_type in df.dtypes
            if data_type.startswith(("array", "struct", "map"))
        ]
        df = df.withColumns({name: to_json(name) for name in nested_columns})
        options |= CSV_DIALECT
    df.write.options(**options).save(
        path, format=file_format, mode="overwrite", partitionBy=list(partition_by)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a dataset that `write_table` wrote with this schema, keeping empty strings distinct from nulls."""
    if file_format != "csv":
        return (
            spark.read.schema(schema)
            .load(path, format=file_format)
            .select(*schema.names)
        )
    nested_types = {
        field.name: field.dataType
        for field in schema
        if field.dataType.simpleString().endswith(">")
    }
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            field.name, "string" if field.name in nested_types else field.dataType
        )
    # An unquoted empty field is always null. The sentinel `nullValue` preserves a quoted empty field as ''.
    df = (
        spark.read.schema(csv_schema)
        .options(**CSV_DIALECT, nullValue=_UNICODE_NONCHARACTER)
        .csv(path)
    )
    return df.select(*schema.names).withColumns(
        {name: from_json(name, data_type) for name, data_type in nested_types.items()}
    )


def write_listings(df: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Overwrite `path` with `df` partitioned by `listing`, and read the result back."""
    write_table(df, path, file_format, partition_by=["listing"])
    return read_table(df.sparkSession, path, df.schema, file_format)


def write_reports(reports: DataFrame, path: str) -> None:
    """Overwrite `path` with a Markdown file `report=<name>/<name>.md` for each row's `report` and `text`."""
    write_table(reports.select("report", "text"), path, "text", partition_by=["report"])
    output_folder = Folder(reports.sparkSession, path)
    for partition in output_folder.names():
        if partition.startswith("report="):
            (part_file,) = (
                name
                for name in output_folder.names(partition)
                if name.startswith("part-")
            )
            output_folder.rename(
                f"{partition}/{part_file}",
                f"{partition}/{partition.removeprefix('report=')}.md",
            )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
