from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, format_string

from tests.support import rows, scanned_rows
from threadlens.filesystem import Folder
from threadlens.scratch import IterationCheckpoint, materialize, shared_root
from threadlens.sources.sinks import (
    read_table,
    run_concurrently,
    write_listings,
    write_table,
)
from threadlens.sources.stored_table import StoredTable, add_to_running_totals

TEXTS = [
    "001",
    ' a, "b"\r\n\\ ',
    "",
    None,
    "null",
    "NA",
    "\n",
    '"',
    "#",
    "é😀",
    "\r",
    "\\N",
    "\0",
    '\0"\0,\0',
]


def pairs(spark, *values):
    return spark.createDataFrame(values, "key string, value bigint")


@pytest.mark.parametrize("file_format", ["csv", "parquet", "json", "orc"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    timestamp = datetime(2023, 11, 5, 4, 0, 0, 123456, tzinfo=UTC)
    records = [
        (text, [text, "x"], 0.1 + 0.2, 2**62 + 1, True, timestamp, date(2024, 2, 29))
        for text in TEXTS
    ]
    schema = "text string, tokens array<string>, ratio double, score bigint, flag boolean, at timestamp, day date"
    input_df = spark.createDataFrame([*records, (None,) * 7], schema)
    write_table(input_df, str(tmp_path), file_format)
    assert rows(read_table(spark, str(tmp_path), input_df.schema, file_format)) == rows(
        input_df
    )


def test_overwriting_listings_removes_stale_partitions(spark, tmp_path):
    listings_df = spark.createDataFrame(
        [("latest", "a"), ("007", "b")], ["listing", "id"]
    )
    write_listings(listings_df, str(tmp_path))
    assert rows(write_listings(listings_df.filter("id = 'b'"), str(tmp_path))) == [
        ("007", "b")
    ]
    assert [path.name for path in tmp_path.glob("listing=*")] == ["listing=007"]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_run_concurrently_propagates_job_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_upserts_insert_update_and_delete_by_key(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"])
    stored_table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 1)))
    stored_table.upsert(
        pairs(spark, ("a", None), ("b", 0), ("d", 2)), delete_if=col("value") == 0
    )
    assert rows(stored_table.read()) == [("a", None), ("c", 1), ("d", 2)]
    assert rows(
        stored_table.read(
            before=1, matching=pairs(spark, ("b", 0), ("b", 0)).select("key")
        )
    ) == [("b", 1)]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.upsert(pairs(spark, ("a", 1)), version=0)
    stored_table.upsert(pairs(spark, ("a", 2), ("half", 2)), version=1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rows(stored_table.read()) == [("a", 1)]
    stored_table.upsert(pairs(spark, ("a", 3)), version=1)
    assert rows(stored_table.read()) == [("a", 3)]


def test_running_totals_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"], compact_every=2)
    for version in [0, 1, 1, 2, 2, 3, 0]:
        stored_table.upsert(
            add_to_running_totals(
                stored_table, pairs(spark, ("all", 1), (f"v{version}", 1)), version
            ),
            version,
        )
    assert rows(stored_table.read()) == [
        ("all", 4),
        ("v0", 1),
        ("v1", 1),
        ("v2", 1),
        ("v3", 1),
    ]


def test_compaction_does_not_rewrite_old_rows_and_preserves_deletes(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"], compact_every=2)
    for row in [
        ("gone", 1),
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("gone", 0),
        ("a", 4),
        ("b", 5),
    ]:
        stored_table.upsert(pairs(spark, row), delete_if=col("value") == 0)
    assert rows(stored_table.read()) == [("a", 4), ("b", 5)]
    version_ranges = {
        tuple(map(int, Path(file).parent.name.split("-")))
        for file in stored_table.read().inputFiles()
    }
    assert version_ranges == {(0, 3), (4, 5), (6, 6)}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "k8s://https://cluster.example"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_key_lookup_scan_size_does_not_grow_with_table_size(spark, tmp_path):
    def count_scanned_rows(num_rows: int) -> int:
        stored_table = StoredTable(spark, str(tmp_path / str(num_rows)), ["key"])
        stored_table.upsert(
            spark.range(num_rows, 0, -1, numPartitions=1).select(
                format_string("%07d", "id").alias("key")
            )
        )
        lookup_keys = [
            (f"{number:07d}",)
            for number in (5, 12_345, *range(num_rows - 9, num_rows + 5))
        ]
        matched_df = stored_table.read(
            matching=spark.createDataFrame(lookup_keys, "key string")
        )
        assert matched_df.count() == 12
        return scanned_rows(matched_df)

    assert count_scanned_rows(30_000) == count_scanned_rows(300_000) <= 3000


def test_iteration_checkpoint_deletes_only_its_previous_checkpoints(spark, tmp_path):
    checkpoint = IterationCheckpoint(spark, "numbers")
    first_df = checkpoint.save(spark.range(3))
    (previous_file, *_), second_df = first_df.inputFiles(), checkpoint.save(
        first_df.select(first_df.id + 1)
    )
    assert (
        rows(second_df) == [(1,), (2,), (3,)]
        and not Path(previous_file.removeprefix("file:")).exists()
    )
    (tmp_path / "kept").mkdir()
    with pytest.raises(ValueError, match="not a temporary folder"):
        Folder(spark, str(tmp_path)).discard_temporary("kept")
