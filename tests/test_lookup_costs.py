"""Lookup cost for a batch of recent keys and a few late-arriving ones must stay roughly constant as history grows."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, lpad

from tests.support import MONDAY_NOON, rows, scanned_rows
from threadlens.plans.incremental import DailyActivity
from threadlens.sources.key_ranges import covering_ranges
from threadlens.sources.stored_table import StoredTable
from threadlens.streaming.comments import EarlyComments, ThreadBursts
from threadlens.streaming.posts import LiveDailyActivity

RECENT, LATE = 5000, 20


def site_id(number: int) -> str:
    return np.base_repr(number, 36).lower().zfill(7)


def get_lookup_numbers(history_size: int) -> list[int]:
    late_numbers = range(777, history_size - RECENT, (history_size - RECENT) // LATE)
    return [*late_numbers, *range(history_size - RECENT, history_size)]


def generate_synthetic_rows(numbers: DataFrame, id_offset: int = 0) -> DataFrame:
    """Generate one row per number, usable as a post or as a comment on the post with that number."""

    def to_base36_id(number):
        return lpad(F.lower(conv(number.cast("string"), 10, 36)), 7, "0")

    number = col("number")
    constants = {
        "title": "good",
        "selftext": "",
        "subreddit": "chess",
        "category": "Games",
        "score": 1,
        "num_comments": 0,
    }
    id_cols = {
        "id": to_base36_id(number + id_offset),
        "post_id": to_base36_id(number),
        "row_no": number + id_offset,
    }
    literal_cols = {name: lit(value) for name, value in constants.items()}
    return numbers.toDF("number").withColumns(
        {**id_cols, **literal_cols, "created_utc": number / 10 + MONDAY_NOON}
    )


def count_rows_read(action: Callable[[], None]) -> int:
    """Run the action and return the number of stored rows scanned by its lookups."""
    original_scan, lookups = StoredTable._scan, []

    def spy_scan(
        stored_table: StoredTable, parts: list, near: DataFrame | None
    ) -> DataFrame:
        scanned_df = original_scan(stored_table, parts, near)
        lookups.append(scanned_df.select(*stored_table.key))
        return scanned_df

    with patch.object(StoredTable, "_scan", spy_scan):
        action()
    return sum(map(scanned_rows, lookups))


@pytest.mark.parametrize("listed", [200, 100_000])
@pytest.mark.parametrize(
    ("key_of", "key_type"),
    [
        (site_id, "string"),
        (int, "bigint"),
        (lambda days: date.min + timedelta(days), "date"),
    ],
)
def test_ranges_cover_all_keys_with_few_false_positives(
    spark, key_of, key_type, listed
):
    numbers = [*get_lookup_numbers(300_000), 3_000_000]
    keys = spark.createDataFrame(
        [(key,) for key in [*map(key_of, numbers), None]], f"key {key_type}"
    )
    number_by_key = {key_of(number): number for number in numbers}
    ranges = [
        range(number_by_key[lower], number_by_key[upper] + 1)
        for lower, upper in covering_ranges(keys, listed=listed)
    ]
    covered = [number for key_range in ranges for number in key_range]
    assert (
        set(numbers) <= set(covered)
        and covered == sorted(set(covered))
        and len(covered) < 2 * len(numbers)
    )


def test_arbitrary_string_keys_are_covered_with_limited_buckets_and_ranges(spark):
    rng = random.Random(0)
    keys = ["".join(rng.choices("aZ0é🙂￮ ", k=rng.randrange(9))) for _ in range(500)]
    ranges = covering_ranges(
        spark.createDataFrame([(key,) for key in keys], "key string"),
        max_ranges=3,
        listed=150,
    )
    assert len(ranges) <= 3 and all(
        sum(lower <= key <= upper for lower, upper in ranges) == 1 for key in keys
    )


def test_sparse_lookup_scans_at_most_one_page_per_key(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"])
    stored_table.upsert(spark.range(2_000_000, numPartitions=1).toDF("key"))
    lookup_keys = sorted(
        (key,) for key in random.Random(0).sample(range(2_000_000), 150)
    )
    matched_df = stored_table.read(
        matching=spark.createDataFrame(lookup_keys, "key bigint")
    )
    assert (
        sorted(rows(matched_df)) == lookup_keys
        and scanned_rows(matched_df) <= 150 * 1000
    )


@pytest.mark.parametrize("name", ["daily", "live", "bursts", "early"])
def test_batch_scan_cost_is_stable_when_history_grows_tenfold(
    spark, resources, tmp_path, name
):
    def measure_scan_cost(history_size: int) -> int:
        folder = str(tmp_path / str(history_size))
        streams = {"live": LiveDailyActivity(spark, folder, resources.sentiment)}
        streams |= {
            "bursts": ThreadBursts(spark, folder),
            "early": EarlyComments(spark, folder),
        }

        def load_batch(numbers: DataFrame, batch_id: int) -> None:
            inputs = {
                "raw_posts": generate_synthetic_rows(numbers),
                "raw_comments": generate_synthetic_rows(
                    numbers, batch_id * history_size
                ),
            }
            if job := streams.get(name):
                job.apply(job.prepare(*map(inputs.get, job.inputs)), batch_id)
            else:
                DailyActivity(spark, folder, resources.sentiment).load(
                    inputs["raw_posts"], batch_id
                )

        load_batch(spark.range(history_size), 0)
        batch_df = spark.createDataFrame(
            [(number,) for number in get_lookup_numbers(history_size)], "number bigint"
        )
        return count_rows_read(lambda: load_batch(batch_df, 1))

    assert measure_scan_cost(400_000) <= 1.25 * measure_scan_cost(40_000)
