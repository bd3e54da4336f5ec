from __future__ import annotations

import math
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from tests.support import evaluate_expression, rows
from threadlens import schemas
from threadlens.functions.times import epoch_to_timestamp, iso_to_timestamp
from threadlens.functions.values import parse_as_type
from threadlens.operators.features import time_features
from threadlens.operators.snapshots import parse_created_epoch


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"12": 12, "12.0": 12, "-1.2e3": -1200, f"{2**53 + 1}.0": 2**53 + 1},
            ["1.5", "1e30", "x", "1d"],
        ),
        ("int", {"11.0": 11}, [str(2**31)]),
        (
            "double",
            {"1.7e9": 1.7e9, ".5": 0.5, " 2 ": 2.0},
            ["nan", "inf", "1d", "0x1p3", "", "1e999"],
        ),
        ("boolean", {"True": True, "false": False}, ["1", "yes", ""]),
    ],
)
def test_parse_as_type_casts_valid_values_and_nulls_invalid_values(
    spark, data_type, readable, unreadable
):
    cases = readable | dict.fromkeys([*unreadable, None])
    assert evaluate_expression(
        spark, parse_as_type(col("value"), data_type), cases
    ) == list(cases.values())


def test_epoch_to_timestamp_preserves_microseconds_without_rounding_to_next_second(
    spark,
):
    cases = {
        0.0: datetime(1970, 1, 1),
        -0.25: datetime(1969, 12, 31, 23, 59, 59, 750000),
        1104537600.000007: datetime(2005, 1, 1, 0, 0, 0, 7),
        math.nextafter(1704067200, 0): datetime(2023, 12, 31, 23, 59, 59, 999999),
        9223372036.0: datetime(2262, 4, 11, 23, 47, 16),
        **dict.fromkeys([9223372037.0, 1.7e12, 1e300, math.nan, -math.inf, None]),
    }
    assert evaluate_expression(
        spark, epoch_to_timestamp(col("value")), cases, "double"
    ) == list(cases.values())


def test_iso_to_timestamp_defaults_to_utc_without_offset(spark):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:15.5Z": datetime(2024, 3, 10, 2, 30, 15, 500000),
        "2024-03-10T22:00:00-05:00": datetime(2024, 3, 11, 3),
        "2024-03-10T22:00+0530": datetime(2024, 3, 10, 16, 30),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024-03-10 25:00",
                "2024",
                "12:30:00",
                "yesterday",
                "now",
                "NaT",
                "",
                None,
            ]
        ),
    }
    assert evaluate_expression(spark, iso_to_timestamp(col("value")), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_features_across_dst_transitions_and_year_boundary(spark, zone):
    days = [
        datetime(2024, 3, 10, tzinfo=UTC),
        datetime(2023, 11, 5, tzinfo=UTC),
        datetime(2024, 12, 31, tzinfo=UTC),
    ]
    epochs = [
        day.timestamp() + quarter_hour * 900
        for day in days
        for quarter_hour in range(130)
    ]
    local_times = {
        epoch: datetime.fromtimestamp(epoch, ZoneInfo(zone)) for epoch in epochs
    }
    expected = {
        (epoch, f"{dt:%A}", dt.hour, f"{dt:%B}", dt.year, dt.weekday() > 4)
        for epoch, dt in local_times.items()
    }
    posts = parse_created_epoch(
        spark.createDataFrame([(epoch,) for epoch in epochs], "created_utc double")
    )
    assert (
        set(rows(time_features(posts, zone), "created_utc", *schemas.CALENDAR))
        == expected
    )
