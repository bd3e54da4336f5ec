"""Aggregate expressions. All use partial aggregation before the shuffle, so they handle groups of any size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    covar_pop,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from threadlens.functions.times import WEEKDAYS, weekday_name


def tally(value: Column, buckets: Iterable[object]) -> Column:
    """Return an array with the number of rows where `value` equals each of `buckets`."""
    return array(*(count_if(value == bucket) for bucket in buckets))


def count_by_hour() -> Column:
    """Return an array of row counts per `hour_of_day`, from 0 to 23."""
    return tally(col("hour_of_day"), range(24))


def count_by_weekday() -> Column:
    """Return an array of row counts per `day_of_week`, from Monday to Sunday."""
    return tally(col("day_of_week"), WEEKDAYS)


def peak_hour(hour_counts: Column) -> Column:
    """Return the busiest hour in a `count_by_hour` array (earliest on ties), or 0 if there are no rows."""
    return (array_position(hour_counts, array_max(hour_counts)) - 1).cast("int")


def most_active_day(weekday_counts: Column) -> Column:
    """Return the busiest day in a `count_by_weekday` array (earliest on ties), or 'N/A' if there are no rows."""
    max_count = array_max(weekday_counts)
    return when(
        max_count > 0, weekday_name(array_position(weekday_counts, max_count))
    ).otherwise("N/A")


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant there.

    Spark's `corr` raises on a constant column in ANSI mode. Constant columns are detected by comparing min
    and max, because merging partial variances can leave floating-point error instead of an exact zero.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))
