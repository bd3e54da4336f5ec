"""Measure sampling bias by comparing sample and population distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, try_divide

from threadlens.functions.arrays import make_struct, explode_non_null


def sample_bias(
    population: DataFrame,
    samples: DataFrame,
    group_col: str,
    sample_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute sample and population counts, means and their `distance`, per group, sample and `measure`.

    `distance` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs.
    Each sample must be a subset of its group's population. Nulls are ignored, and a sample with no values has a
    null distance. Populations are pre-aggregated to value counts before each group is shuffled to a single task.
    """
    population_ecdfs = _compute_ecdfs(population, [group_col], measures, "population")
    joined = _compute_ecdfs(samples, [group_col, sample_col], measures, "sample").join(
        population_ecdfs, [group_col, "measure", "point"]
    )
    # Only the population ECDF changes between sample values, so the maximum difference is at or just below one of them.
    ecdf_diff = greatest(
        *(
            F.abs(col(f"sample.{field}") - col(f"population.{field}"))
            for field in ("below", "up_to")
        )
    )
    stat_cols = (
        f"{side}.{stat}"
        for stat in ("count", "mean")
        for side in ("sample", "population")
    )
    stat_aggs = (F.max(stat).alias(stat.replace(".", "_")) for stat in stat_cols)
    return joined.groupBy(group_col, sample_col, "measure").agg(
        *stat_aggs, F.max(ecdf_diff).alias("distance")
    )


def _compute_ecdfs(
    df: DataFrame, group_cols: list[str], measures: Sequence[str], into: str
) -> DataFrame:
    """Return each distinct value, including null, as a `point` with group stats and the ECDF `below` and `up_to` it."""
    values = df.select(
        *group_cols,
        explode_non_null(
            *(
                make_struct(measure=name, value=col(name).cast("double"))
                for name in measures
            )
        ),
    )
    value_counts = values.groupBy(*group_cols, "measure", "value").agg(
        F.count("value").alias("rows")
    )
    group_window = Window.partitionBy(*group_cols, "measure")
    frequency = col("rows")
    count = F.sum(frequency).over(group_window)
    cumulative = F.sum(frequency).over(group_window.orderBy("value"))
    sums = {
        "mean": F.sum(frequency * col("value")).over(group_window),
        "below": cumulative - frequency,
        "up_to": cumulative,
    }
    stats = make_struct(
        count=count, **{stat: try_divide(total, count) for stat, total in sums.items()}
    )
    return value_counts.select(
        *group_cols, "measure", struct("value").alias("point"), stats.alias(into)
    )
