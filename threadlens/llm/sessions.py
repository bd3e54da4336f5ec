"""Recommended Spark session settings for corpus jobs. They are opt-in: operators never modify their session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

LOW_FOOTPRINT_SETTINGS = {
    # Arrow batches are up to 64 MB by default, with several off-heap copies held in the JVM and in each worker.
    _BATCH_SETTING: "4m",
    # Delete shuffle files when a job ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Allow these sessions to share Python workers and generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_low_footprint_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the config of `spark`, using `LOW_FOOTPRINT_SETTINGS` for unset keys."""
    session = spark.newSession()
    # `conf.set` rejects some settings that a builder can apply to a running session, such as the checkpoint directory.
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in (
        LOW_FOOTPRINT_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        sql_conf.setConfString(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`, whose config then applies to any remaining computation."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured.

    The change is not reverted, so this is intended for applications that own their session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, LOW_FOOTPRINT_SETTINGS[_BATCH_SETTING])
