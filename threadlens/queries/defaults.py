"""Default settings for the built-in queries."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from threadlens.scratch import scratch_folder

AS_OF = datetime(2024, 3, 28, 20, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 3, 15, tzinfo=UTC)
SECOND_LOAD_FROM = datetime(2024, 3, 25, tzinfo=UTC)
NUM_BATCHES = 3

# Configuration sources for the salt. Spark redacts settings with 'secret' in their key from its logs.
SALT_CONFIG_KEY = "spark.threadlens.pseudonyms.secret"
SALT_ENV_VAR = "THREADLENS_SALT"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "output")


def resolve_salt(spark: SparkSession, salt: str | None) -> str:
    """Resolve the salt from the argument, Spark config or environment, in that order. There is no default."""
    salt = salt or spark.conf.get(SALT_CONFIG_KEY, None) or os.environ.get(SALT_ENV_VAR)
    if not salt:
        raise ValueError(
            f"pseudonyms need a secret salt: pass one, or set {SALT_CONFIG_KEY} or {SALT_ENV_VAR}"
        )
    return salt
