from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import write_archive
from threadlens.operators.features import EnrichmentResources
from threadlens.session import build_session
from threadlens.sources.archive import Archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession whose time zone has a half-hour offset and daylight saving, to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler; its overhead outweighs the benefit on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def resources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> EnrichmentResources:
    """Return the small taxonomy, lexicon and vocabulary used by the tests."""
    return Archive(spark, write_archive(tmp_path_factory.mktemp("language"))).resources
