"""Test helpers for building small archives and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from threadlens import schemas
from threadlens.sources.stored_table import StoredTable

MONDAY_NOON = datetime(2024, 3, 4, 12, tzinfo=UTC).timestamp()
HOUR, DAY = 3600, 86400

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "decimal(5,3)": pa.decimal128(5, 3),
}
LEXICON = {
    "good": ("sentiment", "2"),
    "bad": ("sentiment", "-2.5"),
    "fine": ("sentiment", "0.2"),
    "kind": ("sentiment", "2.4"),
    "bomb": ("sentiment", "-2.2"),
    "death": ("sentiment", "-2.9"),
    "yeah": ("sentiment", "1.2"),
    ":)": ("sentiment", "1.8"),
    "very": ("degree", "0.293"),
    "so": ("degree", "0.293"),
    "slightly": ("degree", "-0.293"),
    "not": ("negator", "-0.74"),
    "never": ("negator", "-0.74"),
    "don't": ("negator", "-0.74"),
}
LANGUAGE_TABLES = {
    "taxonomy": [
        ("Arts & Crafts", "Knitting", 1, 1),
        ("Arts & Crafts", "pottery", 1, 2),
        ("Games", "chess", 2, 1),
        ("Games", "knitting", 2, 2),
        ("Silence", "nobody", 3, 1),
    ],
    "lexicon": [
        (token, kind, Decimal(valence)) for token, (kind, valence) in LEXICON.items()
    ],
    "stopwords": [("the",), ("the",), ("not",), ("and",), ("don't",)],
    "lemmas": [("lbs", "lb"), ("pots", "pot"), ("thes", "the"), ("potses", "pots")],
    "model_weights": [
        ("good", 2.0, -1.0, 0.0),
        ("bad", -1.0, 2.0, 0.0),
        ("pot", 0.0, 0.0, 0.5),
    ],
}


def make_post(post_id: str, **overrides: object) -> dict:
    defaults = {
        "title": "A good pot",
        "created_utc": MONDAY_NOON,
        "score": 1,
        "num_comments": 0,
        "is_self": True,
    }
    metadata = {
        "subreddit": "pottery",
        "category": "Arts & Crafts",
        "collection_time": MONDAY_NOON + DAY,
    }
    return {
        "id": post_id,
        "listing": "latest",
        "author": "ann",
        **defaults,
        **metadata,
        **overrides,
    }


def make_comment(
    comment_id: str,
    post_id: str | None,
    parent_comment_id: str | None = None,
    **overrides: object,
) -> dict:
    links = {
        "link_id": f"t3_{post_id}",
        "parent_id": (
            f"t1_{parent_comment_id}" if parent_comment_id else f"t3_{post_id}"
        ),
    }
    defaults = {
        "body": "very good",
        "created_utc": MONDAY_NOON + 60,
        "score": 1,
        "author": "bob",
    }
    metadata = {"post_id": post_id, "subreddit": "pottery", "category": "Arts & Crafts"}
    return {
        "id": comment_id,
        "listing": "latest",
        **defaults,
        **metadata,
        **links,
        **overrides,
    }


def make_arrow_table(name: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an archive table in Arrow. Rows without a load-order value are numbered in input order."""
    columns = schemas.TABLES[name]
    mappings = (
        record if isinstance(record, Mapping) else dict(zip(columns, record))
        for record in records
    )
    numbered = [
        {schemas.LOAD_ORDER.get(name): i, **record} for i, record in enumerate(mappings)
    ]
    return pa.Table.from_pylist(
        numbered,
        pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        ),
    )


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping | tuple] | None = None
) -> DataFrame:
    arrow_table = make_arrow_table(
        name, LANGUAGE_TABLES[name] if records is None else records
    )
    return spark.createDataFrame(arrow_table, schemas.to_ddl(schemas.TABLES[name]))


def write_archive(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write an archive with the given tables. Omitted tables fall back to `LANGUAGE_TABLES` or are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, (LANGUAGE_TABLES | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a canonical order, converting timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    normalized_rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in result.columns)
    )
    return sorted(normalized_rows, key=_sort_key)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable[object],
    data_type: str = "string",
) -> list:
    """Evaluate an expression over the `value` column for each of `values`, preserving order."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [
        _normalize_value(value)
        for value in input_df.select(expression).toArrow().column(0).to_pylist()
    ]


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert_rows_equal(rows(actual), rows(expected))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def crash_at_write(table_name: str, after_writing: bool) -> Iterator[None]:
    """Inject a failure just before or after an upsert to the named table, and expect the wrapped job to raise it."""
    original_upsert = StoredTable.upsert

    def failing_upsert(
        stored_table: StoredTable, *args: object, **kwargs: object
    ) -> None:
        is_target = stored_table.path.endswith(f"/{table_name}")
        if after_writing or not is_target:
            original_upsert(stored_table, *args, **kwargs)
        if is_target:
            raise RuntimeError("staged crash")

    with patch.object(StoredTable, "upsert", failing_upsert), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_rows(df: DataFrame) -> int:
    """Execute the plan and return the total number of rows output by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _field_signature(field: pa.Field) -> tuple[str, int]:
    return field.name, field.type.id


def _normalize_value(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], [
        round(value, 6) for value in floats
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
