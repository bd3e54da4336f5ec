"""Tests for the built-in queries against sample, edge-case and empty archives."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest

from tests.odd_archive import write_edge_case_archive
from tests.support import write_archive
from threadlens.queries import sql
from threadlens.queries.catalog import all_queries
from threadlens.queries.defaults import SALT_ENV_VAR

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql.names()]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def archives(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_edge_case_archive(tmp_path_factory.mktemp("odd")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, archives, request) -> dict[tuple[str, str], Future]:
    """Return a future per selected (query, archive) pair. Queries run concurrently because small jobs mostly wait."""

    def run_query(name: str, archive: str):
        return all_queries()[name](spark, archives[archive]).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    # Dummy salt, used only in tests.
    with patch.dict(os.environ, {SALT_ENV_VAR: "pepper for tests"}), ThreadPoolExecutor(
        8
    ) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in (
                (params["name"], params["archive"]) for params in selected_params
            )
        }


@pytest.mark.parametrize("archive", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_archive_is_empty(results, name, archive):
    assert (results[name, archive].result().num_rows == 0) == (archive == "empty")


def test_every_query_has_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []
