"""The queries' results stated a second time, in DuckDB's SQL, so that tests can compare the two.

Each file is one SELECT over the archive's tables. A line `-- uses: a, b` lets it select from the results
of the files `a.sql` and `b.sql` as well.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """The named file as a statement that stands alone."""
    steps = ",\n".join(
        f"{step} AS (\n{_read_sql(step)})" for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        other
        for line in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
        for other in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(step for other in used for step in _resolve_dependencies(other)), name]
        )
    )
