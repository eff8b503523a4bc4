"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables as views.

Each ``telcoflow/sql/<job>.sql`` file is an independent statement of one
job's result, written directly against the tables; tests run it in DuckDB
and compare with the Spark job.
"""

from __future__ import annotations

import pathlib

_SQL_DIR = pathlib.Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = _load()
