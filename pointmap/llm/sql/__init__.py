"""Reference SQL (DuckDB dialect) stating what some corpus jobs return; the tests compare them with it."""

from __future__ import annotations

from pathlib import Path


def reference_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
