"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named like the tables.

Each ``<name>.sql`` file sits next to the others here and is named for what it computes; the
tests run it over the same Parquet tables and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
