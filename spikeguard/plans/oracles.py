"""Reference SQL for the queries whose result plain SQL states exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
