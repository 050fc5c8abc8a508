"""Reference SQL, in the DuckDB dialect, for reports whose result SQL can state.

The statements read the business tables as views under their own names and
serve as an independent statement of each report's result in the tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
