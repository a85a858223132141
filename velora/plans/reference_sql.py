"""Reference SQL for the named queries, one DuckDB-dialect file per query in ``sql/``.

Each file is a single SELECT over views named like the tables (``rides``, ``films``, ...). They
state what the query returns in plain relational terms (brute-force pairs, window ranks, explicit
unpivots), so they serve as an independent check of the distributed plans.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
