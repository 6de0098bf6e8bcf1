"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

``canonical_feeds.sql`` defines the canonical rows of the feeds (and the shared
latest-row and scorecard views) as CTEs over the raw tables; each
``<query>.sql`` is the query's own CTEs and final SELECT.  ``reference_sql``
joins them into one statement that runs against the raw tables registered
under their names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    """Names of queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "canonical_feeds.sql")


def _body(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read().strip()


def _starts_with_select(sql: str) -> bool:
    lines = [ln for ln in sql.splitlines() if ln.strip() and not ln.strip().startswith("--")]
    return bool(lines) and lines[0].lstrip().upper().startswith("SELECT")


def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    prefix = _body("canonical_feeds")
    body = _body(name)
    joiner = "\n" if _starts_with_select(body) else ",\n"
    return f"WITH\n{prefix}{joiner}{body}\n"
