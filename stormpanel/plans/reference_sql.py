"""Reference SQL that states what some reports return, for checking them with DuckDB.

Each `.sql` file in `sql/` computes one report from the landed tables,
registered as views under their table names. Files may start their WITH
clause with `{panel_ctes}`, the shared CTEs that rebuild the daily panel,
and `{seasonal_ctes}`, the weekday-mean forecast built on it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# Files holding shared CTEs rather than whole queries, filled in where `{name}` appears.
FRAGMENTS = ("panel_ctes", "seasonal_ctes", "typical_ctes", "history_ctes", "effects_ctes", "request_days_ctes",
             "payload_ctes", "intervals_ctes", "logadd_ctes", "store_level_ctes", "outlook_ctes", "served_ctes")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Full SQL text of the reference query `name`, with shared CTEs filled in."""
    sql = _read(name)
    for fragment in FRAGMENTS:
        key = "{" + fragment + "}"
        if key in sql:
            sql = sql.replace(key, _strip_comments(_read(fragment)).strip())
    return sql


def available() -> list[str]:
    """Names of the reference queries (shared fragments excluded)."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in FRAGMENTS)
