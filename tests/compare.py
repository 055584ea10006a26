"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = [
    "stock_snapshot", "price_history", "profit_lines", "ledger_lines", "review_decisions",
    "grid_exports", "article_dim", "article_hierarchy", "article_attributes", "site_dim",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    return cols, rel.fetchall()


def normalise(v):
    """A comparable form of one value: floats stay floats, the rest become strings."""
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, v) for v in row
    )


def close(a, b, rel: float = 1e-6, absolute: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows, rel: float = 1e-6) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if [c.lower() for c in spark_cols] != duck_cols:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    a = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=sort_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(close(p, q, rel) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark  {x}\n  duckdb {y}")
    if bad:
        problems.append(f"{bad} of {min(len(a), len(b))} sorted rows differ")
    return problems
