"""Helpers shared by the tests: DuckDB views over raw exports and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ("raw_customers", "raw_subscriptions", "raw_payments", "raw_usage", "raw_churn_labels")


def data_dir(name: str) -> str:
    """A folder of the test data named by TEST_DATA_DIR (for example ``sf0.001`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v)) if v == v else ("n", None)
    if isinstance(v, float):
        return ("n", round(v, 9)) if not math.isnan(v) else ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("z", None)
    return ("s", str(v))


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark rows {len(a)}, duckdb rows {len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"
