"""Comparing query results as multisets of normalized rows, and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "topup_log", "topup_log_file", "province_lines", "offset_ledger",
    "pay_failed_province_hourly", "order_top10_province", "pay_profile_hourly",
    "pay_now_province_hourly", "overview_kv",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    out = [tuple(_value(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def oracle_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(data_dir)
    try:
        rel = con.execute(sql)
        columns = [d[0] for d in rel.description]
        return columns, normalize(rel.fetchall())
    finally:
        con.close()


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; extra {extra}"
