"""Comparison of Spark results with DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["daily_bars", "chain_cells", "option_volume"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6e}")
    if isinstance(v, (list, tuple)):
        return (3, repr(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    return (5, repr(v))


def _same(a, b, rel: float, absol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(absol, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, absol) for x, y in zip(a, b))
    return a == b


def mismatches(
    spark_cols: list[str],
    spark_rows: list[tuple],
    duck_cols: list[str],
    duck_rows: list[tuple],
    key: list[str] | None = None,
    rel: float = 1e-9,
    absol: float = 1e-12,
    skip: dict[str, object] | None = None,
) -> list[str]:
    """Differences between two row multisets; empty when they agree.

    Rows are paired by ``key`` when given, otherwise by sorting on every
    column. ``skip`` maps a column to a predicate over the Spark row (as a
    dict): the column is not compared where it returns True.
    """
    if spark_cols != duck_cols:
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    if len(spark_rows) != len(duck_rows):
        return [f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"]
    idx = [spark_cols.index(k) for k in key] if key else list(range(len(spark_cols)))

    def order(r):
        return tuple(_key(r[i]) for i in idx) + tuple(_key(v) for v in r)

    a = sorted(spark_rows, key=order)
    b = sorted(duck_rows, key=order)
    out = []
    for ra, rb in zip(a, b):
        row = dict(zip(spark_cols, ra))
        for i, c in enumerate(spark_cols):
            if skip and c in skip and skip[c](row):
                continue
            if not _same(ra[i], rb[i], rel, absol):
                out.append(f"{c}: spark {ra[i]!r} vs duckdb {rb[i]!r} in {ra}")
                break
        if len(out) >= 5:
            break
    return out
