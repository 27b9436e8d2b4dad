"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from spindlewise.sources.tables import TABLES


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every machine table as a view, plus file-ordered views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    for t in ("causes", "relations"):
        con.execute(f"CREATE VIEW {t}_ordered AS SELECT * FROM read_parquet('{base}/{t}.parquet', file_row_number=true)")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, columns: list[str], digits: int = 9) -> None:
    got = normalized([tuple(r) for r in spark_df.select(*columns).collect()], digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
