"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str, show: int = 5):
    """Spark ``df`` and ``sql`` return the same columns and the same bag of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:show]}; unexpected e.g. {list(extra)[:show]}"
    )
    return sum(want.values())
