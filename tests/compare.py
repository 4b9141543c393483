"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("dec", Decimal(v).normalize())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Assert equal column names and equal rows (as bags, or in order)."""
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck = result.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    mine = spark_rows(spark_df)
    assert len(mine) == len(duck), (len(mine), len(duck))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in mine] == [tuple(_norm(v) for v in r) for r in duck]
    else:
        a, b = normalise(mine), normalise(duck)
        if a != b:
            only_mine = list((a - b).elements())[:5]
            only_duck = list((b - a).elements())[:5]
            raise AssertionError(f"spark only: {only_mine}\nduckdb only: {only_duck}")
