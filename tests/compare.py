"""Multiset comparison of a Spark result with DuckDB reference SQL over the same raw tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW = ["fixture_feed", "fetch_log", "league_directory", "sheet_lines"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(microsecond=v.microsecond)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, list(got.columns)), rows(want, list(want.columns))
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
