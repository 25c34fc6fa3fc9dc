"""Compare a Spark query with its reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from fundspark.sources.raw import RAW_SCHEMAS


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v.hour == v.minute == v.second == 0 else v.to_pydatetime()
    if hasattr(v, "__float__") and not isinstance(v, (bool, int)):
        try:
            return float(v)
        except (TypeError, ValueError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9,
                round_to: int | None = None) -> None:
    """Spark result and reference result hold the same rows (as multisets)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    if round_to is not None:
        g = sorted(tuple(round(x, round_to) if isinstance(x, float) else x for x in r) for r in g)
        w = sorted(tuple(round(x, round_to) if isinstance(x, float) else x for x in r) for r in w)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
