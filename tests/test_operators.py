"""Operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from fundspark.operators.timeseries import daily_returns, fill_business_days


def _brute_fill(prices: pd.DataFrame, end: dt.date) -> pd.DataFrame:
    out = []
    weekday_end = end - dt.timedelta(days=max(0, end.weekday() - 4))
    for code, g in prices.groupby("code"):
        g = g[[d.weekday() < 5 for d in g["d"]]].sort_values("d")
        if g.empty:
            continue
        day, last = g["d"].iloc[0], None
        by_day = dict(zip(g["d"], g["p"]))
        while day <= weekday_end:
            if day in by_day:
                last = by_day[day]
            if day.weekday() < 5:
                out.append((code, day, last))
            day += dt.timedelta(days=1)
    return pd.DataFrame(out, columns=["code", "d", "p"])


def test_business_day_fill_matches_brute_force(spark):
    d = dt.date
    prices = pd.DataFrame(
        [("A", d(2024, 1, 1), 10.0), ("A", d(2024, 1, 3), 11.0), ("A", d(2024, 1, 6), 99.0),
         ("A", d(2024, 1, 9), 12.0), ("B", d(2024, 1, 5), 5.0), ("C", d(2024, 1, 7), 1.0),
         ("B", d(2024, 1, 13), 6.0)],
        columns=["code", "d", "p"],
    )
    df = spark.createDataFrame(prices, "code string, d date, p double")
    got = fill_business_days(df, "code", "d", "p").toPandas().sort_values(["code", "d"])
    want = _brute_fill(prices, prices["d"].max()).sort_values(["code", "d"])
    assert got.reset_index(drop=True).equals(want.reset_index(drop=True))


def test_daily_returns_first_row_and_zero_price(spark):
    d = dt.date
    rows = [("A", d(2024, 1, 1), 10.0), ("A", d(2024, 1, 2), 0.0), ("A", d(2024, 1, 3), 5.0),
            ("A", d(2024, 1, 4), 10.0), ("A", None, 3.0), ("B", d(2024, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = {(r.k, r.d): r.r for r in daily_returns(df, "k", "d", "v", out="r").collect()}
    assert got[("A", d(2024, 1, 1))] is None
    assert got[("A", d(2024, 1, 2))] == -1.0
    assert got[("A", d(2024, 1, 3))] is None
    assert got[("A", d(2024, 1, 4))] == 1.0
    assert got[("A", None)] is None
    assert got[("B", d(2024, 1, 1))] is None


def test_approx_quantiles_have_bounded_rank_error(spark, mid_dir):
    from fundspark.plans.analytics import approx_return_quantiles
    from fundspark.plans.inputs import Inputs

    got = approx_return_quantiles(spark, mid_dir).toPandas().set_index("amfi_code")
    rets = Inputs(spark, mid_dir).returns.where(F.col("ret").isNotNull()).select(
        "amfi_code", "ret").toPandas()
    for code, g in rets.groupby("amfi_code"):
        vals = np.sort(g["ret"].to_numpy())
        n = len(vals)
        assert got.loc[code, "n"] == n
        for p, name in ((0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got.loc[code, name]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = p * n
            assert lo - 1 - n / 10000 <= target <= hi + 1 + n / 10000


def test_an_amount_too_large_to_store_is_dropped(spark):
    from fundspark.operators.cleaning import clean_transactions
    from fundspark.sources.raw import RAW_SCHEMAS

    # Made up for the test.
    schema = spark.createDataFrame([], RAW_SCHEMAS["investor_trades"]).schema
    given = [{"line_no": i, "amount_inr": amount} for i, amount in enumerate(["1e30", "500"])]
    rows = [tuple(values.get(field.name) for field in schema) for values in given]
    assert [r.amount_inr for r in clean_transactions(spark.createDataFrame(rows, schema)).collect()] == [500]


def test_average_ranks_range_by_range(spark):
    from fundspark.operators.scoring import average_ranks

    rng = np.random.default_rng(4)
    values = [None if v > 8 else float(v) for v in rng.exponential(3, 500).round(1)] + [-0.5, 1e9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    ranked = average_ranks(df, {"up": ("v", True), "down": ("v", False)}, block=60)
    got = ranked.orderBy("i").toPandas()
    known = pd.Series(values, dtype=float)
    pd.testing.assert_series_equal(got["up"], known.rank(), check_names=False)
    pd.testing.assert_series_equal(got["down"], known.rank(ascending=False), check_names=False)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition" in plan and not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)
