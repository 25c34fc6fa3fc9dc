"""Fund figures, growth curves, quartiles and the tables published beside reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundspark.operators import metrics, quality
from fundspark.plans import performance
from fundspark.plans import quality as quality_jobs
from fundspark.sources.sinks import published_root, read_published


def prices(spark, series):
    day = dt.date(2024, 1, 1)
    rows = [
        (code, day + dt.timedelta(i), float(nav), None if i == 0 else nav / navs[i - 1] - 1)
        for code, navs in series.items() for i, nav in enumerate(navs)
    ]
    return spark.createDataFrame(rows, "amfi_code string, nav_date date, nav double, daily_return_pct double")


def test_fund_metrics_equal_the_single_figures_with_one_shuffle(spark):
    nav = prices(spark, {"a": [10, 11, 9, 12, 13], "b": [5, 5, 5, 5], "c": [7], "d": [8, 4, 6]})
    returns = metrics.analytics_returns(nav)
    found = metrics.fund_metrics(returns)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for one in (metrics.sharpe_ratio, metrics.sortino_ratio, metrics.max_drawdown, metrics.trailing_cagr):
        expected = one(returns)
        assert sorted(found.select(expected.columns).collect()) == sorted(expected.collect())
    assert {r.amfi_code: r.max_drawdown_pct for r in found.collect()} == {"a": -18.18, "b": 0.0, "d": 0.0}


def test_growth_curves_of_the_best_funds_and_their_peers(spark):
    nav = prices(spark, {"a": [10, 11, 22], "b": [10, 9, 9], "c": [4, 4, 4]})
    sharpe = spark.createDataFrame([("a", 2.0), ("b", 1.0), ("c", None)], "amfi_code string, sharpe_ratio double")
    found = metrics.growth_curves(nav, sharpe, k=2).orderBy("series", "nav_date").collect()
    assert [r.series for r in found] == ["a"] * 3 + ["b"] * 3 + ["peers"] * 3
    # The peers' mean returns are 0 on the second day and a third on the last.
    np.testing.assert_allclose([r.value for r in found], [100, 110, 220, 100, 90, 90, 100, 100, 400 / 3])


@pytest.mark.parametrize("block", [2, 50, 10_000])
def test_quartiles_do_not_depend_on_the_block(spark, block):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=300), np.full(200, 0.25), [1e6, -1e6]])
    frame = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "ret double")
    found = quality.describe_returns(frame, block=block).first()
    assert found["count"] == 502
    np.testing.assert_allclose([found.p25, found.p50, found.p75], np.percentile(values, [25, 50, 75]), atol=1e-6)


def test_summary_of_no_returns_and_of_one(spark):
    frame = spark.createDataFrame([(0.5,)], "ret double")
    assert tuple(quality.describe_returns(frame.where("ret > 1")).first()) == (0, *[None] * 7)
    assert tuple(quality.describe_returns(frame).first()) == (1, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5)


def test_reports_publish_what_they_rest_on(spark, small_dir):
    read = lambda name: read_published(spark, published_root(spark), name)
    card = performance.fund_scorecard(spark, small_dir)
    assert sorted(read("fund_scorecard").collect()) == sorted(card.collect())
    assert card.join(read("fund_metrics"), ["amfi_code", "sharpe_ratio", "cagr_3yr_pct"]).count() == card.count() > 0
    assert card.join(read("alpha_beta_vs_index"), ["amfi_code", "alpha_ann_pct"]).count() == card.count()

    regression = performance.alpha_beta_vs_peers(spark, small_dir)
    assert read("alpha_beta_vs_peers").count() == regression.count() > 0
    assert read("growth_curves").select("series").distinct().count() == 6

    report = quality_jobs.profile_raw_inputs(spark, small_dir)
    profiles = read("column_profiles").groupBy("dataset").agg(F.sum("null_count").alias("null_cells"))
    assert report.join(profiles, ["dataset", "null_cells"]).count() == report.count() == 10
    differences = quality_jobs.reconcile_fund_codes(spark, small_dir)
    assert read("fund_code_differences").count() == differences.count()
