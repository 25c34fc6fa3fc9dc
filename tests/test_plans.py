"""Plans that must not shuffle the large tables again."""

from __future__ import annotations

from fundspark.operators import metrics as M
from fundspark.operators.timeseries import with_drawdown
from fundspark.plans.inputs import Inputs


def test_figures_per_fund_read_stored_prices_without_a_shuffle(spark, small_dir):
    prices = Inputs(spark, small_dir).nav
    fallen = with_drawdown(prices, ["amfi_code"], "nav_date", "nav")
    for df in (fallen, M.sharpe_ratio(M.analytics_returns(prices)), M.fund_metrics(M.analytics_returns(prices))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "Exchange" not in plan
