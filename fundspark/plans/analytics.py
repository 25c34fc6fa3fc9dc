"""Further analytics jobs: rolling windows, risk sheet, benchmark tracking,
flows against returns, market share, concentration, overlap and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import analytics as A
from fundspark.operators import benchmarks as B
from fundspark.operators import learn as L
from fundspark.operators import metrics as M
from fundspark.plans.inputs import Inputs


def rolling_one_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-year return per fund and business day."""
    return A.rolling_one_year_returns(Inputs(spark, data_dir).nav)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised volatility over each fund's last 63 returns."""
    return A.rolling_volatility(Inputs(spark, data_dir).returns)


def fund_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk sheet per fund: volatility, ratios, drawdown, VaR and concentration."""
    t = Inputs(spark, data_dir)
    out = (
        M.fund_metrics(t.returns)
        .join(M.var_cvar(t.returns).select("amfi_code", "var_95_daily", "cvar_95_daily"), "amfi_code")
        .join(M.concentration_hhi(t.holdings), "amfi_code", "left")
        .join(M.fund_lookup(t.funds, ["scheme_name", "fund_house"]), "amfi_code", "left")
    )
    return out.select(
        "amfi_code", "scheme_name", "fund_house", "ann_vol_pct", "sharpe_ratio", "sortino_ratio",
        "max_drawdown_pct", "var_95_daily", "cvar_95_daily", "hhi_score",
    )


def computed_vs_supplied_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed Sharpe, Sortino and drawdown against the supplied figures."""
    t = Inputs(spark, data_dir)
    computed = M.fund_metrics(t.returns).select(
        "amfi_code",
        F.col("sharpe_ratio").alias("sharpe_computed"),
        F.col("sortino_ratio").alias("sortino_computed"),
        F.col("max_drawdown_pct").alias("drawdown_computed"),
    )
    supplied = t.performance.select(
        "amfi_code",
        F.col("sharpe_ratio").alias("sharpe_supplied"),
        F.col("sortino_ratio").alias("sortino_supplied"),
        F.col("max_drawdown_pct").alias("drawdown_supplied"),
    )
    out = computed.join(supplied, "amfi_code", "full")
    return out.select(
        "amfi_code",
        "sharpe_computed", "sharpe_supplied",
        (F.col("sharpe_computed") - F.col("sharpe_supplied")).alias("sharpe_gap"),
        "sortino_computed", "sortino_supplied",
        (F.col("sortino_computed") - F.col("sortino_supplied")).alias("sortino_gap"),
        "drawdown_computed", "drawdown_supplied",
        (F.col("drawdown_computed") - F.col("drawdown_supplied")).alias("drawdown_gap"),
    )


def tracking_error_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking error and excess return against each fund's named benchmark index."""
    t = Inputs(spark, data_dir)
    return B.tracking_error_vs_benchmark(t.returns, t.indices, t.funds)


def information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean excess return over tracking error of each fund against its benchmark index."""
    t = Inputs(spark, data_dir)
    return B.information_ratio(t.returns, t.indices, t.funds)


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its benchmark index's monthly rises and falls that each fund takes part in."""
    t = Inputs(spark, data_dir)
    return B.capture_ratios(t.nav, t.indices, t.funds)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of each fund on its benchmark index over its last 252 returns."""
    t = Inputs(spark, data_dir)
    return B.rolling_beta(t.returns, t.indices, t.funds)


def calendar_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price return of each fund in each calendar year."""
    return A.calendar_year_returns(Inputs(spark, data_dir).nav)


def sip_simulation_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-weighted return of a fixed monthly investment in each fund."""
    return A.sip_simulation_xirr(Inputs(spark, data_dir).nav)


def expense_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return lost to costs per fund category."""
    return A.expense_drag(Inputs(spark, data_dir).performance)


def category_flow_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of category net inflows with the category's mean monthly return."""
    t = Inputs(spark, data_dir)
    return A.category_flow_vs_return(t.flows, t.nav, t.funds)


def house_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's share of reported assets per quarter end, with rank."""
    return A.house_market_share(Inputs(spark, data_dir).aum)


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl concentration of each portfolio over single holdings."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.concentration_hhi(t.holdings, by="holding"), t.funds)
    return out.select("amfi_code", "hhi_score", "scheme_name")


def sector_concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl concentration of each portfolio over sectors."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.concentration_hhi(t.holdings, by="sector"), t.funds)
    return out.select("amfi_code", "hhi_score", "scheme_name")


def holdings_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight overlap of every pair of funds sharing a stock."""
    return A.holdings_overlap(Inputs(spark, data_dir).holdings)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily-return percentiles per fund."""
    return A.approx_return_quantiles(Inputs(spark, data_dir).returns)


def fund_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means peer groups of funds by risk and return features."""
    return L.fund_return_clusters(L.fund_features(Inputs(spark, data_dir).returns))


def risk_grade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied risk grade learned from computed metrics and predicted for every fund."""
    t = Inputs(spark, data_dir)
    grades = t.performance.groupBy("amfi_code").agg(F.min("risk_grade").alias("risk_grade"))
    return L.risk_grade_classifier(L.fund_features(t.returns), grades)
