"""Jobs over the clean price series: returns, risk, regressions and the scorecard.

Every job takes ``(spark, data_dir)``, reads the raw tables of that folder and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.cleaning import clean_nav
from fundspark.operators.episodes import deepest_fall, drawdown_episodes
from fundspark.operators import metrics as M
from fundspark.operators import scoring as S
from fundspark.plans.inputs import Inputs
from fundspark.plans.quality import price_rejects
from fundspark.sources.sinks import publish, publish_and_read, published_root


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, gap-filled business-day prices with stored daily returns; rejected lines are counted beside them."""
    t = Inputs(spark, data_dir)
    publish(price_rejects(t), published_root(spark), "price_rejects")
    return publish_and_read(clean_nav(t.raw("nav_quotes")), "clean_nav_history")


def clean_index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean index closes with stored daily returns (no gap fill)."""
    return publish_and_read(Inputs(spark, data_dir).indices, "clean_index_closes")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe ratio per fund with its scheme name."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.sharpe_ratio(t.returns), t.funds)
    return out.select("amfi_code", "scheme_name", "sharpe_ratio")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sortino-style ratio per fund with its scheme name."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.sortino_ratio(t.returns), t.funds)
    return out.select("amfi_code", "scheme_name", "sortino_ratio")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst peak-to-trough fall per fund, in percent."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.max_drawdown(t.returns), t.funds)
    return out.select("amfi_code", "scheme_name", "max_drawdown_pct")


def drawdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's deepest fall, with the days of its peak, trough and recovery."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(deepest_fall(drawdown_episodes(t.returns)), t.funds)
    return out.select(
        "amfi_code", "scheme_name", "drawdown_pct", "peak_date", "trough_date", "recovery_date", "days_waited"
    )


def yearly_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst drawdown per fund and calendar year, labelled for a fund x year matrix."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.yearly_drawdown(t.returns), t.funds)
    label = F.concat(F.substring("scheme_name", 1, 20), F.lit("_"), F.col("amfi_code"))
    return out.select("amfi_code", label.alias("scheme"), "year", "max_dd")


def trailing_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1-, 3- and 4.5-year compound growth per fund."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.trailing_cagr(t.returns), t.funds)
    return out.select("amfi_code", "scheme_name", "cagr_1yr_pct", "cagr_3yr_pct", "cagr_5yr_pct")


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean stored return of all funds per date."""
    return M.peer_benchmark(Inputs(spark, data_dir).nav)


def alpha_beta_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha, beta and fit of each fund against the peer benchmark.

    Published with it: how 100 grew in the five funds with the best Sharpe
    ratio and in the benchmark.
    """
    t = Inputs(spark, data_dir)
    publish(M.growth_curves(t.nav, M.sharpe_ratio(t.returns)), published_root(spark), "growth_curves")
    return publish_and_read(M.alpha_beta_vs_peers(t.nav), "alpha_beta_vs_peers")


def alpha_beta_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha, beta and fit of each fund against the pooled NIFTY indices."""
    t = Inputs(spark, data_dir)
    out = M.with_scheme_name(M.alpha_beta_vs_index(t.returns, t.indices), t.funds)
    return out.select("amfi_code", "scheme_name", "alpha_ann_pct", "beta", "r_squared")


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix (long form) of the ten longest price histories."""
    return M.return_correlation(Inputs(spark, data_dir).nav, k=10)


def var_cvar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical 95% VaR and expected shortfall per fund."""
    t = Inputs(spark, data_dir)
    names = M.fund_lookup(t.funds, ["scheme_name", "fund_house"])
    out = M.var_cvar(t.returns).join(names, "amfi_code", "left")
    return out.select(
        "amfi_code", "var_95_daily", "cvar_95_daily", "var_95_annualized",
        "scheme_name", "fund_house",
    )


def _scorecard(t: Inputs, metrics: DataFrame | None = None, alpha: DataFrame | None = None) -> DataFrame:
    expense = M.fund_lookup(t.funds, ["expense_ratio_pct"])
    metrics = M.fund_metrics(t.returns) if metrics is None else metrics
    alpha = M.alpha_beta_vs_index(t.returns, t.indices) if alpha is None else alpha
    card = S.fund_scorecard(metrics, alpha, expense)
    card = M.with_scheme_name(card, t.funds)
    return card.select(
        "amfi_code", "scheme_name", "cagr_3yr_pct", "sharpe_ratio", "alpha_ann_pct",
        "max_drawdown_pct", "expense_ratio_pct", "rank_3yr", "rank_sharpe", "rank_alpha",
        "rank_expense", "rank_dd", "composite_score",
    )


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted composite rank of growth, Sharpe, alpha, cost and drawdown, 0-100.

    The figures that it rests on are published beside it, one row per fund:
    ``fund_metrics`` (growth, Sharpe, Sortino and drawdown) and
    ``alpha_beta_vs_index``.
    """
    t = Inputs(spark, data_dir)
    metrics = publish_and_read(M.fund_metrics(t.returns), "fund_metrics")
    alpha = publish_and_read(M.alpha_beta_vs_index(t.returns, t.indices), "alpha_beta_vs_index")
    return publish_and_read(_scorecard(t, metrics, alpha), "fund_scorecard")


def scorecard_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best-scoring funds, each in a low, mid or high band."""
    card = _scorecard(Inputs(spark, data_dir))
    top = card.orderBy(F.desc_nulls_last("composite_score"), F.asc("amfi_code")).limit(k)
    return top.select(
        "amfi_code",
        F.substring("scheme_name", 1, 32).alias("short_name"),
        "composite_score",
        S.score_band("composite_score").alias("band"),
    )


def cagr_leaders(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top funds by computed 3-year CAGR; incomplete rows dropped after the limit."""
    t = Inputs(spark, data_dir)
    cagr = M.with_scheme_name(M.trailing_cagr(t.returns), t.funds)
    top = cagr.orderBy(F.desc_nulls_last("cagr_3yr_pct"), F.asc("amfi_code")).limit(k)
    top = top.dropna(subset=["cagr_1yr_pct", "cagr_3yr_pct"])
    return top.select("amfi_code", "scheme_name", "cagr_1yr_pct", "cagr_3yr_pct", "cagr_5yr_pct")


def sharpe_vs_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed Sharpe and Sortino side by side with the fund's sub-category."""
    t = Inputs(spark, data_dir)
    both = M.with_scheme_name(M.fund_metrics(t.returns), t.funds).where("amfi_code is not null")
    both = both.join(M.fund_lookup(t.funds, ["sub_category"]), "amfi_code", "left")
    return both.select("amfi_code", "scheme_name", "sharpe_ratio", "sortino_ratio", "sub_category")


def alpha_beta_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index alpha and beta with the fund's sub-category and expense ratio."""
    t = Inputs(spark, data_dir)
    ab = M.with_scheme_name(M.alpha_beta_vs_index(t.returns, t.indices), t.funds)
    out = ab.join(M.fund_lookup(t.funds, ["sub_category", "expense_ratio_pct"]), "amfi_code", "left")
    return out.select(
        "amfi_code", "scheme_name", "alpha_ann_pct", "beta", "r_squared",
        "sub_category", "expense_ratio_pct",
    )


def performance_with_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied performance with the computed composite score and 3-year CAGR."""
    t = Inputs(spark, data_dir)
    card = _scorecard(t).select(
        "amfi_code", "composite_score", F.col("cagr_3yr_pct").alias("_cagr")
    )
    out = t.performance.join(card, "amfi_code", "left")
    return out.select(
        "amfi_code", "scheme_name", "fund_house", "category", "return_3yr_pct",
        "sharpe_ratio", "expense_ratio_pct", "aum_crore", "composite_score",
        F.col("_cagr").alias("cagr_3yr_pct"),
    )
