"""Report, chart-table and top-k jobs over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import metrics as M
from fundspark.operators import reports as R
from fundspark.plans.inputs import Inputs


def largest_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five schemes with the largest supplied AUM."""
    return R.largest_funds(Inputs(spark, data_dir).performance)


def recent_monthly_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per fund and month over the six months before 2026-05-31."""
    t = Inputs(spark, data_dir)
    return R.recent_monthly_nav(t.nav, t.funds)


def sip_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly industry recurring-investment inflow and mean growth."""
    return R.sip_by_year(Inputs(spark, data_dir).sip)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the largest traded total."""
    return R.top_states(Inputs(spark, data_dir).trades)


def low_cost_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemes with an expense ratio below one percent."""
    return R.low_cost_funds(Inputs(spark, data_dir).funds)


def best_3yr_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five schemes with the best supplied 3-year return."""
    return R.best_3yr_funds(Inputs(spark, data_dir).performance)


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, amount, mean and share of trades per type."""
    return R.transaction_mix(Inputs(spark, data_dir).trades)


def aum_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each house's highest AUM between 2022 and 2025."""
    return R.aum_growth(Inputs(spark, data_dir).aum)


def sip_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sip trades per age group: count, mean and total."""
    return R.sip_by_age(Inputs(spark, data_dir).trades)


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: funds holding it, mean weight, total market value."""
    return R.sector_exposure(Inputs(spark, data_dir).holdings)


def aum_by_house_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUM per house and year, gaps as zero."""
    return R.aum_by_house_year(Inputs(spark, data_dir).aum)


def category_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net inflow per category and labelled month."""
    return R.category_flow_matrix(Inputs(spark, data_dir).flows)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and their share per age group."""
    return R.age_distribution(Inputs(spark, data_dir).trades)


def sip_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of Sip amounts per age group."""
    return R.sip_amount_box_stats(Inputs(spark, data_dir).trades)


def city_tier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded amount and share per city tier."""
    return R.city_tier_split(Inputs(spark, data_dir).trades)


def folio_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity, Debt and Hybrid folios per month, stacked."""
    return R.folio_composition(Inputs(spark, data_dir).folios)


def amount_by_gender_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per gender and transaction type."""
    return R.amount_by_gender_type(Inputs(spark, data_dir).trades)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per month and transaction type."""
    return R.monthly_volume(Inputs(spark, data_dir).trades)


def sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow and accounts with the first all-time-high month flagged."""
    return R.sip_trend(Inputs(spark, data_dir).sip)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of dashboard headline figures for 2025."""
    t = Inputs(spark, data_dir)
    return R.kpi_summary(t.aum, t.sip, t.folios, t.funds, t.trades, year=2025)


def nav_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of the ten most expensive schemes."""
    t = Inputs(spark, data_dir)
    return R.nav_trends(t.nav, t.funds)


def top_sip_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the largest Sip amount."""
    return R.top_sip_states(Inputs(spark, data_dir).trades)


def top_sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sectors with the largest summed weight."""
    return R.top_sector_weights(Inputs(spark, data_dir).holdings)


def top_funds_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebased curves of the top five supplied 3-year performers and the NIFTY indices."""
    t = Inputs(spark, data_dir)
    return R.top_funds_vs_index(t.nav, t.performance, t.indices)


def top_funds_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth-of-100 curves of the top five funds by computed Sharpe and the peer benchmark."""
    t = Inputs(spark, data_dir)
    return R.top_funds_vs_peers(t.nav, M.sharpe_ratio(t.returns), M.peer_benchmark(t.nav))


def risk_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty schemes with the best supplied Sharpe ratio."""
    return R.risk_return_ranking(Inputs(spark, data_dir).performance)
