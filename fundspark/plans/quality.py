"""Data-quality jobs: profiles, duplicate and reject counts, range and domain
flags, constraint audits and code reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import cleaning as C
from fundspark.operators import quality as Q
from fundspark.plans.inputs import Inputs
from fundspark.sources.raw import RAW_TABLES, read_raw
from fundspark.sources.sinks import publish, publish_and_read, published_root

# Range rules: name -> (column, low, high), bounds inclusive.
MASTER_RULES = {"master_expense": ("expense_ratio_pct", 0.0, 3.0)}
PERFORMANCE_RULES = {
    "perf_expense": ("expense_ratio_pct", 0.1, 2.5),
    "negative_sharpe": ("sharpe_ratio", 0.0, None),
}

# Required columns and declared keys of the star tables, by star table name.
NOT_NULL = {
    "dim_fund": ("amfi_code", "fund_house", "scheme_name"),
    "fact_nav": ("amfi_code", "nav_date", "nav"),
    "fact_transactions": ("investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"),
    "fact_performance": ("amfi_code",),
    "fact_aum": ("date", "fund_house"),
    "fact_sip_industry": ("month",),
    "fact_category_inflows": ("month", "category"),
    "fact_folio_count": ("month",),
    "fact_portfolio_holdings": ("amfi_code", "stock_symbol"),
    "fact_benchmark_indices": ("date", "index_name", "close_value"),
}
KEYS = {
    "dim_fund": ("amfi_code",),
    "fact_nav": ("amfi_code", "nav_date"),
    "fact_performance": ("amfi_code",),
    "fact_aum": ("date", "fund_house"),
    "fact_sip_industry": ("month",),
    "fact_category_inflows": ("month", "category"),
    "fact_folio_count": ("month",),
    "fact_benchmark_indices": ("date", "index_name"),
}
# Star tables whose amfi_code refers to dim_fund.
CHILDREN = ("fact_nav", "fact_transactions", "fact_performance", "fact_portfolio_holdings")
# Star table name -> raw dataset it is cleaned from.
STAR_SOURCES = {
    "dim_fund": "fund_master",
    "fact_nav": "nav_quotes",
    "fact_transactions": "investor_trades",
    "fact_performance": "scheme_returns",
    "fact_aum": "house_aum",
    "fact_sip_industry": "sip_monthly",
    "fact_category_inflows": "category_flows",
    "fact_folio_count": "folio_counts",
    "fact_portfolio_holdings": "fund_holdings",
    "fact_benchmark_indices": "index_closes",
}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column type and null count of the raw trades table."""
    return Q.profile_table(read_raw(spark, data_dir, "investor_trades"))


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per raw table."""
    names = ("nav_quotes", "investor_trades", "fund_holdings", "house_aum", "category_flows")
    parts = [Q.duplicate_rows(read_raw(spark, data_dir, n)).select(F.lit(n).alias("dataset"), "duplicate_rows")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, duplicates, null cells and status of every raw table.

    The report is published in three tables: this one, ``column_profiles`` and
    ``fund_code_differences``.
    """
    root = published_root(spark)
    publish(column_profiles(spark, data_dir), root, "column_profiles")
    publish(reconcile_fund_codes(spark, data_dir), root, "fund_code_differences")
    return publish_and_read(Q.quality_report({n: read_raw(spark, data_dir, n) for n in RAW_TABLES}), "quality_report")


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column type and null count of every raw table (the report's detail part)."""
    parts = [Q.profile_table(read_raw(spark, data_dir, n)).select(F.lit(n).alias("dataset"), "*")
             for n in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct house, category, sub-category and risk values of the dimension."""
    funds = Inputs(spark, data_dir).funds
    return Q.distinct_values(funds, ["fund_house", "category", "sub_category", "risk_category"])


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, codes and date span of the clean price history."""
    return Q.key_coverage(Inputs(spark, data_dir).nav, "amfi_code", "nav_date")


def flag_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and performance rows breaking a range rule (nothing dropped)."""
    t = Inputs(spark, data_dir)
    return Q.flag_out_of_range(t.funds, MASTER_RULES).unionByName(
        Q.flag_out_of_range(t.performance, PERFORMANCE_RULES)
    )


def flag_unknown_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned transaction types outside the known three, with row counts."""
    t = Inputs(spark, data_dir)
    return Q.flag_unknown_values(C.parse_trades(t.raw("investor_trades")), "transaction_type")


def price_rejects(t: Inputs) -> DataFrame:
    """Price lines lost to each cleaning rule."""
    lines = C.parse_nav_lines(t.raw("nav_quotes"))
    kept = lines.where(F.col("date").isNotNull() & F.col("nav").isNotNull())
    return Q.count_price_rejects(lines, C.dedup_keep_first(kept, ["amfi_code", "date"], "line_no"))


def trade_rejects(t: Inputs) -> DataFrame:
    """Trade lines lost to the amount rule."""
    return Q.trade_rejects_by_type(Q.count_trades_by_type(C.parse_trades(t.raw("investor_trades"))))


def count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lost to the price null rule, the price sign rule and the amount rule."""
    t = Inputs(spark, data_dir)
    return price_rejects(t).unionByName(trade_rejects(t))


def star_tables(t: Inputs) -> dict[str, DataFrame]:
    """The ten cleaned tables under their star-schema names."""
    return {star: t.cleaned(raw) for star, raw in STAR_SOURCES.items()}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, duplicate-key and orphan violation groups of the given star tables."""
    parts = []
    for name, df in tables.items():
        if name in NOT_NULL:
            parts.append(Q.not_null_violations(name, df, NOT_NULL[name]))
        if name in KEYS:
            parts.append(Q.key_violations(name, df, KEYS[name]))
        if name in CHILDREN and "dim_fund" in tables:
            parts.append(Q.orphan_violations(name, df, tables["dim_fund"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations in the dimension, prices, trades, performance and holdings."""
    t = Inputs(spark, data_dir)
    tables = star_tables(t)
    audited = ("dim_fund", "fact_nav", "fact_transactions", "fact_performance", "fact_portfolio_holdings")
    return constraint_violations({n: tables[n] for n in audited})


def describe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of all funds' daily returns pooled."""
    return Q.describe_returns(Inputs(spark, data_dir).returns)


def reconcile_fund_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes missing from prices or unknown to the dimension."""
    t = Inputs(spark, data_dir)
    return Q.reconcile_keys(t.raw("fund_master"), t.raw("nav_quotes"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the eleven raw tables and of one deliverable not yet produced."""
    names = (*RAW_TABLES, "nav_feed", "fund_scorecard_export")
    return Q.table_counts(spark, names, lambda n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet"))
