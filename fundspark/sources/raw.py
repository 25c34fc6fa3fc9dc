"""Declared schemas of the raw inputs and a reader that enforces them.

Raw exports keep numbers and dates as text; the cleaners parse them. Reading
with a declared schema (never inference) keeps every job's plan stable and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "fund_master": (
        "amfi_code string, fund_house string, scheme_name string, category string, "
        "sub_category string, plan string, launch_date string, benchmark string, "
        "expense_ratio_pct string, exit_load_pct double, min_sip_amount bigint, "
        "min_lumpsum_amount bigint, fund_manager string, risk_category string, "
        "sebi_category_code string"
    ),
    "nav_quotes": "line_no bigint, amfi_code string, date string, nav string",
    "index_closes": "line_no bigint, date string, index_name string, close_value string",
    "investor_trades": (
        "line_no bigint, investor_id string, transaction_date string, amfi_code string, "
        "transaction_type string, amount_inr string, state string, city string, "
        "city_tier string, age_group string, gender string, annual_income_lakh double, "
        "payment_mode string, kyc_status string"
    ),
    "scheme_returns": (
        "amfi_code string, scheme_name string, fund_house string, category string, "
        "plan string, return_1yr_pct string, return_3yr_pct string, return_5yr_pct string, "
        "benchmark_3yr_pct double, alpha string, beta string, sharpe_ratio string, "
        "sortino_ratio string, std_dev_ann_pct string, max_drawdown_pct string, "
        "aum_crore bigint, expense_ratio_pct string, morningstar_rating bigint, "
        "risk_grade string"
    ),
    "house_aum": (
        "date string, fund_house string, aum_lakh_crore string, aum_crore string, "
        "num_schemes bigint"
    ),
    "sip_monthly": (
        "month string, sip_inflow_crore string, active_sip_accounts_crore double, "
        "new_sip_accounts_lakh double, sip_aum_lakh_crore double, yoy_growth_pct double"
    ),
    "category_flows": "month string, category string, net_inflow_crore string",
    "folio_counts": (
        "month string, total_folios_crore string, equity_folios_crore string, "
        "debt_folios_crore string, hybrid_folios_crore string, others_folios_crore string"
    ),
    "fund_holdings": (
        "amfi_code string, stock_symbol string, stock_name string, sector string, "
        "weight_pct string, market_value_cr string, current_price_inr double, "
        "portfolio_date string"
    ),
    "nav_feed": (
        "fetch_id bigint, scheme_code string, scheme_label string, "
        "fetched_at timestamp_ntz, body string"
    ),
}

# The ten datasets of the warehouse, in load order (the feed is separate).
RAW_TABLES: tuple[str, ...] = (
    "fund_master",
    "nav_quotes",
    "index_closes",
    "investor_trades",
    "scheme_returns",
    "house_aum",
    "sip_monthly",
    "category_flows",
    "folio_counts",
    "fund_holdings",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
