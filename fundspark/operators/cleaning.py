"""Cleaners for the ten raw datasets.

Each cleaner takes the raw DataFrame (text columns as exported) and returns
the typed, normalised table. Parsing is lenient: bad input becomes null and
is never an error. Deduplication by key uses aggregates with map-side combine,
so a key holding a large share of the rows collapses before the shuffle instead
of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundspark.functions import (
    parse_date,
    parse_month,
    parse_number,
    strip,
    title_case,
    upper_strip,
)
from fundspark.operators.timeseries import daily_returns, fill_business_days

_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)



def _fixed_width(t: T.DataType) -> bool:
    if isinstance(t, T.DecimalType):
        return t.precision <= 18
    return isinstance(t, _FIXED_WIDTH)


# Rows among which a task looks for copies at once.
ROWS_A_TASK = 500_000

KNOWN_TRANSACTION_TYPES = ("Sip", "Lumpsum", "Redemption")

# The ten supplied metrics of scheme performance that are parsed as numbers.
PERFORMANCE_METRICS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "expense_ratio_pct",
)


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows identical in every column of ``cols`` (default: all); nulls compare equal."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*cols).dropDuplicates()


def copies_together(df: DataFrame, rows: int, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``df`` of at most ``rows`` rows dealt out by whole rows, so that copies meet in one task.

    A task gets about ``rows_a_task`` rows at most, so its memory does not grow
    with the table; small tables go to as many tasks as any other shuffle.

    Few rows of a large table are copies, and looking for them before the rows
    are dealt out would hold all that a task reads in its memory. Many copies of
    one row take little room on their way and one place in memory.
    """
    tasks = -(-rows // rows_a_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *df.columns) if tasks > usual else df.repartition(*df.columns)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` (source order).

    Written as ``min_by`` so that the reduction is partial (combined before the
    shuffle): a key repeated many times never gathers in a single task. When
    every other column has a fixed width, each gets its own ``min_by``, whose
    buffer fits a hash aggregate; otherwise one ``min_by`` over a struct of
    them keeps the row whole. ``order_by`` must be unique per row. Null keys
    form their own group.
    """
    others = [c for c in df.columns if c not in keys]
    fixed = all(_fixed_width(df.schema[c].dataType) for c in others)
    order = F.col(order_by)
    if fixed:
        out = df.groupBy(*keys).agg(*[F.min_by(F.col(c), order).alias(c) for c in others])
        return out.select(*df.columns)
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def with_calendar_parts(df: DataFrame, date_col: str, parts: Sequence[str]) -> DataFrame:
    """Add ``year``, ``month`` and/or ``quarter`` columns of ``date_col`` (null for a null date)."""
    fns = {"year": F.year, "month": F.month, "quarter": F.quarter}
    return df.withColumns({p: fns[p](F.col(date_col)) for p in parts})


def clean_funds(raw: DataFrame) -> DataFrame:
    """Clean the scheme dimension. Strips the identifiers and labels, parses the
    launch date and the expense ratio, and drops nothing."""
    stripped = [
        "amfi_code",
        "fund_house",
        "scheme_name",
        "category",
        "sub_category",
        "plan",
        "risk_category",
    ]
    out = raw.withColumns({c: strip(c) for c in stripped})
    out = out.withColumns(
        {
            "launch_date": parse_date("launch_date"),
            "expense_ratio_pct": parse_number("expense_ratio_pct"),
        }
    )
    return out.select(
        "amfi_code",
        "fund_house",
        "scheme_name",
        "category",
        "sub_category",
        "plan",
        "launch_date",
        "benchmark",
        "expense_ratio_pct",
        "exit_load_pct",
        "min_sip_amount",
        "min_lumpsum_amount",
        "fund_manager",
        "risk_category",
        "sebi_category_code",
    )


def parse_nav_lines(raw: DataFrame) -> DataFrame:
    """Raw price lines with the code stripped and date and NAV parsed (no rows dropped)."""
    return raw.select(
        "line_no",
        strip("amfi_code").alias("amfi_code"),
        parse_date("date").alias("date"),
        parse_number("nav").alias("nav"),
    )


def select_nav_prices(raw: DataFrame) -> DataFrame:
    """The surviving price observations: parse, drop null date or NAV, keep the
    first line per (code, date), then keep NAV > 0 (so a bad first line hides a
    good later one)."""
    parsed = parse_nav_lines(raw).where(F.col("date").isNotNull() & F.col("nav").isNotNull())
    first = dedup_keep_first(parsed, ["amfi_code", "date"], "line_no")
    return first.where(F.col("nav") > 0).select("amfi_code", "date", "nav")


def clean_nav(raw: DataFrame, end_date: Column | None = None) -> DataFrame:
    """Clean daily prices into one gap-filled business-day series per fund.

    Output ``amfi_code, nav_date, nav, daily_return_pct`` where the stored
    return is rounded half to even at 6 decimals and null on a fund's first row.
    """
    return price_series(select_nav_prices(raw), end_date)


def price_series(prices: DataFrame, end_date: Column | None = None) -> DataFrame:
    """The gap-filled series of ``select_nav_prices`` with stored returns, as in ``clean_nav``."""
    filled = fill_business_days(prices, "amfi_code", "date", "nav", end_date=end_date)
    filled = filled.withColumnRenamed("date", "nav_date")
    return daily_returns(filled, "amfi_code", "nav_date", "nav", digits=6).select(
        "amfi_code", "nav_date", "nav", "daily_return_pct"
    )


def clean_benchmarks(raw: DataFrame) -> DataFrame:
    """Clean index closes: parse, strip the name, keep the first line per
    (date, index), and add the stored return. No null drop and no gap fill.
    Rows with a null date keep a null return and precede no other row."""
    parsed = raw.select(
        "line_no",
        parse_date("date").alias("date"),
        strip("index_name").alias("index_name"),
        parse_number("close_value").alias("close_value"),
    )
    first = dedup_keep_first(parsed, ["date", "index_name"], "line_no").drop("line_no")
    return daily_returns(
        first, "index_name", "date", "close_value", digits=6, out="daily_return_pct"
    ).select("date", "index_name", "close_value", "daily_return_pct")


def parse_trades(raw: DataFrame) -> DataFrame:
    """Trade lines with every cleaning transform applied but no row dropped.

    ``amount_inr`` is still a double here, so rejects can be counted.
    """
    return raw.select(
        "line_no",
        "investor_id",
        parse_date("transaction_date").alias("transaction_date"),
        strip("amfi_code").alias("amfi_code"),
        title_case("transaction_type").alias("transaction_type"),
        parse_number("amount_inr").alias("amount_inr"),
        "state",
        "city",
        upper_strip("city_tier").alias("city_tier"),
        "age_group",
        "gender",
        "annual_income_lakh",
        "payment_mode",
        title_case("kyc_status").alias("kyc_status"),
    )


TRADE_COLUMNS = (
    "investor_id",
    "transaction_date",
    "amfi_code",
    "transaction_type",
    "amount_inr",
    "state",
    "city",
    "city_tier",
    "age_group",
    "gender",
    "annual_income_lakh",
    "payment_mode",
    "kyc_status",
)


def clean_transactions(raw: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Clean investor trades: parse, normalise type, tier and KYC text, keep
    amounts > 0 (stored whole; ones too large for that are no amounts), and drop exact repeats. Rows with a null date
    and unknown types stay."""
    parsed = parse_trades(raw).where(F.col("amount_inr") > 0)
    parsed = parsed.withColumn("amount_inr", F.col("amount_inr").try_cast("bigint")).where("amount_inr is not null")
    return dedup_rows(copies_together(parsed.select(*TRADE_COLUMNS), raw.count(), rows_a_task))


def clean_performance(raw: DataFrame) -> DataFrame:
    """Clean supplied scheme performance: strip identifiers and parse the ten
    metrics. Drops nothing."""
    out = raw.withColumns({c: strip(c) for c in ("amfi_code", "scheme_name", "fund_house")})
    out = out.withColumns({m: parse_number(m) for m in PERFORMANCE_METRICS})
    return out.select(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "category",
        "plan",
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "benchmark_3yr_pct",
        "alpha",
        "beta",
        "sharpe_ratio",
        "sortino_ratio",
        "std_dev_ann_pct",
        "max_drawdown_pct",
        "aum_crore",
        "expense_ratio_pct",
        "morningstar_rating",
        "risk_grade",
    )


def clean_house_aum(raw: DataFrame) -> DataFrame:
    """Clean fund-house asset snapshots and drop exact repeats."""
    out = raw.select(
        parse_date("date").alias("date"),
        strip("fund_house").alias("fund_house"),
        parse_number("aum_lakh_crore").alias("aum_lakh_crore"),
        parse_number("aum_crore", "bigint").alias("aum_crore"),
        "num_schemes",
    )
    return dedup_rows(out)


def clean_sip(raw: DataFrame) -> DataFrame:
    """Clean industry monthly recurring-investment totals; missing growth is 0."""
    out = raw.select(
        parse_month("month").alias("month"),
        parse_number("sip_inflow_crore", "bigint").alias("sip_inflow_crore"),
        "active_sip_accounts_crore",
        "new_sip_accounts_lakh",
        "sip_aum_lakh_crore",
        F.coalesce(F.col("yoy_growth_pct"), F.lit(0.0)).alias("yoy_growth_pct"),
    )
    return dedup_rows(out)


def clean_category_flows(raw: DataFrame) -> DataFrame:
    """Clean monthly net inflows per category; negative flows stay."""
    out = raw.select(
        parse_month("month").alias("month"),
        strip("category").alias("category"),
        parse_number("net_inflow_crore").alias("net_inflow_crore"),
    )
    return dedup_rows(out)


FOLIO_COLUMNS = (
    "total_folios_crore",
    "equity_folios_crore",
    "debt_folios_crore",
    "hybrid_folios_crore",
    "others_folios_crore",
)


def clean_folios(raw: DataFrame) -> DataFrame:
    """Clean industry folio counts: parse the month and every count."""
    out = raw.select(
        parse_month("month").alias("month"), *[parse_number(c).alias(c) for c in FOLIO_COLUMNS]
    )
    return dedup_rows(out)


def clean_holdings(raw: DataFrame) -> DataFrame:
    """Clean stock positions: strip codes and sectors, upper-case symbols,
    parse weights (0-100 scale), values and dates, and drop exact repeats."""
    out = raw.select(
        strip("amfi_code").alias("amfi_code"),
        upper_strip("stock_symbol").alias("stock_symbol"),
        "stock_name",
        strip("sector").alias("sector"),
        parse_number("weight_pct").alias("weight_pct"),
        parse_number("market_value_cr").alias("market_value_cr"),
        "current_price_inr",
        parse_date("portfolio_date").alias("portfolio_date"),
    )
    return dedup_rows(out)
