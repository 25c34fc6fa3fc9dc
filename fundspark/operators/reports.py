"""Report tables: the analytical queries, the tables behind the charts, and top-k lists.

Each function takes cleaned tables and returns the table a report or chart
draws. Aggregates combine partially before their shuffle, so a hot key (one
fund or one state with a large share of the trades) costs one partial row per
task. Shares of a total are computed over the already-grouped rows, whose
count is bounded by the number of groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import (
    exact_decimal,
    round_decimal_half_even,
    round_decimal_half_up,
    round_half_even,
    round_half_up,
)
from fundspark.operators.timeseries import cumulative_growth, rebase_series

PURCHASE_TYPES = ("Sip", "Lumpsum")


def _top(df: DataFrame, by: str, k: int | None, tie: str, ascending: bool = False) -> DataFrame:
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    out = df.orderBy(order, F.col(tie).asc_nulls_last())
    return out.limit(k) if k is not None else out


def _share(n: Column | str, digits: int, rule=round_half_even) -> Column:
    """``100 x n / total of n`` over the (already grouped) rows."""
    c = F.col(n) if isinstance(n, str) else n
    return rule(F.try_divide(c * 100.0, F.sum(c).over(Window.partitionBy())), digits)


# ---------------------------------------------------------------- SQL reports


def largest_funds(perf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` schemes with the largest supplied AUM (ties to the smaller code)."""
    return _top(perf, "aum_crore", k, "amfi_code").select(
        "amfi_code", "scheme_name", "fund_house", "category", "aum_crore",
        "expense_ratio_pct", "morningstar_rating",
    )


def month_overflow_cutoff(as_of: dt.date, months: int) -> dt.date:
    """First day of ``as_of``'s month, minus ``months`` months, plus the day of
    month minus one, in days (so 2025-08-31 minus 6 months is 2025-03-03)."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1) + dt.timedelta(days=as_of.day - 1)


def recent_monthly_nav(
    nav: DataFrame, funds: DataFrame, as_of: dt.date = dt.date(2026, 5, 31), months: int = 6
) -> DataFrame:
    """Mean NAV per fund and ``yyyy-MM`` month from the cutoff on (no upper bound)."""
    cutoff = month_overflow_cutoff(as_of, months)
    recent = nav.where(F.col("nav_date") >= F.lit(cutoff))
    named = recent.join(funds.select("amfi_code", "scheme_name"), "amfi_code")
    out = named.groupBy("amfi_code", "scheme_name", F.date_format("nav_date", "yyyy-MM").alias("month"))
    return out.agg(round_decimal_half_up(F.avg(exact_decimal("nav")), 4).alias("avg_nav"))


def sip_by_year(sip: DataFrame) -> DataFrame:
    """Yearly industry inflow and the mean monthly growth (filled zeros included)."""
    out = sip.groupBy(F.date_format("month", "yyyy").alias("year"))
    return out.agg(
        F.sum("sip_inflow_crore").alias("total_sip_inflow_crore"),
        round_decimal_half_up(F.avg(exact_decimal("yoy_growth_pct")), 2).alias("avg_yoy_growth_pct"),
    )


def top_states(tx: DataFrame, k: int = 10) -> DataFrame:
    """States with the largest traded total, with count, mean and the smallest tier."""
    out = tx.groupBy("state").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum("amount_inr").alias("total_amount_inr"),
        round_half_up(F.avg("amount_inr"), 0).alias("avg_amount_inr"),
        F.min("city_tier").alias("city_tier"),
    )
    return _top(out, "total_amount_inr", k, "state")


def low_cost_funds(funds: DataFrame, below: float = 1.0) -> DataFrame:
    """Schemes with an expense ratio strictly below ``below``, cheapest first."""
    out = funds.where(F.col("expense_ratio_pct") < below)
    out = out.orderBy("expense_ratio_pct", "amfi_code")
    return out.select(
        "amfi_code", "scheme_name", "fund_house", "sub_category", "plan",
        "expense_ratio_pct", "risk_category",
    )


def best_3yr_funds(perf: DataFrame, k: int = 5) -> DataFrame:
    """Top schemes by supplied 3-year return with their margin over the benchmark."""
    out = _top(perf, "return_3yr_pct", k, "amfi_code")
    margin = round_half_up(F.col("return_3yr_pct") - F.col("benchmark_3yr_pct"), 2)
    return out.select(
        "amfi_code", "scheme_name", "fund_house", "category", "return_3yr_pct",
        "benchmark_3yr_pct", margin.alias("alpha_over_benchmark"),
    )


def transaction_mix(tx: DataFrame) -> DataFrame:
    """Count, total, mean and share of count per transaction type (null is a type)."""
    out = tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum("amount_inr").alias("total_amount_inr"),
        round_half_up(F.avg("amount_inr"), 0).alias("avg_amount_inr"),
    )
    return out.withColumn("pct_of_total", _share("num_transactions", 2, round_half_up))


def aum_growth(aum: DataFrame, from_year: int = 2022, to_year: int = 2025) -> DataFrame:
    """Growth of each house's highest AUM figure between two years."""
    yr = F.year("date")
    a0 = F.max(F.when(yr == from_year, F.col("aum_lakh_crore")))
    a1 = F.max(F.when(yr == to_year, F.col("aum_lakh_crore")))
    out = aum.groupBy("fund_house").agg(a0.alias(f"aum_{from_year}"), a1.alias(f"aum_{to_year}"))
    base, last = F.col(f"aum_{from_year}"), F.col(f"aum_{to_year}")
    growth = round_half_up(F.try_divide(last - base, F.when(base != 0, base)) * 100, 1)
    return out.withColumn("growth_pct", growth).orderBy(F.desc_nulls_last(f"aum_{to_year}"))


def sip_by_age(tx: DataFrame) -> DataFrame:
    """Recurring-investment trades per age group: count, mean and total."""
    out = tx.where(F.col("transaction_type") == "Sip").groupBy("age_group")
    return out.agg(
        F.count(F.lit(1)).alias("num_sip_transactions"),
        round_half_up(F.avg("amount_inr"), 0).alias("avg_sip_amount_inr"),
        F.sum("amount_inr").alias("total_invested_inr"),
    )


def sector_exposure(holdings: DataFrame) -> DataFrame:
    """Per sector: distinct funds, mean holding weight and total market value."""
    out = holdings.groupBy("sector").agg(
        F.count_distinct("amfi_code").alias("num_funds_holding"),
        round_decimal_half_up(F.avg(exact_decimal("weight_pct")), 2).alias("avg_weight_pct"),
        round_decimal_half_up(F.sum(exact_decimal("market_value_cr")), 0).alias("total_market_value_cr"),
    )
    return out.orderBy(F.desc_nulls_last("total_market_value_cr"))


# ------------------------------------------------------------ chart tables


def aum_by_house_year(aum: DataFrame) -> DataFrame:
    """Mean AUM per (house, year) for every house and every year present; gaps are 0.

    The long form of the house x year matrix. The year list is one small
    array (bounded by the calendar) attached to each house.
    """
    kept = aum.where(F.col("date").isNotNull() & F.col("fund_house").isNotNull())
    kept = kept.withColumn("year", F.year("date"))
    years = kept.agg(F.array_sort(F.collect_set("year"))).scalar()
    grid = kept.select("fund_house").distinct().select(
        "fund_house", F.explode(years).alias("year")
    )
    cells = kept.groupBy("fund_house", "year").agg(F.avg("aum_lakh_crore").alias("_avg"))
    out = grid.join(cells, ["fund_house", "year"], "left")
    return out.select(
        "fund_house", "year", F.coalesce("_avg", F.lit(0.0)).alias("avg_aum_lakh_crore")
    )


def category_flow_matrix(flows: DataFrame) -> DataFrame:
    """Net inflow per (category, month) labelled like ``Apr 2024``.

    Fails instead of choosing when a cell still has two rows after cleaning.
    """
    kept = flows.where(F.col("month").isNotNull())
    cells = kept.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.first("net_inflow_crore").alias("_v")
    )
    value = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit("duplicate flow cell: "), F.col("category"), F.lit(" "),
                               F.col("month").cast("string"))),
    ).otherwise(F.col("_v"))
    return cells.select(
        "category", "month", F.date_format("month", "MMM yyyy").alias("month_label"),
        value.cast("double").alias("net_inflow_crore"),
    )


def age_distribution(tx: DataFrame) -> DataFrame:
    """Number and share of trades (not investors) per age group."""
    out = tx.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    return out.withColumn("pct", _share("transactions", 1))


def sip_amount_box_stats(tx: DataFrame) -> DataFrame:
    """Box-plot statistics of Sip amounts per age group.

    Quartiles use linear interpolation. Trades are first counted per age group
    and amount, which spreads them over all tasks; everything else is found from
    these counts, of which a group has at most one per whole-rupee amount.
    """
    sip = tx.where((F.col("transaction_type") == "Sip") & F.col("age_group").isNotNull())
    counts = sip.groupBy("age_group", F.col("amount_inr").cast("double").alias("a")).agg(F.count(F.lit(1)).alias("_n"))
    q = counts.groupBy("age_group").agg(
        F.percentile("a", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).alias("_q")
    )
    q = q.select(
        "age_group",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    inside = F.col("a").between(lo_fence, hi_fence)
    # No amount lies between a fence and its whisker, so a row is outside the
    # whiskers exactly when it is outside the fences: one pass suffices.
    out = counts.join(q, "age_group").groupBy("age_group", "q1", "median", "q3").agg(
        F.sum("_n").alias("n"),
        F.min(F.when(F.col("a") >= lo_fence, F.col("a"))).alias("whisker_low"),
        F.max(F.when(F.col("a") <= hi_fence, F.col("a"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("_n"))).alias("outliers"),
    )
    return out.select(
        "age_group", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def city_tier_split(tx: DataFrame) -> DataFrame:
    """Traded amount and its share per city tier, redemptions included."""
    out = tx.where(F.col("city_tier").isNotNull()).groupBy("city_tier").agg(
        F.sum("amount_inr").alias("amount_inr")
    )
    return out.withColumn("pct", _share("amount_inr", 1))


def folio_composition(folios: DataFrame) -> DataFrame:
    """Equity, Debt and Hybrid folios per month with stacked positions."""
    kept = folios.where(F.col("month").isNotNull())
    e = F.col("equity_folios_crore")
    d = F.col("debt_folios_crore")
    h = F.col("hybrid_folios_crore")
    z = F.lit(0.0)
    segs = F.array(
        F.struct(F.lit("Equity").alias("segment"), e.alias("folios"), z.alias("stack_base")),
        F.struct(F.lit("Debt").alias("segment"), d.alias("folios"),
                 F.coalesce(e, z).alias("stack_base")),
        F.struct(F.lit("Hybrid").alias("segment"), h.alias("folios"),
                 (F.coalesce(e, z) + F.coalesce(d, z)).alias("stack_base")),
    )
    out = kept.select("month", F.inline(segs))
    return out.withColumn("stack_top", F.col("stack_base") + F.col("folios"))


def amount_by_gender_type(tx: DataFrame) -> DataFrame:
    """Total amount per (gender, transaction type)."""
    kept = tx.where(F.col("gender").isNotNull() & F.col("transaction_type").isNotNull())
    return kept.groupBy("gender", "transaction_type").agg(F.sum("amount_inr").alias("amount_inr"))


def monthly_volume(tx: DataFrame) -> DataFrame:
    """Trade count per (month start, transaction type); empty months are absent."""
    kept = tx.where(F.col("transaction_date").isNotNull() & F.col("transaction_type").isNotNull())
    out = kept.groupBy(F.trunc("transaction_date", "month").alias("month"), "transaction_type")
    return out.agg(F.count(F.lit(1)).alias("transactions"))


def sip_trend(sip: DataFrame) -> DataFrame:
    """Monthly inflow and active accounts, flagging the first month at the all-time high."""
    kept = sip.where(F.col("month").isNotNull())
    peak = kept.agg(F.max("sip_inflow_crore")).scalar()
    first_peak = kept.where(F.col("sip_inflow_crore") == peak).agg(F.min("month")).scalar()
    flag = (F.col("month") == first_peak) & (F.col("sip_inflow_crore") == peak)
    return kept.select(
        "month", "sip_inflow_crore", "active_sip_accounts_crore",
        F.coalesce(flag, F.lit(False)).alias("is_peak"),
    )


def kpi_summary(
    aum: DataFrame, sip: DataFrame, folios: DataFrame, funds: DataFrame, tx: DataFrame,
    year: int = 2025,
) -> DataFrame:
    """One row of headline figures. Every AUM snapshot dated in ``year`` adds up."""
    base = aum.agg(
        round_decimal_half_even(
            F.sum(F.when(F.year("date") == year, exact_decimal("aum_lakh_crore"))), 1)
        .alias("total_aum_lakh_crore")
    )
    return base.select(
        "total_aum_lakh_crore",
        sip.agg(F.max("sip_inflow_crore")).scalar().alias("sip_inflow_latest_crore"),
        folios.agg(F.max("total_folios_crore")).scalar().alias("total_folios_crore"),
        funds.agg(F.count(F.lit(1))).scalar().alias("total_schemes"),
        tx.agg(F.count_distinct("investor_id")).scalar().alias("total_investors"),
        tx.agg(F.count(F.lit(1))).scalar().alias("total_tx"),
    )


# ------------------------------------------------------------------ top-k


def short_label(name: Column | str, width: int = 30) -> Column:
    """The scheme name up to its first `` - ``, cut to ``width`` characters."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring(F.substring_index(c, " - ", 1), 1, width)


def nav_trends(nav: DataFrame, funds: DataFrame, by: str = "expense_ratio_pct", k: int = 10) -> DataFrame:
    """Full price history of the ``k`` schemes ranked highest by ``by``."""
    top = _top(funds, by, k, "amfi_code").select("amfi_code", short_label("scheme_name").alias("label"))
    top = top.groupBy("amfi_code").agg(F.min("label").alias("label"))
    out = nav.join(F.broadcast(top), "amfi_code")
    return out.select("amfi_code", "label", "nav_date", "nav")


def top_sip_states(tx: DataFrame, k: int = 10) -> DataFrame:
    """States with the largest total Sip amount."""
    kept = tx.where((F.col("transaction_type") == "Sip") & F.col("state").isNotNull())
    out = kept.groupBy("state").agg(F.sum("amount_inr").alias("sip_amount_inr"))
    return _top(out, "sip_amount_inr", k, "state")


def top_sector_weights(holdings: DataFrame, k: int = 10) -> DataFrame:
    """Sectors by summed weight, with each one's share of the top ``k`` total."""
    kept = holdings.where(F.col("sector").isNotNull() & F.col("weight_pct").isNotNull())
    out = kept.groupBy("sector").agg(F.sum("weight_pct").alias("total_weight"))
    top = _top(out, "total_weight", k, "sector")
    share = F.col("total_weight") * 100.0 / F.sum("total_weight").over(Window.partitionBy())
    return top.withColumn("share_pct", share)


def top_codes(df: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` codes with the highest ``by`` (nulls last, ties to the smaller code)."""
    return _top(df.select("amfi_code", by), by, k, "amfi_code").select("amfi_code")


def top_funds_vs_index(
    nav: DataFrame, perf: DataFrame, indices: DataFrame, k: int = 5, pattern: str = "NIFTY"
) -> DataFrame:
    """Price curves rebased to 100 for the top funds by supplied 3-year return,
    next to every index whose name contains ``pattern``, each rebased to its own first close."""
    codes = top_codes(perf, "return_3yr_pct", k)
    funds = nav.join(F.broadcast(codes), "amfi_code", "left_semi")
    funds = rebase_series(funds, "amfi_code", "nav_date", "nav").select(
        F.lit("fund").alias("kind"), F.col("amfi_code").alias("series"),
        F.col("nav_date").alias("date"), "value",
    )
    idx = indices.where(
        F.upper("index_name").contains(pattern.upper())
        & F.col("date").isNotNull() & F.col("close_value").isNotNull()
    )
    idx = rebase_series(idx, "index_name", "date", "close_value").select(
        F.lit("index").alias("kind"), F.col("index_name").alias("series"), "date", "value"
    )
    return funds.unionByName(idx)


def top_funds_vs_peers(nav: DataFrame, sharpe: DataFrame, bench: DataFrame, k: int = 5) -> DataFrame:
    """Growth-of-100 curves of the top funds by computed Sharpe and of the peer benchmark."""
    codes = top_codes(sharpe, "sharpe_ratio", k)
    funds = nav.join(F.broadcast(codes), "amfi_code", "left_semi")
    funds = cumulative_growth(funds, "amfi_code", "nav_date", "daily_return_pct").select(
        F.lit("fund").alias("kind"), F.col("amfi_code").alias("series"), "nav_date", "value"
    )
    b = bench.withColumn("series", F.lit("peer_benchmark"))
    b = cumulative_growth(b, "series", "nav_date", "benchmark_return").select(
        F.lit("benchmark").alias("kind"), "series", "nav_date", "value"
    )
    return funds.unionByName(b)


def risk_return_ranking(perf: DataFrame, k: int | None = 20) -> DataFrame:
    """Top schemes by supplied Sharpe, flagged good at 1 or above."""
    out = _top(perf, "sharpe_ratio", k, "amfi_code")
    return out.select(
        "amfi_code", "scheme_name", "category", "sharpe_ratio", "std_dev_ann_pct",
        "return_3yr_pct", "aum_crore", (F.col("sharpe_ratio") >= 1).alias("good"),
    )
