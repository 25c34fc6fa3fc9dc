"""Return, risk and regression metrics per fund.

Inputs are the clean price table (``amfi_code, nav_date, nav,
daily_return_pct``). ``returns`` below means the analytics returns: unrounded
``nav / previous nav - 1`` with each fund's first row dropped, so the first
price is never a start or a peak. Because the clean table is already hash
partitioned by fund, every per-fund window and aggregate here runs without a
further shuffle; joins to small per-date or per-fund tables let Spark choose
broadcast or sort-merge by measured size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import round_half_even
from fundspark.functions.stats import (
    RISK_FREE_ANNUAL,
    TRADING_DAYS,
    annual_volatility_pct,
    daily_rate,
    pearson,
    regression,
    sharpe,
    sortino,
)
from fundspark.operators.timeseries import cumulative_growth, daily_returns, with_drawdown

CAGR_HORIZONS: Mapping[str, float] = {"1yr": 1.0, "3yr": 3.0, "5yr": 4.5}


def analytics_returns(nav: DataFrame) -> DataFrame:
    """Unrounded daily returns ``ret`` with each fund's first row dropped."""
    base = nav.select("amfi_code", "nav_date", "nav")
    return daily_returns(base, "amfi_code", "nav_date", "nav", drop_first=True, out="ret")


def scheme_names(funds: DataFrame) -> DataFrame:
    """One name per code of the clean fund dimension: the smallest if a code repeats."""
    return funds.groupBy("amfi_code").agg(F.min("scheme_name").alias("scheme_name"))


def with_scheme_name(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Add ``scheme_name`` from the fund dimension, falling back to the code.
    Never multiplies rows (the lookup has one row per code)."""
    names = scheme_names(funds).withColumnRenamed("scheme_name", "_name")
    out = df.join(names, "amfi_code", "left")
    return out.withColumn("scheme_name", F.coalesce("_name", "amfi_code")).drop("_name")


def fund_lookup(funds: DataFrame, cols: list[str]) -> DataFrame:
    """Columns of the fund dimension, one row per code: that with the smallest
    name and, among equal names, the smallest values; nulls come last."""
    order = F.struct(*(part for c in ["scheme_name", *cols] for part in (F.col(c).isNull(), F.col(c))))
    out = funds.groupBy("amfi_code").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return out.select("amfi_code", *[F.col(f"_r.{c}").alias(c) for c in cols])


def sharpe_ratio(
    returns: DataFrame, rf_annual: float = RISK_FREE_ANNUAL, periods: int = TRADING_DAYS
) -> DataFrame:
    """Annualised Sharpe ratio per fund at 4 decimals (``amfi_code, sharpe_ratio``)."""
    rf = daily_rate(rf_annual, periods)
    out = returns.groupBy("amfi_code").agg(sharpe("ret", rf, periods).alias("s"))
    return out.select("amfi_code", round_half_even("s", 4).alias("sharpe_ratio"))


def sortino_ratio(
    returns: DataFrame, rf_annual: float = RISK_FREE_ANNUAL, periods: int = TRADING_DAYS
) -> DataFrame:
    """Annualised Sortino-style ratio per fund at 4 decimals."""
    rf = daily_rate(rf_annual, periods)
    out = returns.groupBy("amfi_code").agg(sortino("ret", rf, periods).alias("s"))
    return out.select("amfi_code", round_half_even("s", 4).alias("sortino_ratio"))


def max_drawdown(returns: DataFrame) -> DataFrame:
    """Worst ``nav / running peak - 1`` per fund, in percent at 2 decimals."""
    dd = with_drawdown(returns, ["amfi_code"], "nav_date", "nav")
    out = dd.groupBy("amfi_code").agg(F.min("drawdown").alias("m"))
    return out.select("amfi_code", round_half_even(F.col("m") * 100, 2).alias("max_drawdown_pct"))


def yearly_drawdown(returns: DataFrame) -> DataFrame:
    """Worst drawdown per (fund, calendar year), the peak reset every year."""
    yearly = returns.withColumn("year", F.year("nav_date"))
    dd = with_drawdown(yearly, ["amfi_code", "year"], "nav_date", "nav")
    out = dd.groupBy("amfi_code", "year").agg(F.min("drawdown").alias("m"))
    return out.select("amfi_code", "year", round_half_even(F.col("m") * 100, 2).alias("max_dd"))


def trailing_cagr(
    returns: DataFrame, horizons: Mapping[str, float] = CAGR_HORIZONS
) -> DataFrame:
    """Compound annual growth over trailing windows ending at each fund's last price.

    For each horizon ``y``: the start is the NAV on the earliest date on or
    after ``last date - floor(365 y)`` days, and the exponent stays ``1/y``
    even when the history is shorter. Percent at 2 decimals.
    """
    out = _with_last_date(returns).groupBy("amfi_code").agg(*_cagr_prices(horizons))
    return out.select("amfi_code", *_cagr_columns(horizons))


def _with_last_date(returns: DataFrame) -> DataFrame:
    return returns.withColumn("_last_date", F.max("nav_date").over(Window.partitionBy("amfi_code")))


def _cagr_prices(horizons: Mapping[str, float]) -> list[Column]:
    """Aggregates for a fund's last price and the price at the start of each horizon."""
    aggs = [F.max_by("nav", "nav_date").alias("_last")]
    for label, years in horizons.items():
        cutoff = F.date_sub(F.col("_last_date"), int(math.floor(365 * years)))
        on_or_after = F.when(F.col("nav_date") >= cutoff, F.col("nav_date"))
        aggs.append(F.min_by("nav", on_or_after).alias(f"_start_{label}"))
    return aggs


def _cagr_columns(horizons: Mapping[str, float]) -> list[Column]:
    cols = []
    for label, years in horizons.items():
        growth = F.pow(F.try_divide(F.col("_last"), F.col(f"_start_{label}")), 1.0 / years) - 1
        cols.append(round_half_even(growth * 100, 2).alias(f"cagr_{label}_pct"))
    return cols


def fund_metrics(returns: DataFrame, horizons: Mapping[str, float] = CAGR_HORIZONS) -> DataFrame:
    """Volatility, Sharpe, Sortino, worst drawdown and trailing growth of every fund.

    The figures are those of ``sharpe_ratio``, ``sortino_ratio``,
    ``max_drawdown`` and ``trailing_cagr``, and ``ann_vol_pct``, unrounded; all
    come from one pass over the prices, which are shuffled by fund once.
    """
    rows = _with_last_date(with_drawdown(returns, ["amfi_code"], "nav_date", "nav"))
    out = rows.groupBy("amfi_code").agg(
        annual_volatility_pct("ret").alias("ann_vol_pct"),
        sharpe("ret", daily_rate()).alias("_sharpe"),
        sortino("ret", daily_rate()).alias("_sortino"),
        F.min("drawdown").alias("_drawdown"),
        *_cagr_prices(horizons),
    )
    return out.select(
        "amfi_code",
        "ann_vol_pct",
        round_half_even("_sharpe", 4).alias("sharpe_ratio"),
        round_half_even("_sortino", 4).alias("sortino_ratio"),
        round_half_even(F.col("_drawdown") * 100, 2).alias("max_drawdown_pct"),
        *_cagr_columns(horizons),
    )


def growth_curves(nav: DataFrame, sharpe: DataFrame, k: int = 5, base: float = 100.0) -> DataFrame:
    """``series``, ``nav_date`` and ``value``: what ``base`` grew to in each of the
    ``k`` funds with the highest Sharpe ratio (ties to the smaller code), named by
    code, and in the peer benchmark, named ``peers``."""
    top = sharpe.orderBy(F.desc_nulls_last("sharpe_ratio"), "amfi_code").limit(k).select("amfi_code")
    funds = nav.join(F.broadcast(top), "amfi_code").select(F.col("amfi_code").alias("series"), "nav_date", "daily_return_pct")
    peers = peer_benchmark(nav).select(F.lit("peers").alias("series"), "nav_date", F.col("benchmark_return").alias("daily_return_pct"))
    grown = cumulative_growth(funds.unionByName(peers), "series", "nav_date", "daily_return_pct", base)
    return grown.select("series", "nav_date", "value")


def peer_benchmark(nav: DataFrame) -> DataFrame:
    """Equal-weight mean of every fund's stored return per date, skipping nulls."""
    return nav.groupBy("nav_date").agg(F.avg("daily_return_pct").alias("benchmark_return"))


def _regression_result(pairs: DataFrame, min_obs: int, alpha_name: str) -> DataFrame:
    reg = regression("y", "x")
    out = pairs.groupBy("amfi_code").agg(*[v.alias(k) for k, v in reg.items()])
    out = out.where(F.col("n") >= min_obs)
    return out.select(
        "amfi_code",
        round_half_even(F.col("intercept") * (TRADING_DAYS * 100), 4).alias(alpha_name),
        round_half_even("slope", 4).alias("beta"),
        round_half_even("r2", 4).alias("r_squared"),
    )


def alpha_beta_vs_peers(nav: DataFrame, min_obs: int = 30) -> DataFrame:
    """Regress each fund's stored return on the peer benchmark (the fund itself
    included), no risk-free adjustment. ``alpha`` = intercept x 252 x 100.

    The benchmark has one row per date, so it is bounded by the calendar and
    small enough to join without shuffling the fund side.
    """
    bench = peer_benchmark(nav).where(F.col("benchmark_return").isNotNull())
    pairs = nav.where(F.col("daily_return_pct").isNotNull()).join(
        F.broadcast(bench), "nav_date"
    )
    pairs = pairs.select("amfi_code", F.col("daily_return_pct").alias("y"),
                         F.col("benchmark_return").alias("x"))
    return _regression_result(pairs, min_obs, "alpha")


def matching_index_returns(indices: DataFrame, pattern: str = "NIFTY") -> DataFrame:
    """Non-null stored returns of every index whose upper-cased name contains ``pattern``."""
    return indices.where(
        F.upper("index_name").contains(pattern.upper())
        & F.col("daily_return_pct").isNotNull()
        & F.col("date").isNotNull()
    ).select("index_name", "date", "daily_return_pct")


def alpha_beta_vs_index(
    returns: DataFrame, indices: DataFrame, pattern: str = "NIFTY", min_obs: int = 50
) -> DataFrame:
    """Regress each fund's unrounded return on the pooled returns of every
    matching index on the same date (two indices give two pairs per date).

    The index side holds one row per (date, index) of a handful of indices, a
    size bounded by the calendar, so it is broadcast.
    """
    idx = matching_index_returns(indices, pattern).select(
        F.col("date").alias("nav_date"), F.col("daily_return_pct").alias("x")
    )
    pairs = returns.select("amfi_code", "nav_date", F.col("ret").alias("y")).join(
        F.broadcast(idx), "nav_date"
    )
    return _regression_result(pairs, min_obs, "alpha_ann_pct")


def return_correlation(nav: DataFrame, k: int = 10) -> DataFrame:
    """Pearson correlation of stored returns between every ordered pair of the
    ``k`` funds with the most rows (ties to the smaller code), self-pairs
    included; each pair over the dates where both returns are non-null.

    The self-join on date happens only after the top-k selection, so its size
    is ``k^2`` per date.
    """
    counts = nav.groupBy("amfi_code").count()
    top = counts.orderBy(F.desc("count"), F.asc("amfi_code")).limit(k).select("amfi_code")
    sel = nav.join(F.broadcast(top), "amfi_code", "left_semi").where(
        F.col("daily_return_pct").isNotNull()
    )
    a = sel.select(F.col("amfi_code").alias("fund_a"), "nav_date",
                   F.col("daily_return_pct").alias("ra"))
    b = sel.select(F.col("amfi_code").alias("fund_b"), "nav_date",
                   F.col("daily_return_pct").alias("rb"))
    pairs = a.join(b, "nav_date").groupBy("fund_a", "fund_b").agg(
        pearson("ra", "rb").alias("correlation")
    )
    # The k x k grid comes from the k selected codes (bounded by the parameter),
    # so pairs without a common date still get a (null) row.
    codes = top.agg(F.collect_list("amfi_code").alias("_codes"))
    grid = codes.select(F.explode("_codes").alias("fund_a"), "_codes").select(
        "fund_a", F.explode("_codes").alias("fund_b")
    )
    return grid.join(pairs, ["fund_a", "fund_b"], "left")


def var_cvar(returns: DataFrame, level: float = 0.95) -> DataFrame:
    """Historical one-day value at risk and expected shortfall per fund.

    ``var_95_daily`` is the ``1 - level`` percentile with linear
    interpolation, ``cvar_95_daily`` the mean of returns at or below it, and
    ``var_95_annualized`` the unrounded VaR x sqrt(252); each at 4 decimals.
    The exact percentile of a fund holds that fund's returns, which the
    calendar bounds.
    """
    q = 1.0 - level
    w = Window.partitionBy("amfi_code")
    rows = returns.withColumn("_var", F.percentile("ret", q).over(w))
    out = rows.groupBy("amfi_code").agg(
        F.first("_var").alias("v"),
        F.avg(F.when(F.col("ret") <= F.col("_var"), F.col("ret"))).alias("c"),
    )
    return out.select(
        "amfi_code",
        round_half_even("v", 4).alias("var_95_daily"),
        round_half_even("c", 4).alias("cvar_95_daily"),
        round_half_even(F.col("v") * math.sqrt(TRADING_DAYS), 4).alias("var_95_annualized"),
    )


def concentration_hhi(holdings: DataFrame, by: str = "holding") -> DataFrame:
    """Herfindahl score per fund on the 0-100 weight scale, unrounded.

    ``by='holding'`` squares each holding row's weight; ``by='sector'`` sums
    weights per sector first (a null sector is its own sector). Null weights
    are skipped. Both are two-level partial aggregates, so a fund or a sector
    with very many rows is combined before the shuffle.
    """
    w = holdings
    if by == "sector":
        w = w.groupBy("amfi_code", "sector").agg(F.sum("weight_pct").alias("weight_pct"))
    elif by != "holding":
        raise ValueError(f"by must be 'holding' or 'sector', not {by!r}")
    sq = F.col("weight_pct") * F.col("weight_pct")
    return w.groupBy("amfi_code").agg(F.sum(sq).alias("hhi_score"))
