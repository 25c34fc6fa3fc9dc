"""Aggregate column builders for risk and regression statistics.

They are plain aggregate expressions, so several metrics over the same groups
can share one ``groupBy().agg(...)`` pass, each partially combined before the
shuffle. Every ratio uses ``try_divide`` so that a flat series gives null
rather than an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252
RISK_FREE_ANNUAL = 0.065


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_rate(annual: float = RISK_FREE_ANNUAL, periods: int = TRADING_DAYS) -> float:
    """The per-period risk-free rate used by the ratios (simple division)."""
    return annual / periods


def sharpe(ret: Column | str, rf: float, periods: int = TRADING_DAYS) -> Column:
    """``mean(r - rf) / sample std(r) x sqrt(periods)``; null for a zero or undefined deviation."""
    r = _col(ret)
    return F.try_divide(F.avg(r - F.lit(rf)), F.stddev_samp(r)) * F.lit(math.sqrt(periods))


def sortino(ret: Column | str, rf: float, periods: int = TRADING_DAYS) -> Column:
    """``mean(r - rf)`` over all returns divided by the sample deviation of the
    returns below ``rf`` around their own mean, ``x sqrt(periods)``."""
    r = _col(ret)
    downside = F.stddev_samp(F.when(r < F.lit(rf), r))
    return F.try_divide(F.avg(r - F.lit(rf)), downside) * F.lit(math.sqrt(periods))


def annual_volatility_pct(ret: Column | str, periods: int = TRADING_DAYS) -> Column:
    """Sample standard deviation x sqrt(periods) x 100."""
    return F.stddev_samp(_col(ret)) * F.lit(math.sqrt(periods) * 100.0)


def regression(y: Column | str, x: Column | str) -> dict[str, Column]:
    """Least squares of ``y`` on ``x`` over rows where both are non-null.

    Returns aggregate columns ``n``, ``slope``, ``intercept`` and ``r2``.
    Slope and intercept are null when ``x`` is constant; ``r2`` is null when
    either side is constant.
    """
    yc, xc = _col(y), _col(x)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    sxy = F.regr_sxy(yc, xc)
    slope = F.try_divide(sxy, F.when(sxx > 0, sxx))
    intercept = F.regr_avgy(yc, xc) - slope * F.regr_avgx(yc, xc)
    r2 = F.when((sxx > 0) & (syy > 0), F.try_divide(sxy * sxy, sxx * syy))
    return {"n": F.regr_count(yc, xc), "slope": slope, "intercept": intercept, "r2": r2}


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; null with fewer
    than two such rows or a constant side."""
    ac, bc = _col(a), _col(b)
    sxx = F.regr_sxx(ac, bc)
    syy = F.regr_syy(ac, bc)
    den = F.sqrt(F.when((sxx > 0) & (syy > 0), sxx * syy))
    return F.when(F.regr_count(ac, bc) >= 2, F.try_divide(F.regr_sxy(ac, bc), den))
