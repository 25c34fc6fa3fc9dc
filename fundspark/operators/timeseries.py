"""Per-series window operators over long (key, date, value) tables.

Every window here is partitioned by the series key, so a series is processed
in date order inside one task. A price series holds at most one row per
business day, so a partition stays bounded by the length of the calendar
(about 260 rows per year) however many series there are. Consecutive windows
on the same key reuse one hash partitioning: after the first shuffle, the
gap fill, the returns and the per-fund aggregates add no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _weekday(c: Column) -> Column:
    """True from Monday to Friday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(c).between(2, 6)


def last_weekday_on_or_before(c: Column) -> Column:
    """The date itself on a weekday, else the Friday before it."""
    dow = F.dayofweek(c)
    back = F.when(dow == 1, 2).when(dow == 7, 1).otherwise(0)
    return F.date_sub(c, back)


def fill_business_days(
    df: DataFrame, key: str, date: str, value: str, end_date: Column | None = None
) -> DataFrame:
    """One row per weekday per series, carrying the last value forward.

    Weekend observations are dropped **before** filling, so a Saturday price
    never feeds Monday. Each series runs from its first weekday observation to
    the last weekday on or before the end date, which defaults to the latest
    date of the whole input (weekend rows included), so a series that stops
    early is carried flat to the end. Each observation is expanded up to the
    day before the next one with ``sequence``: no calendar cross product.
    """
    end = end_date if end_date is not None else df.agg(F.max(date)).scalar()
    d = F.col(date)
    stop_at = last_weekday_on_or_before(end)
    fills = _weekday(d) & (d <= stop_at)
    # The next filling observation after each row: a running minimum in
    # reverse date order (linear, unlike an unbounded-following frame). The
    # filter comes after the window, so nothing is pushed below the input's
    # own shuffle, and the subquery for the end date reuses that shuffle.
    later = Window.partitionBy(key).orderBy(d.desc()).rowsBetween(Window.unboundedPreceding, -1)
    obs = df.withColumn("_next", F.min(F.when(fills, d)).over(later)).where(fills)
    obs = obs.withColumn("_stop", F.coalesce(F.date_sub("_next", 1), stop_at))
    filled = obs.select(key, F.explode(F.sequence(d, F.col("_stop"))).alias(date), value)
    return filled.where(_weekday(F.col(date)))


def daily_returns(
    df: DataFrame,
    key: str,
    date: str,
    value: str,
    digits: int | None = None,
    drop_first: bool = False,
    out: str = "daily_return_pct",
) -> DataFrame:
    """``value / previous value - 1`` per series in date order.

    The first row of a series has a null return (or is dropped with
    ``drop_first``); a null or zero previous value gives a null return. Rows
    with a null date get a null return and are nobody's previous row.
    ``digits`` rounds half to even (the stored return uses 6).
    """
    w = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_last())
    prev = F.lag(value).over(w)
    ret = F.when(F.col(date).isNotNull(), F.try_divide(F.col(value), prev) - 1)
    if digits is not None:
        from fundspark.functions import round_half_even

        ret = round_half_even(ret, digits)
    result = df.withColumn(out, ret)
    if drop_first:
        result = result.withColumn("_has_prev", F.col(date).isNotNull() & prev.isNotNull())
        result = result.where("_has_prev").drop("_has_prev")
    return result


def drop_first_row(df: DataFrame, key: str, date: str) -> DataFrame:
    """Drop each series' earliest row."""
    w = Window.partitionBy(key).orderBy(date)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn > 1").drop("_rn")


def cumulative_growth(
    df: DataFrame, key: str, date: str, ret: str, base: float = 100.0, out: str = "value"
) -> DataFrame:
    """``base`` times the running product of ``1 + ret``; a null return counts as 0."""
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(F.lit(1.0) + F.coalesce(F.col(ret), F.lit(0.0))).over(w)
    return df.withColumn(out, F.lit(float(base)) * growth)


def rebase_series(
    df: DataFrame, key: str, date: str, value: str, base: float = 100.0, out: str = "value"
) -> DataFrame:
    """``value / first value of the series x base``."""
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    first = F.first(F.col(value)).over(w)
    return df.withColumn(out, F.try_divide(F.col(value), first) * F.lit(float(base)))


def with_drawdown(
    df: DataFrame, keys: list[str], date: str, value: str, out: str = "drawdown"
) -> DataFrame:
    """``value / running maximum (current row included) - 1`` per series."""
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.try_divide(F.col(value), F.max(value).over(w)) - 1)


def trailing_return(
    df: DataFrame, key: str, date: str, value: str, days: int, out: str
) -> DataFrame:
    """``(value / value on the latest date at least ``days`` earlier - 1) x 100``.

    The base is found with a range frame over the day number, so each row
    looks back within its own series only; null when the series is too short.
    """
    day_no = F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))
    w = (
        Window.partitionBy(key)
        .orderBy(day_no)
        .rangeBetween(Window.unboundedPreceding, -days)
    )
    base = F.last(F.col(value), ignorenulls=True).over(w)
    return df.withColumn(out, (F.try_divide(F.col(value), base) - 1) * 100)
