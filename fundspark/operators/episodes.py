"""Falls of a price series: from a peak through its trough to the day that made up for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drawdown_episodes(prices: DataFrame, key: str = "amfi_code", date: str = "nav_date", value: str = "nav") -> DataFrame:
    """Each series split at the days on which it stands at its highest value so far.

    One row per such day: ``key``, ``peak_date``, ``trough_date`` (the first day
    with the lowest value until the next high), ``drawdown`` (that value by the
    peak's, minus 1), ``recovery_date`` (the next high; null if there is none yet)
    and ``last_date`` (of the series). Where the next day is a high again nothing
    fell: ``drawdown`` is 0 and ``trough_date`` the peak. All steps use one
    partitioning by series.
    """
    so_far = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    high = prices.select(key, date, value, F.max(value).over(so_far).alias("_high"))
    at_high = F.when(F.col(value) == F.col("_high"), F.col(date))
    fallen = F.try_divide(F.col(value), F.col("_high")) - 1
    marked = high.select(key, date, fallen.alias("_fall"), F.last(at_high, ignorenulls=True).over(so_far).alias("peak_date"))
    episodes = marked.groupBy(key, "peak_date").agg(
        F.min(F.struct("_fall", date)).alias("_trough"), F.max(date).alias("_last")
    )
    ordered = Window.partitionBy(key).orderBy("peak_date")
    return episodes.select(
        key,
        "peak_date",
        F.col(f"_trough.{date}").alias("trough_date"),
        F.col("_trough._fall").alias("drawdown"),
        F.lead("peak_date").over(ordered).alias("recovery_date"),
        F.max("_last").over(Window.partitionBy(key)).alias("last_date"),
    )


def deepest_fall(episodes: DataFrame, key: str = "amfi_code") -> DataFrame:
    """The deepest episode of each series, the earliest of equals, and the days from its peak to its recovery.

    ``days_waited`` runs to the end of the series where nothing has made up for
    the fall yet. A series that never fell has a drawdown of 0 and no dates.
    """
    rest = ("peak_date", "trough_date", "recovery_date", "last_date")
    deepest = episodes.groupBy(key).agg(F.min(F.struct("drawdown", *rest)).alias("_e"))
    fell = F.col("_e.drawdown") < 0
    waited = F.datediff(F.coalesce("_e.recovery_date", "_e.last_date"), "_e.peak_date")
    return deepest.select(
        key,
        (F.col("_e.drawdown") * 100).alias("drawdown_pct"),
        *[F.when(fell, F.col(f"_e.{c}")).alias(c) for c in rest[:3]],
        F.when(fell, waited).otherwise(0).alias("days_waited"),
    )
