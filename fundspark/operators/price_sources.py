"""Prices of one fund and date from several sources: which one counts, and where they disagree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions import strip
from fundspark.operators.timeseries import daily_returns, fill_business_days


def newest_feed_prices(prices: DataFrame) -> DataFrame:
    """One positive price per stripped code and date of typed feed prices.

    The price of the latest fetch counts; of one fetched at the same time that
    with the larger ``fetch_id``, then the larger price.
    """
    positive = prices.where(F.col("nav") > 0)
    newest = F.max(F.struct("fetched_at", "fetch_id", "nav")).alias("_newest")
    out = positive.groupBy(strip("scheme_code").alias("amfi_code"), F.col("nav_date").alias("date")).agg(newest)
    return out.select("amfi_code", "date", F.col("_newest.nav").alias("nav"))


def merge_by_priority(sources: Mapping[str, DataFrame], keys: list[str], value: str) -> DataFrame:
    """One row per key with the value of the first source that has the key, and that source's name.

    ``sources`` come in order of priority and hold each key at most once. One
    aggregation merges them, so no source is joined to another.
    """
    tagged = [
        df.select(*keys, F.struct(F.lit(place).alias("place"), F.lit(name).alias("source"), F.col(value).alias("value")).alias("_s"))
        for place, (name, df) in enumerate(sources.items())
    ]
    together = tagged[0]
    for df in tagged[1:]:
        together = together.unionByName(df)
    merged = together.groupBy(*keys).agg(F.min_by("_s", "_s.place").alias("_s"))
    return merged.select(*keys, F.col("_s.value").alias(value), F.col("_s.source").alias("source"))


def complete_prices(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Gap-filled business-day prices of ``history``, completed from ``feed`` where it has none.

    Both hold one positive ``nav`` per ``amfi_code`` and ``date``. ``source`` tells
    where a day's own price comes from, or ``filled`` where an earlier one is
    carried forward. The feed can replace no history price, but it can start a
    fund earlier, end it later or add one that the history lacks.
    """
    merged = merge_by_priority({"history": history, "feed": feed}, ["amfi_code", "date"], "nav")
    priced = merged.select("amfi_code", "date", F.struct("nav", "source", F.col("date").alias("priced_on")).alias("price"))
    filled = fill_business_days(priced, "amfi_code", "date", "price")
    source = F.when(F.col("price.priced_on") == F.col("date"), F.col("price.source")).otherwise("filled")
    filled = filled.select("amfi_code", F.col("date").alias("nav_date"), F.col("price.nav").alias("nav"), source.alias("source"))
    return daily_returns(filled, "amfi_code", "nav_date", "nav", digits=6).select(
        "amfi_code", "nav_date", "nav", "daily_return_pct", "source"
    )


def price_differences(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Each fund and date on which two sources disagree, by value or by one lacking a price.

    Only funds of the feed are compared, from their first to their last date in
    it. Inputs as for ``complete_prices``.
    """
    spans = feed.groupBy("amfi_code").agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    covered = history.join(spans, "amfi_code").where(F.col("date").between(F.col("_from"), F.col("_to")))
    nothing = F.lit(None).cast("double")
    both = covered.select("amfi_code", "date", F.col("nav").alias("history_nav"), nothing.alias("feed_nav")).unionByName(
        feed.select("amfi_code", "date", nothing.alias("history_nav"), F.col("nav").alias("feed_nav"))
    )
    both = both.groupBy("amfi_code", F.col("date").alias("price_date")).agg(
        F.max("history_nav").alias("history_nav"), F.max("feed_nav").alias("feed_nav")
    )
    status = (
        F.when(F.col("feed_nav").isNull(), "history only")
        .when(F.col("history_nav").isNull(), "feed only")
        .when(F.col("feed_nav") != F.col("history_nav"), "differs")
    )
    gap = (F.col("feed_nav") / F.col("history_nav") - 1) * 100
    return both.select(
        "amfi_code", "price_date", status.alias("status"), "history_nav", "feed_nav", gap.alias("gap_pct")
    ).where("status is not null")
