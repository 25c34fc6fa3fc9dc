"""Jobs that set the price feed beside the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators.cleaning import select_nav_prices
from fundspark.operators.price_sources import complete_prices, newest_feed_prices, price_differences
from fundspark.plans.inputs import Inputs
from fundspark.sources.sinks import publish, publish_and_read, published_root
from fundspark.streaming.feed import feed_prices


def backfill_prices_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean price series, completed with feed prices where the history has none.

    Published as ``completed_prices``; payloads that could not be read are
    published with their reasons as ``completed_prices_rejects``.
    """
    t = Inputs(spark, data_dir)
    prices, rejects = feed_prices(t.raw("nav_feed"))
    publish(rejects, published_root(spark), "completed_prices_rejects")
    completed = complete_prices(select_nav_prices(t.raw("nav_quotes")), newest_feed_prices(prices))
    return publish_and_read(completed, "completed_prices")


def reconcile_prices_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date on which the price history and the price feed disagree about a fund."""
    t = Inputs(spark, data_dir)
    prices, _ = feed_prices(t.raw("nav_feed"))
    return price_differences(select_nav_prices(t.raw("nav_quotes")), newest_feed_prices(prices))
