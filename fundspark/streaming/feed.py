"""Merge feed prices into a per-scheme, per-date table, newest fetch winning.

Each micro-batch parses its payloads, quarantines rejected ones, and merges
its prices into the table with ``max_by`` over (fetched_at, fetch_id), so an
older fetch arriving late never replaces a newer price, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions import parse_number
from fundspark.sources import sinks
from fundspark.sources.feed import parse_nav_feed
from fundspark.sources.raw import RAW_SCHEMAS
from fundspark.streaming.common import BatchLog, run_stream

PRICE_TABLE = "feed_prices"
PRICE_SCHEMA = (
    "scheme_code string, nav_date date, nav double, fund_house string, "
    "fetched_at timestamp_ntz, fetch_id bigint"
)


def feed_prices(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed prices of accepted payloads (rows with an unparsable date or NAV
    skipped) and the rejected payloads."""
    rows, rejects = parse_nav_feed(feed)
    d = F.col("date")
    nav_date = F.when(d.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(d, "dd-MM-yyyy"))
    typed = rows.select(
        "scheme_code", nav_date.alias("nav_date"), parse_number("nav").alias("nav"),
        "fund_house", "fetched_at", "fetch_id",
    ).where(F.col("nav_date").isNotNull() & F.col("nav").isNotNull())
    return typed, rejects


def latest_per_key(prices: DataFrame) -> DataFrame:
    """One row per (scheme_code, nav_date): the one with the latest fetched_at,
    ties to the larger fetch_id."""
    pick = F.max_by(F.struct("nav", "fund_house", "fetched_at", "fetch_id"),
                    F.struct("fetched_at", "fetch_id")).alias("_r")
    out = prices.groupBy("scheme_code", "nav_date").agg(pick)
    return out.select("scheme_code", "nav_date", "_r.nav", "_r.fund_house", "_r.fetched_at", "_r.fetch_id")


def start_feed_stream(
    spark: SparkSession, landing_dir: str, state_root: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``landing_dir`` maintaining ``feed_prices`` under ``state_root``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["nav_feed"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    quarantine = BatchLog(spark, f"{state_root}/feed_rejects")

    def process(batch: DataFrame, batch_id: int) -> None:
        prices, rejects = feed_prices(batch)
        quarantine.append(rejects, batch_id)
        scheme = F.col("scheme_code")
        touched = sinks.touched_parts(prices, scheme)
        current = sinks.read_parts(spark, state_root, PRICE_TABLE, PRICE_SCHEMA, touched)
        sinks.replace_parts(latest_per_key(current.unionByName(prices)), state_root, PRICE_TABLE, scheme, touched)

    return run_stream(source, process, f"{state_root}/checkpoints/feed_prices", available_now)


def read_feed_prices(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained price table (without the fetch id)."""
    return sinks.read_parts(spark, state_root, PRICE_TABLE, PRICE_SCHEMA).drop("fetch_id")
