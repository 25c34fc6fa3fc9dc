"""Keep the clean price table current as raw price lines arrive.

Raw lines land as Parquet files in a folder. The first line of each fund and
date seen so far is kept, parsed, in parts by fund. Each micro-batch merges its
lines into the parts it touches and makes their series anew from these prices,
so late lines for earlier dates win the keep-first rule or fill gaps exactly as
in the batch cleaner. Merging the same lines again changes nothing.

The stored series of a fund ends at its own last price. Readers carry all
series flat to the common end, the last weekday on or before the latest price
date of all funds, so a new day writes nothing for funds without a new price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.functions.text import strip
from fundspark.operators.cleaning import dedup_keep_first, parse_nav_lines, price_series
from fundspark.operators.timeseries import last_weekday_on_or_before
from fundspark.sources import sinks
from fundspark.sources.raw import RAW_SCHEMAS
from fundspark.streaming.common import run_stream

CLEAN_TABLE = "clean_nav"
FIRST_TABLE = "nav_first_lines"
CLEAN_SCHEMA = "amfi_code string, nav_date date, nav double, daily_return_pct double"
FIRST_SCHEMA = "line_no bigint, amfi_code string, date date, nav double"


def carry_to(clean: DataFrame, end: F.Column) -> DataFrame:
    """Clean series cut at, or carried flat up to, the last weekday on or
    before ``end`` (carried rows repeat the last price with a zero return)."""
    stop = last_weekday_on_or_before(end)
    kept = clean.where(F.col("nav_date") <= stop)
    last = clean.groupBy("amfi_code").agg(F.max_by("nav", "nav_date").alias("nav"),
                                         F.max("nav_date").alias("_last"))
    tail = last.where(F.col("_last") < stop).select(
        "amfi_code", F.explode(F.sequence(F.date_add("_last", 1), stop)).alias("nav_date"), "nav")
    tail = tail.where(F.dayofweek("nav_date").between(2, 6)).withColumn(
        "daily_return_pct", F.lit(0.0))
    return kept.unionByName(tail)


def update_clean_nav(spark: SparkSession, lines: DataFrame, state_root: str) -> None:
    """Merge raw ``lines`` into the first lines kept, and replace the series of the parts they touch."""
    fund = F.col("amfi_code")
    touched = sinks.touched_parts(lines, strip("amfi_code"))
    parsed = parse_nav_lines(lines).where(F.col("date").isNotNull() & F.col("nav").isNotNull())
    known = sinks.read_parts(spark, state_root, FIRST_TABLE, FIRST_SCHEMA, touched)
    first = dedup_keep_first(known.unionByName(parsed), ["amfi_code", "date"], "line_no")
    sinks.replace_parts(first, state_root, FIRST_TABLE, fund, touched)
    prices = _prices(spark, state_root, touched)
    prices = prices.withColumn("_end", F.max("date").over(Window.partitionBy("amfi_code")))
    sinks.replace_parts(price_series(prices, F.col("_end")), state_root, CLEAN_TABLE, fund, touched)


def _prices(spark: SparkSession, state_root: str, only: list[int] | None = None) -> DataFrame:
    first = sinks.read_parts(spark, state_root, FIRST_TABLE, FIRST_SCHEMA, only)
    return first.where(F.col("nav") > 0).select("amfi_code", "date", "nav")


def start_clean_nav_stream(
    spark: SparkSession, landing_dir: str, state_root: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``landing_dir`` keeping ``clean_nav`` under ``state_root``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["nav_quotes"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        update_clean_nav(spark, batch, state_root)

    return run_stream(source, process, f"{state_root}/checkpoints/clean_nav", available_now)


def read_clean_nav(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained clean price table, every series carried to the common end."""
    end = _prices(spark, state_root).agg(F.max("date")).scalar()
    return carry_to(sinks.read_parts(spark, state_root, CLEAN_TABLE, CLEAN_SCHEMA), end)
