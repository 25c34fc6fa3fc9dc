"""Warehouse load, dashboard export and feed ingest.

``load_star_schema``, ``export_dashboard_tables`` and ``ingest_nav_feed`` write to
the shared folder and return what they did; the ``run_*`` functions write to a
folder of the caller's. All writes go through versioned tables
(``fundspark.sources.sinks``): data is staged, validated, then committed, so a
failed table keeps its previous contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators import reports as R
from fundspark.operators.cleaning import with_calendar_parts
from fundspark.operators.keys import with_row_ids
from fundspark.plans.inputs import Inputs
from fundspark.plans.performance import _scorecard
from fundspark.plans.quality import CHILDREN, KEYS, NOT_NULL, star_tables
from fundspark.sources import sinks
from fundspark.sources.feed import FEED_COLUMNS, parse_nav_feed

# Star tables that get surrogate ids, with the bucket and order columns of the numbering.
ROW_IDS = {
    "fact_nav": (("amfi_code",), ("nav_date",)),
    "fact_transactions": (("transaction_date",), ("investor_id", "amfi_code")),
}


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per star table: rows, not-null violations (rows with a null required
    column), key violations (rows beyond the first per key), orphan rows
    (code absent from ``dim_fund``) and whether the table may be loaded.

    Each table takes one pass: rows are flagged (the orphan flag comes from a
    join to the distinct dimension codes), grouped by the declared key with
    partial aggregation, and the group counts are summed.
    """
    codes = tables["dim_fund"].select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    codes = codes.withColumn("_known", F.lit(True))
    parts = []
    for name, df in tables.items():
        any_null = F.lit(False)
        for c in NOT_NULL.get(name, ()):
            any_null = any_null | F.col(c).isNull()
        flagged = df
        orphan = F.lit(False)
        if name in CHILDREN:
            flagged = flagged.join(codes, "amfi_code", "left")
            orphan = F.col("_known").isNull()
        stats = [F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_null"),
                 F.count_if(orphan).alias("_orphan")]
        if name in KEYS:
            g = flagged.groupBy(*KEYS[name]).agg(*stats)
            extra = F.sum(F.col("_n") - 1)
        else:
            g = flagged.agg(*stats)
            extra = F.lit(0)
        parts.append(g.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("_null"), F.lit(0)).cast("bigint").alias("not_null_violations"),
            F.coalesce(extra, F.lit(0)).cast("bigint").alias("key_violations"),
            F.coalesce(F.sum("_orphan"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "not_null_violations",
                 "key_violations", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    loaded = (F.col("not_null_violations") == 0) & (F.col("key_violations") == 0)
    return out.withColumn("loaded", loaded)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ten star tables into the shared folder; the report says which were loaded."""
    return run_star_schema_load(spark, data_dir, f"{sinks.published_root(spark)}/star")


def _with_ids(name: str, df: DataFrame) -> DataFrame:
    if name not in ROW_IDS:
        return df
    bucket, order = ROW_IDS[name]
    return with_row_ids(df, bucket, order)


def run_star_schema_load(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Clean, stage, validate and commit the ten star tables under ``warehouse``.

    Every table gets an (empty, typed) first version if it has none, so all
    ten exist after the first run. A table that breaks a not-null or key rule
    stays staged and uncommitted: readers keep its previous contents. Orphan
    codes are reported as table ``load_orphans``; the returned summary is also
    committed as ``load_report``.
    """
    tables = {n: _with_ids(n, df) for n, df in star_tables(Inputs(spark, data_dir)).items()}
    for name, df in tables.items():
        if sinks.latest_version(spark, warehouse, name) is None:
            sinks.publish(spark.createDataFrame([], df.schema), warehouse, name)
    staged = {}
    for name, df in tables.items():
        version = sinks.stage(df, warehouse, name)
        staged[name] = (version, spark.read.parquet(sinks.version_path(warehouse, name, version)))
    summary = load_summary({n: v[1] for n, v in staged.items()})
    passed = {r["table_name"]: r["loaded"] for r in summary.select("table_name", "loaded").collect()}
    for name, (version, _) in staged.items():
        if passed[name]:
            sinks.commit(spark, warehouse, name, version)
    codes = staged["dim_fund"][1].select("amfi_code").distinct()
    orphans = None
    for name in CHILDREN:
        part = staged[name][1].join(codes, "amfi_code", "left_anti").groupBy("amfi_code").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "amfi_code", "rows")
        orphans = part if orphans is None else orphans.unionByName(part)
    sinks.publish(orphans, warehouse, "load_orphans")
    sinks.publish(summary, warehouse, "load_report")
    return sinks.read_published(spark, warehouse, "load_report")


def read_star_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The current contents of a loaded star table."""
    return sinks.read_published(spark, warehouse, name)


def dashboard_tables(t: Inputs, nav_since: dt.date = dt.date(2022, 1, 1)) -> dict[str, DataFrame]:
    """The eleven flat dashboard tables."""
    card = _scorecard(t).select("amfi_code", "composite_score", F.col("cagr_3yr_pct"))
    return {
        "dim_fund": t.funds,
        "fact_nav": with_calendar_parts(t.nav.where(F.col("nav_date") >= F.lit(nav_since)),
                                        "nav_date", ("year", "month", "quarter")),
        "fact_transactions": with_calendar_parts(t.trades, "transaction_date", ("year", "month", "quarter")),
        "fact_benchmark_indices": with_calendar_parts(t.indices, "date", ("year", "month")),
        "fact_aum": with_calendar_parts(t.aum, "date", ("year",)),
        "fact_sip_industry": with_calendar_parts(t.sip, "month", ("year",)),
        "fact_category_inflows": with_calendar_parts(t.flows, "month", ("year",)),
        "fact_folio_count": with_calendar_parts(t.folios, "month", ("year",)),
        "fact_portfolio_holdings": t.holdings,
        "fact_performance": t.performance.join(card, "amfi_code", "left"),
        "kpi_summary": R.kpi_summary(t.aum, t.sip, t.folios, t.funds, t.trades, year=2025),
    }


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven dashboard tables to the shared folder and count their rows."""
    return run_dashboard_export(spark, data_dir, f"{sinks.published_root(spark)}/dashboard")


def run_dashboard_export(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write the eleven dashboard tables as header CSV under ``out_root``, each
    a new committed version replacing the previous export once complete."""
    tables = dashboard_tables(Inputs(spark, data_dir))
    for name, df in tables.items():
        sinks.write_csv(df, out_root, name)
    return _counts({n: sinks.read_published(spark, out_root, n, options=sinks.CSV_OPTIONS)
                    for n in tables})


def ingest_nav_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's tables to the shared folder; one row per price of every accepted payload."""
    run_feed_ingest(spark, data_dir, f"{sinks.published_root(spark)}/feed")
    prices, _ = parse_nav_feed(Inputs(spark, data_dir).raw("nav_feed"))
    return prices.select(*FEED_COLUMNS)


def run_feed_ingest(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write the quarantine of rejected payloads, one CSV folder per scheme, and
    the combined table of all schemes; return the committed versions."""
    prices, rejects = parse_nav_feed(Inputs(spark, data_dir).raw("nav_feed"))
    return {
        "feed_rejects": sinks.publish(rejects, out_root, "feed_rejects"),
        "feed_by_scheme": sinks.write_csv(prices.select(*FEED_COLUMNS), out_root, "feed_by_scheme",
                                          partition_by=("scheme_code",)),
        "feed_combined": sinks.write_csv(prices.select(*FEED_COLUMNS), out_root, "feed_combined"),
    }
