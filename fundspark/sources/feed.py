"""Landed price-feed payloads: parse, flatten and set malformed payloads aside.

Each payload is a JSON document ``{"meta": {...}, "data": [{"date", "nav"}, ...]}``.
Parsing happens inside the JVM with ``from_json``; one payload becomes one
row per price with ``explode``, so a large payload never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.sources.sinks import version_path, write_csv

PAYLOAD_SCHEMA = (
    "meta struct<fund_house: string, scheme_code: string, scheme_type: string, "
    "scheme_category: string>, data array<map<string, string>>, status string"
)


def _with_payload(feed: DataFrame) -> DataFrame:
    keys = F.json_object_keys("body")
    parsed = F.from_json("body", PAYLOAD_SCHEMA)
    reason = (
        F.when(keys.isNull(), F.lit("invalid_json"))
        .when(~F.array_contains(keys, "meta") | parsed["meta"].isNull(), F.lit("missing_meta"))
        .when(~F.array_contains(keys, "data") | parsed["data"].isNull(), F.lit("missing_data"))
    )
    return feed.withColumn("_p", parsed).withColumn("reason", reason)


def parse_nav_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(prices, rejects)`` of a table of landed payloads.

    ``prices``: one row per element of ``data`` of an accepted payload, with
    the caller's ``scheme_code`` and ``scheme_label`` (as ``scheme_name``),
    ``meta.fund_house`` (``''`` when absent) and the element's ``date`` and
    ``nav`` text unchanged, plus ``fetch_id`` and ``fetched_at``. Payloads
    fetched again give their rows again. ``rejects``: ``fetch_id``,
    ``scheme_code`` and ``reason`` of each payload that is not valid JSON or
    lacks a ``meta`` object or a ``data`` array.
    """
    p = _with_payload(feed)
    ok = p.where(F.col("reason").isNull())
    rows = ok.select(
        "fetch_id", "fetched_at", "scheme_code", F.col("scheme_label").alias("scheme_name"),
        F.coalesce(F.col("_p.meta.fund_house"), F.lit("")).alias("fund_house"),
        F.explode("_p.data").alias("_e"),
    )
    prices = rows.select(
        "fetch_id", "fetched_at", "scheme_code", "scheme_name", "fund_house",
        F.try_element_at("_e", F.lit("date")).alias("date"),
        F.try_element_at("_e", F.lit("nav")).alias("nav"),
    )
    rejects = p.where(F.col("reason").isNotNull()).select("fetch_id", "scheme_code", "reason")
    return prices, rejects


FEED_COLUMNS = ("scheme_code", "scheme_name", "fund_house", "date", "nav")



def current_price_lines(feed: DataFrame) -> DataFrame:
    """The ``FEED_COLUMNS`` lines of each scheme's newest accepted payload, with their ``place`` in it.

    A scheme is an exact pair of code and label. The payload of the latest fetch
    counts, then that with the larger ``fetch_id``, even if it holds no price.
    """
    accepted = _with_payload(feed).where(F.col("reason").isNull())
    newest = F.max_by(F.col("_p"), F.struct("fetched_at", "fetch_id")).alias("_p")
    schemes = accepted.groupBy("scheme_code", F.col("scheme_label").alias("scheme_name")).agg(newest)
    house = F.coalesce(F.col("_p.meta.fund_house"), F.lit("")).alias("fund_house")
    lines = schemes.select("scheme_code", "scheme_name", house, F.posexplode("_p.data").alias("place", "_e"))
    cells = [F.try_element_at("_e", F.lit(c)).alias(c) for c in ("date", "nav")]
    return lines.select("scheme_code", "scheme_name", "fund_house", *cells, "place")


def write_scheme_files(feed: DataFrame, root: str, name: str) -> str:
    """One CSV file per scheme under ``root``, with the lines of ``current_price_lines`` in their order.

    Returns the folder of the files. Each scheme has a sub-folder named by a
    digest of its code and label, which may hold any character.
    """
    scheme = F.md5(F.to_json(F.struct("scheme_code", "scheme_name")).cast("binary"))
    lines = current_price_lines(feed).withColumn("scheme", scheme)
    ordered = lines.repartition("scheme").sortWithinPartitions("scheme", "place").drop("place")
    return version_path(root, name, write_csv(ordered, root, name, partition_by=("scheme",)))
