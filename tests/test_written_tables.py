"""What the load, export and ingest jobs leave on disk, over a folder of raw tables made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from fundspark.operators.cleaning import with_calendar_parts
from fundspark.plans import warehouse
from fundspark.sources import sinks
from fundspark.sources.raw import RAW_SCHEMAS


def save_tables(spark, folder, **tables):
    """The given rows (mappings) as raw tables; the other tables are empty."""
    for name, schema in RAW_SCHEMAS.items():
        fields = spark.createDataFrame([], schema).schema
        rows = [tuple(row.get(f.name) for f in fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, fields).write.parquet(f"{folder}/{name}.parquet")


def fund(code, house="Alpha House"):
    return {"amfi_code": code, "fund_house": house, "scheme_name": f"Fund {code}\nGrowth", "launch_date": "2020-01-01"}


def quote(line, code, date, nav):
    return {"line_no": line, "amfi_code": code, "date": date, "nav": nav}


def trade(line, investor, code, amount="100"):
    return {"line_no": line, "investor_id": investor, "amfi_code": code, "transaction_date": "2024-01-02",
            "transaction_type": "sip", "amount_inr": amount}


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, f"raw-{uuid.uuid4().hex[:8]}")
    return path


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_star_load_keeps_the_old_rows_of_a_rejected_table(spark, folder):
    quotes = [quote(1, "A", "2024-01-01", "10"), quote(2, "A", "2024-01-03", "11"), quote(3, "X", "2024-01-02", "5")]
    trades = [trade(i, f"I{i}", "A") for i in range(5)]
    save_tables(spark, f"{folder}/1", fund_master=[fund("A"), fund("B")], nav_quotes=quotes, investor_trades=trades)
    # The second delivery repeats a fund code with another house, which no key allows, and has a later price.
    later = [*quotes, quote(4, "A", "2024-01-04", "12")]
    save_tables(spark, f"{folder}/2", fund_master=[fund("A"), fund("A", "Beta House")], nav_quotes=later, investor_trades=trades)
    star = f"{folder}/star"
    first = {r["table_name"]: r for r in warehouse.run_star_schema_load(spark, f"{folder}/1", star).collect()}
    assert len(first) == 10 and all(r["loaded"] for r in first.values()) and first["fact_nav"]["orphan_rows"] == 2
    assert rows(warehouse.read_star_table(spark, star, "load_orphans"), "table_name", "amfi_code", "rows") == [("fact_nav", "X", 2)]
    second = {r["table_name"]: r for r in warehouse.run_star_schema_load(spark, f"{folder}/2", star).collect()}
    assert not second["dim_fund"]["loaded"] and second["fact_nav"]["loaded"]
    assert rows(warehouse.read_star_table(spark, star, "dim_fund"), "amfi_code") == [("A",), ("B",)]
    for name, size in (("fact_nav", 7), ("fact_transactions", 5)):
        assert rows(warehouse.read_star_table(spark, star, name), "id") == [(i,) for i in range(1, size + 1)]


def test_dashboard_export_writes_eleven_tables_with_headings(spark, folder):
    save_tables(spark, folder, fund_master=[fund("A")], nav_quotes=[quote(1, "A", "2021-12-30", "9"), quote(2, "A", "2022-01-03", "10")],
                investor_trades=[trade(1, "I1", "A")])
    out = f"{folder}/dashboard"
    counts = dict(map(tuple, warehouse.run_dashboard_export(spark, folder, out).collect()))
    assert len(counts) == 11 and counts["dim_fund"] == 1 and counts["fact_nav"] == 1
    for name in counts:
        version, _ = sinks.latest_version(spark, out, name)
        path = sinks.version_path(out, name, version)
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert files and open(f"{path}/{files[0]}").readline().startswith('"')
    funds = sinks.read_published(spark, out, "dim_fund", options=sinks.CSV_OPTIONS)
    assert rows(funds, "amfi_code", "scheme_name") == [("A", "Fund A\nGrowth")]


def test_ingest_sets_bad_payloads_aside(spark, folder):
    at = dt.datetime(2024, 5, 2)
    good = '{"meta": {"fund_house": "H"}, "data": [{"date": "01-05-2024", "nav": "1.5"}, {"date": "02-05-2024", "nav": ""}]}'
    bodies = [good, "<html>", '{"data": []}', '{"meta": {}}', '{"meta": {}, "data": []}']
    feed = [{"fetch_id": i, "scheme_code": f"S{i}", "scheme_label": "L", "fetched_at": at, "body": b} for i, b in enumerate(bodies)]
    save_tables(spark, folder, nav_feed=feed)
    out = f"{folder}/feed"
    versions = warehouse.run_feed_ingest(spark, folder, out)
    rejects = sinks.read_published(spark, out, "feed_rejects")
    assert rows(rejects, "fetch_id", "reason") == [(1, "invalid_json"), (2, "missing_meta"), (3, "missing_data")]
    combined = sinks.read_published(spark, out, "feed_combined", options=sinks.CSV_OPTIONS)
    assert rows(combined, "scheme_code", "fund_house", "date") == [("S0", "H", "01-05-2024"), ("S0", "H", "02-05-2024")]
    assert "scheme_code=S0" in os.listdir(sinks.version_path(out, "feed_by_scheme", versions["feed_by_scheme"]))


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 11, 30),), (None,)], "d date")
    got = with_calendar_parts(df, "d", ("year", "month", "quarter")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 11, 30), 2024, 11, 4), (None, None, None, None)]


def test_large_csv_tables_come_in_many_files(spark, scratch):
    root = f"{scratch}/large-csv"
    version = sinks.write_csv(spark.range(0, 2 * sinks.LINES_A_FILE + 1, 1, 1), root, "numbers")
    path = sinks.version_path(root, "numbers", version)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
