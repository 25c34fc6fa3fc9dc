"""Streaming jobs give the batch result over everything landed, across a restart.

Each test lands built rows as several files, runs the stream to the end of
what has arrived, lands more (late and repeated rows included), runs it again
from its checkpoint, and compares the maintained table with the batch job
over all landed rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from fundspark.operators.cleaning import clean_nav, clean_transactions
from fundspark.sources import sinks
from fundspark.sources.raw import RAW_SCHEMAS
from fundspark.streaming.feed import feed_prices, latest_per_key, read_feed_prices, start_feed_stream
from fundspark.streaming.nav import read_clean_nav, start_clean_nav_stream


def _run_dir(scratch):
    d = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(d)
    return d


def _land(spark, rows, schema, landing, piece):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part-{piece:03d}")


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    ra = sorted(a.select(cols).collect())
    rb = sorted(b.select(cols).collect())
    assert ra == rb


def test_clean_nav_stream_matches_batch(spark, scratch):
    run = _run_dir(scratch)
    landing, state = f"{run}/landing", f"{run}/state"
    schema = RAW_SCHEMAS["nav_quotes"]
    first = [(1, "A", "2024-01-01", "10"), (2, "A", "2024-01-03", "11"), (3, "B", "2024-01-02", "5"),
             (4, "B", "bad-date", "5"), (5, "A", "2024-01-03", "99")]
    second = [(6, "A", "2024-01-02", "10.5"), (7, "B", "2024-01-09", "6"), (8, "C", "2024-01-06", "1"),
              (9, "A", "2024-01-03", "12")]
    _land(spark, first[:3], schema, landing, 0)
    _land(spark, first[3:], schema, landing, 1)
    start_clean_nav_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    _same(read_clean_nav(spark, state), clean_nav(spark.createDataFrame(first, schema)))
    _land(spark, second, schema, landing, 2)
    start_clean_nav_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    _same(read_clean_nav(spark, state), clean_nav(spark.createDataFrame(first + second, schema)))
    # An earlier line for B's last date arrives late with a zero price: B loses
    # that date, the common end moves back, and untouched funds are cut to it.
    third = [(0, "B", "2024-01-09", "0"), (10, "D", "2024-01-02", "3")]
    _land(spark, third, schema, landing, 3)
    start_clean_nav_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    _same(read_clean_nav(spark, state), clean_nav(spark.createDataFrame(first + second + third, schema)))
    # A later date for one fund carries every other fund flat to it.
    fourth = [(11, "D", "2024-01-17", "4")]
    _land(spark, fourth, schema, landing, 4)
    start_clean_nav_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    everything = first + second + third + fourth
    _same(read_clean_nav(spark, state), clean_nav(spark.createDataFrame(everything, schema)))


def _trade(line, inv, day, code, kind, amount):
    return (line, inv, day, code, kind, amount, "Kerala", "Kochi", "t30", "25-35", "F", 9.5, "UPI", "verified")


def _payload(code, house, prices):
    return json.dumps({"meta": {"fund_house": house, "scheme_code": code},
                       "data": [{"date": d, "nav": n} for d, n in prices]})


def test_feed_stream_keeps_newest_fetch(spark, scratch):
    run = _run_dir(scratch)
    landing, state = f"{run}/landing", f"{run}/state"
    schema = RAW_SCHEMAS["nav_feed"]
    t = dt.datetime
    first = [(1, "100", "Fund X", t(2024, 5, 2, 9), _payload("100", "H", [("01-05-2024", "10.0")])),
             (2, "200", "Fund Y", t(2024, 5, 2, 9), "not json"),
             (3, "100", "Fund X", t(2024, 5, 3, 9), _payload("100", "H", [("01-05-2024", "10.5"),
                                                                           ("02-05-2024", "x")]))]
    # The second fetch arrives after a newer one and must not win.
    second = [(4, "100", "Fund X", t(2024, 5, 2, 12), _payload("100", "H", [("01-05-2024", "9.0"),
                                                                            ("30-04-2024", "8.0")])),
              (5, "300", "Fund Z", t(2024, 5, 3, 9), json.dumps({"data": []}))]
    _land(spark, first, schema, landing, 0)
    start_feed_stream(spark, landing, state).awaitTermination()
    _land(spark, second, schema, landing, 1)
    start_feed_stream(spark, landing, state).awaitTermination()
    prices, _ = feed_prices(spark.createDataFrame(first + second, schema))
    _same(read_feed_prices(spark, state), latest_per_key(prices).drop("fetch_id"))
    got = {(r.scheme_code, r.nav_date): r.nav for r in read_feed_prices(spark, state).collect()}
    assert got == {("100", dt.date(2024, 5, 1)): 10.5, ("100", dt.date(2024, 4, 30)): 8.0}


def _files(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_batch_leaves_other_parts_alone(spark, scratch):
    state, fund = f"{_run_dir(scratch)}/state", F.col("fund")
    schema = "fund string, nav double"
    table = spark.createDataFrame([(f"F{i}", float(i)) for i in range(200)], schema)
    sinks.replace_parts(table, state, "prices", fund, range(sinks.PARTS))
    before = {r["file"] for r in sinks.read_parts(spark, state, "prices", schema).select(F.input_file_name().alias("file")).collect()}
    change = spark.createDataFrame([("F7", -1.0)], schema)
    touched = sinks.touched_parts(change, fund)
    kept = sinks.read_parts(spark, state, "prices", schema, touched).where("fund != 'F7'")
    sinks.replace_parts(kept.unionByName(change), state, "prices", fund, touched)
    now = sinks.read_parts(spark, state, "prices", schema)
    assert len(touched) == 1 and sorted(map(tuple, now.collect())) == sorted(
        [(f"F{i}", -1.0 if i == 7 else float(i)) for i in range(200)])
    after = {r["file"] for r in now.select(F.input_file_name().alias("file")).collect()}
    assert len(before - after) == len(after - before) == 1
    # A part whose rows are all gone holds nothing.
    sinks.replace_parts(change.limit(0), state, "prices", fund, touched)
    assert sinks.read_parts(spark, state, "prices", schema, touched).count() == 0


def test_a_stream_batch_writes_only_its_funds(spark, scratch):
    run = _run_dir(scratch)
    landing, state, schema = f"{run}/landing", f"{run}/state", RAW_SCHEMAS["nav_quotes"]
    _land(spark, [(i, f"F{i}", "2024-01-01", "10") for i in range(30)], schema, landing, 0)
    start_clean_nav_stream(spark, landing, state).awaitTermination()
    before = _files(f"{state}/clean_nav")
    _land(spark, [(99, "F3", "2024-01-05", "12")], schema, landing, 1)
    start_clean_nav_stream(spark, landing, state).awaitTermination()
    assert len(_files(f"{state}/clean_nav") - before) == 1
    assert read_clean_nav(spark, state).where("nav_date = '2024-01-05'").count() == 30


def test_repeated_lines_do_not_grow_what_the_price_stream_keeps(spark, scratch):
    run = _run_dir(scratch)
    landing, state, schema = f"{run}/landing", f"{run}/state", RAW_SCHEMAS["nav_quotes"]
    for piece in range(2):
        _land(spark, [(10 * piece + i, "A", "2024-01-02", str(i)) for i in range(1, 9)], schema, landing, piece)
        start_clean_nav_stream(spark, landing, state).awaitTermination()
    kept = sinks.read_parts(spark, state, "nav_first_lines", "line_no bigint, nav double")
    assert [tuple(r) for r in kept.collect()] == [(1, 1.0)]
