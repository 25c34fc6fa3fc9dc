"""Steps on the largest tables do no more than they need."""

from __future__ import annotations

import itertools
import uuid

import pytest

from fundspark.operators import  quality
from fundspark.operators.cleaning import clean_transactions
from fundspark.sources.raw import RAW_SCHEMAS


def test_trades_are_dealt_out_before_copies_are_looked_for(spark):
    raw = spark.createDataFrame([], RAW_SCHEMAS["investor_trades"])
    for df in (clean_transactions(raw), quality.duplicate_rows(raw)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "Exchange" in plan and "Aggregate" not in plan.rpartition("Exchange")[2]


def test_more_trades_go_to_more_tasks(spark):
    rows = [{"investor_id": f"I{i % 150}", "amount_inr": "5"} for i in range(200)]
    trades = clean_transactions(spark.createDataFrame(rows, RAW_SCHEMAS["investor_trades"]), rows_a_task=10)
    assert trades.rdd.getNumPartitions() == 20
    assert trades.count() == 150


def test_only_rows_that_share_a_hash_are_compared_whole(spark, scratch):
    # A null moves no hash on, so ("a", null) and (null, "a") share one without being copies.
    rows = [(str(i), "x" * 500) for i in range(2000)] + [("a", None), (None, "a"), ("b", "b"), ("b", "b"), (None, None), (None, None)]
    spark.createDataFrame(rows, "one string, other string").write.parquet(path := f"{scratch}/shared-{uuid.uuid4().hex}")
    table = spark.read.parquet(path)
    assert "LeftSemi" in quality.duplicate_rows(table)._jdf.queryExecution().optimizedPlan().toString()
    assert [quality.duplicate_rows(table, few).first()[0] for few in (0, 10)] == [2, 2]
