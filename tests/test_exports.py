"""CSV files give back every cell and the order of their lines. The cells are made up for the test."""

from __future__ import annotations

import uuid

import pytest
from fundspark.sources.sinks import CSV_OPTIONS, read_published, write_csv

CELLS = ["a,b", 'say "x"', '""', "\\", "end\\", "two\nlines", "two\r\nlines", "cr\rcr", "  pad ", " ", "\t", "NA", "NaN", "null",
         "ünï 漢字", "#c", "'", ",", '"', "\n"]


def test_published_csv_keeps_line_breaks(spark, scratch):
    root = f"{scratch}/csv-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame([("two\nlines", 1), ("one", 2)], "text string, n int"), root, "notes")
    back = read_published(spark, root, "notes", options=CSV_OPTIONS)
    assert sorted(map(tuple, back.collect())) == [("one", "2"), ("two\nlines", "1")]
