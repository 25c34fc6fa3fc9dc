"""Scalar column functions against Python's own rules, on small built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fundspark.functions.parse import parse_date, parse_month, parse_number
from fundspark.functions.rounding import round_half_even, round_half_up
from fundspark.functions.text import strip, title_case, upper_strip


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_title_follow_python(spark):
    values = ["  lump-sum  ", "\tSIP\n", "they're", "3rd quarter", "ÉCOLE élan", "", "x", None]
    got_strip = _one_col(spark, values, strip)
    got_title = _one_col(spark, values, title_case)
    got_upper = _one_col(spark, values, upper_strip)
    for v, s, t, u in zip(values, got_strip, got_title, got_upper):
        if v is None:
            assert s is None and t is None and u is None
        else:
            assert s == v.strip()
            assert t == v.strip().title()
            assert u == v.strip().upper()


def _python_number(text):
    if text is None:
        return None
    s = text.strip()
    if not s or s.lower() in {"nan", "inf", "-inf", "+inf", "infinity", "-infinity", "+infinity"}:
        return None
    if "_" in s or "," in s:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def test_parse_number_is_lenient(spark):
    values = ["12.5", " 7 ", "1e3", "-.5", "5.", "+3", "NaN", "Infinity", "-inf", "1,000",
              "1_000", "", "abc", "0x1A", None]
    got = _one_col(spark, values, parse_number)
    assert got == [_python_number(v) for v in values]


def test_parse_number_bigint_truncates(spark):
    got = _one_col(spark, ["12.9", "-12.9", "7", "x"], lambda c: parse_number(c, "bigint"))
    assert got == [12, -12, 7, None]


def test_parse_dates_and_months(spark):
    dates = ["2024-02-29", "2023-02-29", "2024-1-05", "05-01-2024", " 2024-01-05", "2024-13-01", None]
    assert _one_col(spark, dates, parse_date) == [dt.date(2024, 2, 29), None, None, None, None, None, None]
    months = ["2024-04", "2024-4", "2024-13", "2024-04-01", None]
    assert _one_col(spark, months, parse_month) == [dt.date(2024, 4, 1), None, None, None, None]


def test_rounding_rules(spark):
    values = [2.5, 3.5, -2.5, 0.125, 1.005, -0.0001, 1234.5678, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(round_half_even("v", 0).alias("e0"), round_half_even("v", 2).alias("e2"),
                     round_half_up("v", 0).alias("u0"), round_half_up("v", 2).alias("u2")).collect()
    for v, r in zip(values, rows):
        if v is None:
            assert all(x is None for x in r)
            continue
        assert r["e0"] == round(v) + 0.0
        assert r["e2"] == round(v * 100) / 100 + 0.0
        half_up0 = math.copysign(math.floor(abs(v) + 0.5), v) + 0.0
        assert r["u0"] == half_up0
        assert math.copysign(1.0, r["e2"]) == 1.0 or r["e2"] != 0.0


def test_parsers_match_exact_patterns(spark):
    """Texts made up of the characters that matter, against plain patterns."""
    import datetime as dt
    import random
    import re

    from fundspark.functions import parse_date, parse_number, strip, title_case

    rng = random.Random(7)
    texts = {"".join(rng.choices("012-.+eE dfNxX\t", k=rng.randint(0, 8))) for _ in range(3000)}
    texts |= {"NaN", "Infinity", "-inf", "1d", "1f", "0x10", "1_0", "١", "1e400", "1e-400", " 1　", "0.1", "1e5", "."}
    shapes = {"".join(rng.choices("0012-- +T", k=rng.choice([9, 10, 10, 10, 11]))) for _ in range(3000)}
    shapes |= {"2024-02-29", "2023-02-29", "2024-1-01 ", " 2024-1-01", "2024-01-1 ", "2024-01-1\t", "12024-1-01", "0000-01-01", "2024-01-0a",
               "2024-01-01", "0001-01-01", "9999-12-31", "+2024-1-01", "2024-01-31", "2024-04-31", "2024-01-1T"}
    words = {"sip", " lump-sum ", "LUMP SUM", "o'neil", "été", "a1b", "", "x", "mixedCASE words", "stp　"}
    df = spark.createDataFrame([(t,) for t in sorted(texts | shapes | words)], "t string")
    number = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
    for r in df.select("t", parse_number("t").alias("n"), parse_date("t").alias("d"), strip("t").alias("s"), title_case("t").alias("w")).collect():
        assert r["s"] == r["t"].strip(), repr(r["t"])
        assert r["w"] == r["t"].strip().title(), repr(r["t"])
        assert r["n"] == (float(r["s"]) if number.fullmatch(r["s"]) else None), repr(r["t"])
        try:
            expected = dt.date.fromisoformat(r["t"]) if re.fullmatch(r"\d{4}-\d\d-\d\d", r["t"], re.ASCII) else None
        except ValueError:
            expected = None
        assert r["d"] == expected, repr(r["t"])
