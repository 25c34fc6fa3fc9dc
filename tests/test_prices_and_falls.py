"""Feed prices beside the history, and falls of a price series. All prices are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from fundspark.operators.cleaning import select_nav_prices
from fundspark.operators.episodes import deepest_fall, drawdown_episodes
from fundspark.operators.price_sources import complete_prices, newest_feed_prices, price_differences

day = dt.date.fromisoformat


@pytest.fixture
def sources(spark):
    """Two funds; the history's line of 2024-01-03 is bad, and the feed was fetched twice."""
    lines = [(1, " A", "2024-01-01", "10"), (2, "A", "2024-01-03", "0"), (3, "A", "2024-01-05", "12"), (4, "C", "2024-01-02", "7")]
    history = select_nav_prices(spark.createDataFrame(lines, "line_no long, amfi_code string, date string, nav string"))
    early, late = dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10)
    fetched = [("A", "2024-01-03", 99.0, early, 9), ("A ", "2024-01-03", 11.0, late, 1), ("A", "2024-01-05", 12.5, late, 1),
               ("A", "2024-01-06", -1.0, late, 1), ("B", "2024-01-04", 5.0, late, 2), ("A", "2024-01-01", 10.0, late, 1)]
    feed = spark.createDataFrame(
        [(code, day(date), nav, at, fetch) for code, date, nav, at, fetch in fetched],
        "scheme_code string, nav_date date, nav double, fetched_at timestamp_ntz, fetch_id long",
    )
    return history, newest_feed_prices(feed)


def test_feed_fills_what_the_history_lacks(sources):
    got = sorted(map(tuple, complete_prices(*sources).drop("daily_return_pct").collect()))
    assert got == [
        ("A", day("2024-01-01"), 10.0, "history"), ("A", day("2024-01-02"), 10.0, "filled"),
        ("A", day("2024-01-03"), 11.0, "feed"), ("A", day("2024-01-04"), 11.0, "filled"),
        ("A", day("2024-01-05"), 12.0, "history"),
        ("B", day("2024-01-04"), 5.0, "feed"), ("B", day("2024-01-05"), 5.0, "filled"),
        ("C", day("2024-01-02"), 7.0, "history"), *[("C", day(f"2024-01-0{d}"), 7.0, "filled") for d in (3, 4, 5)],
    ]


def test_differences_between_sources(sources):
    got = sorted(map(tuple, price_differences(*sources).drop("gap_pct").collect()))
    assert got == [("A", day("2024-01-03"), "feed only", None, 11.0), ("A", day("2024-01-05"), "differs", 12.0, 12.5),
                   ("B", day("2024-01-04"), "feed only", None, 5.0)]


def test_episodes_of_falls(spark):
    series = {"never recovers": [5, 10, 8, 6, 9], "recovers": [10, 7, 10, 7, 11], "rises": [1, 1, 2], "flat top": [4, 4, 2, 5]}
    rows = [(name, dt.date(2024, 1, i + 1), float(nav)) for name, navs in series.items() for i, nav in enumerate(navs)]
    episodes = drawdown_episodes(spark.createDataFrame(rows, "amfi_code string, nav_date date, nav double"))
    assert episodes.where("amfi_code = 'recovers'").count() == 3
    at = lambda d: dt.date(2024, 1, d)
    got = {r[0]: (round(r[1], 6), *r[2:]) for r in deepest_fall(episodes).collect()}
    assert got == {
        "never recovers": (-40.0, at(2), at(4), None, 3),
        "recovers": (-30.0, at(1), at(2), at(3), 2),
        "rises": (0.0, None, None, None, 0),
        "flat top": (-50.0, at(2), at(3), at(4), 2),
    }
