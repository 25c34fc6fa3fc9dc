"""Ranking, scaling and the composite fund scorecard.

Ranks are found range by range: cuts that divide the values into ranges of
bounded size come from approximate quantiles, one aggregation counts the rows
below each cut, and a rank is that count plus the place within the range. So no
task sorts the whole table, and the ranks are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import round_half_even
from fundspark.sources.sinks import written_once

# Weights of the composite score, in percent (integers keep the weighted sum
# of half-integer ranks exact): 3-year CAGR, Sharpe, alpha, expense, drawdown.
SCORE_WEIGHTS: Mapping[str, int] = {
    "rank_3yr": 30,
    "rank_sharpe": 25,
    "rank_alpha": 20,
    "rank_expense": 15,
    "rank_dd": 10,
}


def average_ranks(df: DataFrame, ranks: Mapping[str, tuple[str, bool]], block: int = 1_000_000) -> DataFrame:
    """Add average ranks, in which ties share the mean of their positions (1, 2.5, 2.5, 4).

    ``ranks`` maps each new column to the column that it ranks and whether the
    smallest value comes first. A null value gets a null rank. ``df`` is read
    three times, so one that is costly should be written before; ``block`` is the
    number of rows that a task sorts.
    """
    columns = list(dict.fromkeys(col for col, _ in ranks.values()))
    sizes = dict(zip(columns, df.agg(*[F.count(c) for c in columns]).first()))
    ranges = max(1, math.ceil(max(sizes.values()) / block))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = dict(zip(columns, map(lambda found: sorted(set(found)), df.approxQuantile(columns, shares, 0.1 / ranges)))) if shares else {}
    lower = [F.count_if(F.col(c) < cut) for c in columns for cut in cuts.get(c, ())]
    counts = iter(df.agg(*lower).first() if lower else ())
    before = {c: [0, *(next(counts) for _ in cuts.get(c, ()))] for c in columns}
    out = {}
    for name, (col, ascending) in ranks.items():
        value = F.col(col)
        part = sum((F.when(value >= cut, 1).otherwise(0) for cut in cuts.get(col, ())), F.lit(0))
        place = F.rank().over(Window.partitionBy(value.isNull(), part).orderBy(value))
        ties = F.count(F.lit(1)).over(Window.partitionBy(col))
        rank = F.get(F.array(*map(F.lit, before[col])), part) + place + (ties - 1) / 2.0
        rank = rank if ascending else sizes[col] + 1 - rank
        out[name] = F.when(value.isNotNull(), rank.cast("double"))
    return df.withColumns(out)


def min_max_scale(df: DataFrame, col: str, out: str, top: float = 100.0,
                  digits: int | None = 1) -> DataFrame:
    """``(x - min) / (max - min) x top``; null for every row when all values are equal."""
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    scaled = F.try_divide(F.col(col) - bounds["lo"], bounds["hi"] - bounds["lo"]) * F.lit(float(top))
    if digits is not None:
        scaled = round_half_even(scaled, digits)
    return df.withColumn(out, scaled)


def fund_scorecard(
    metrics: DataFrame,
    alpha: DataFrame,
    expense: DataFrame,
    reward_shallow_drawdown: bool = False,
) -> DataFrame:
    """Rank funds on a weighted composite and scale it to 0-100.

    Inputs are one row per fund: ``metrics`` with ``cagr_3yr_pct``,
    ``sharpe_ratio`` and ``max_drawdown_pct``, ``alpha`` with ``alpha_ann_pct``
    and ``expense`` with ``expense_ratio_pct``. Funds lacking any value are dropped. The 3-year CAGR, Sharpe and alpha rank 1 for
    the smallest value; expense and drawdown rank 1 for the largest, so by
    default the deepest (most negative) drawdown earns the most points;
    ``reward_shallow_drawdown`` reverses that.
    """
    base = (
        metrics.select("amfi_code", "cagr_3yr_pct", "sharpe_ratio", "max_drawdown_pct")
        .join(alpha.select("amfi_code", "alpha_ann_pct"), "amfi_code")
        .join(expense.select("amfi_code", "expense_ratio_pct"), "amfi_code")
        .dropna()
    )
    ranked = average_ranks(written_once(base, "scorecard_inputs"), {
        "rank_3yr": ("cagr_3yr_pct", True),
        "rank_sharpe": ("sharpe_ratio", True),
        "rank_alpha": ("alpha_ann_pct", True),
        "rank_expense": ("expense_ratio_pct", False),
        "rank_dd": ("max_drawdown_pct", reward_shallow_drawdown),
    })
    weighted = sum(F.col(c) * w for c, w in SCORE_WEIGHTS.items())
    ranked = ranked.withColumn("_w", weighted)
    scored = min_max_scale(ranked, "_w", "composite_score", top=100.0, digits=1)
    return scored.drop("_w")


def score_band(score: str = "composite_score") -> F.Column:
    """``low`` below 40 (and for a null score), ``mid`` below 70, else ``high``."""
    s = F.col(score)
    return F.when(s >= 70, "high").when(s >= 40, "mid").otherwise("low")
