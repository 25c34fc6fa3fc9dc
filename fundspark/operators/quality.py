"""Profiling, data-quality checks and constraint audits, returned as DataFrames.

Every check is an aggregate (null counts, duplicate counts, key groups) or an
anti-join, so it runs distributed and its result is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fundspark.functions import round_half_even, strip
from fundspark.operators.cleaning import KNOWN_TRANSACTION_TYPES, copies_together
from fundspark.sources.sinks import written_once

# Hashes that every task can hold.
FEW_HASHES = 500_000


def _type_name_of(df: DataFrame, name_col: str) -> Column:
    """The stored Spark type name of the column named in ``name_col``."""
    expr = None
    for col, dtype in df.dtypes:
        expr = (F.when(F.col(name_col) == col, F.lit(dtype)) if expr is None
                else expr.when(F.col(name_col) == col, F.lit(dtype)))
    return expr


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type name, null count, and the table's row and column counts.

    One aggregate pass counts every column's nulls; empty text is not null.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = agg.select(
        "_rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"),
                     F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ])),
    )
    return stacked.select(
        "column_name",
        _type_name_of(df, "column_name").alias("data_type"),
        "null_count",
        F.col("_rows").alias("row_count"),
        F.lit(len(cols)).alias("column_count"),
    )


def duplicate_rows(df: DataFrame, few: int = FEW_HASHES) -> DataFrame:
    """One row ``duplicate_rows``: rows that repeat an earlier row in every
    column, nulls equal to nulls (rows minus distinct rows).

    Only hashes of the rows are dealt out at first. Rows that share theirs with
    another are then compared whole; if more than ``few`` hashes are shared, all
    rows are.
    """
    rows = df.count()
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    hashes = copies_together(hashed.select("_hash"), rows).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    shared = written_once(hashes.where("_n > 1"), "shared_hashes")
    number, sharing = shared.agg(F.count("_n"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    if number <= few:
        df = hashed.join(F.broadcast(shared.select("_hash")), "_hash", "left_semi").select(*df.columns)
        rows = sharing
    groups = copies_together(df, rows).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def table_summary(name: str, df: DataFrame) -> DataFrame:
    """Row count, column count, duplicate rows, null cells and a status for one table."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    base = df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_cells"))
    dup = duplicate_rows(df).scalar()
    out = base.select(
        F.lit(name).alias("dataset"), "row_count", F.lit(len(df.columns)).alias("column_count"),
        dup.alias("duplicate_rows"), "null_cells",
    )
    status = F.when((F.col("duplicate_rows") > 0) | (F.col("null_cells") > 0), "check").otherwise("clean")
    return out.withColumn("status", status)


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_summary`` of every table, stacked."""
    parts = [table_summary(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column with that column's distinct count."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ]))).where(F.col("value").isNotNull()).distinct()
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return long.join(counts, "column_name")


def key_coverage(df: DataFrame, key: str, date: str | None = None) -> DataFrame:
    """Rows, distinct keys, lowest and highest key, and first and last date."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_codes"),
        F.min(key).alias("min_code"),
        F.max(key).alias("max_code"),
    ]
    if date is not None:
        aggs += [F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    return df.agg(*aggs)


def flag_out_of_range(df: DataFrame, rules: Mapping[str, tuple[str, float | None, float | None]],
                      key: str = "amfi_code") -> DataFrame:
    """Rows breaking a range rule, without dropping anything from the input.

    ``rules`` maps a rule name to ``(column, low, high)`` with inclusive bounds
    (``None`` for an open side). Nulls never break a rule. A row breaking two
    rules appears twice.
    """
    parts = []
    for name, (col, lo, hi) in rules.items():
        c = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        parts.append(df.where(c.isNotNull() & bad).select(
            F.lit(name).alias("rule"), F.col(key).alias("amfi_code"), c.cast("double").alias("value")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_unknown_values(df: DataFrame, col: str, allowed: Sequence[str] = KNOWN_TRANSACTION_TYPES) -> DataFrame:
    """Distinct values outside ``allowed`` (null included) with how many rows carry each."""
    unknown = ~F.coalesce(F.col(col).isin(*allowed), F.lit(False))
    return df.where(unknown).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def count_price_rejects(lines: DataFrame, first: DataFrame) -> DataFrame:
    """Parsed price lines lost to the null rule, and rows lost to the sign rule among
    ``first``, the lines left after the null drop and the keep-first rule."""
    a = lines.agg(F.count_if(F.col("date").isNull() | F.col("nav").isNull()).alias("rejected"))
    b = first.agg(F.count_if(F.col("nav") <= 0).alias("rejected"))
    return a.select(F.lit("nav_null_date_or_nav").alias("rule"), "rejected").unionByName(
        b.select(F.lit("nav_not_positive").alias("rule"), "rejected")
    )


def count_trades_by_type(lines: DataFrame) -> DataFrame:
    """Parsed trade lines per type: ``rows``, and how many are ``rejected`` for
    an amount that is missing, not above zero or too large to store."""
    amount = F.col("amount_inr")
    kept = F.coalesce((amount > 0) & amount.try_cast("bigint").isNotNull(), F.lit(False))
    return lines.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~kept).alias("rejected"))


def unknown_trade_types(by_type: DataFrame, allowed: Sequence[str] = KNOWN_TRANSACTION_TYPES) -> DataFrame:
    """The types of ``count_trades_by_type`` outside ``allowed``, null included."""
    unknown = ~F.coalesce(F.col("transaction_type").isin(*allowed), F.lit(False))
    return by_type.where(unknown).select("transaction_type", "rows")


def trade_rejects_by_type(by_type: DataFrame) -> DataFrame:
    """All lines of ``count_trades_by_type`` lost to the amount rule."""
    lost = by_type.agg(F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"))
    return lost.select(F.lit("trade_amount_not_positive").alias("rule"), "rejected")


def not_null_violations(table: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``not_null`` rows: per required column, the count of null rows (zero counts left out)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("detail"), F.col(c).alias("rows")) for c in cols
    ])))
    return long.where(F.col("rows") > 0).select(
        F.lit("not_null").alias("kind"), F.lit(table).alias("table_name"), "detail", "rows"
    )


def key_violations(table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``duplicate_key`` rows: key values (as text joined by ``|``) shared by several rows."""
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return groups.select(
        F.lit("duplicate_key").alias("kind"), F.lit(table).alias("table_name"),
        text.alias("detail"), "rows",
    )


def orphan_violations(table: str, df: DataFrame, parent: DataFrame, key: str = "amfi_code") -> DataFrame:
    """``orphan`` rows: codes absent from the parent's keys, with their row count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    orphans = counts.join(parent_keys, key, "left_anti")
    return orphans.select(
        F.lit("orphan").alias("kind"), F.lit(table).alias("table_name"),
        F.col(key).alias("detail"), "rows",
    )


def order_statistics(df: DataFrame, col: str, places: Sequence[int], block: int = 1_000_000) -> dict[int, float]:
    """The values of ``col`` at the given places, from 0, of its sorted non-null values.

    Values are counted per range, and only ranges that hold a wanted place are
    looked at again, until one has at most ``block`` values; those are sorted.
    So no task holds more than that, however many rows there are.
    """
    v, bins = F.col(col), 1024

    def find(low: float, high: float, before: int, size: int, wanted: list[int]) -> dict[int, float]:
        inside = df.where(v.between(low, high))
        if low == high:
            return dict.fromkeys(wanted, low)
        if size <= block:
            shares = F.array(*(F.lit((k - before) / (size - 1)) for k in wanted))
            return dict(zip(wanted, inside.agg(F.percentile(v, shares)).first()[0]))
        number = F.least(F.floor((v - low) / (high - low) * bins), F.lit(bins - 1))
        found = {}
        counts = inside.groupBy(number.alias("bin")).agg(F.count(v), F.min(v), F.max(v))
        for _, count, least, most in counts.orderBy("bin").collect():
            if here := [k for k in wanted if before <= k < before + count]:
                found |= find(least, most, before, count, here)
            before += count
        return found

    size, low, high = df.agg(F.count(v), F.min(v), F.max(v)).first()
    return find(low, high, 0, size, sorted({k for k in places if k < size})) if size else {}


def describe_returns(returns: DataFrame, col: str = "ret", block: int = 1_000_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of pooled returns, 6 dp.

    The quartiles are exact and interpolate linearly between order statistics.
    Without returns the count is 0 and the rest null.
    """
    r = F.col(col)
    one = returns.agg(
        F.count(r).alias("count"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
        F.min(r).alias("min"), F.max(r).alias("max"),
    ).first()
    spots = {f"p{p}": divmod(p * max(0, one["count"] - 1), 100) for p in (25, 50, 75)}
    values = order_statistics(returns, col, [k + i for k, _ in spots.values() for i in (0, 1)], block)
    quartiles = [
        values[k] + (values[k + 1] - values[k]) * rest / 100 if rest else values.get(k) for k, rest in spots.values()
    ]
    row = (one["count"], one["mean"], one["std"], one["min"], *quartiles, one["max"])
    names = ["mean", "std", "min", *spots, "max"]
    summary = returns.sparkSession.createDataFrame([row], "count bigint, " + ", ".join(f"{n} double" for n in names))
    return summary.select("count", *(round_half_even(n, 6).alias(n) for n in names))


def reconcile_keys(master: DataFrame, facts: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Codes (stripped) only in the dimension (``missing``) or only in the facts
    (``extra``), with each side's distinct count on every row."""
    m = master.select(strip(key).alias(key)).where(F.col(key).isNotNull()).distinct()
    f = facts.select(strip(key).alias(key)).where(F.col(key).isNotNull()).distinct()
    both = m.withColumn("_m", F.lit(True)).join(f.withColumn("_f", F.lit(True)), key, "full")
    only = both.where(F.col("_m").isNull() | F.col("_f").isNull())
    side = F.when(F.col("_f").isNull(), "missing").otherwise("extra")
    return only.select(
        key, side.alias("side"),
        m.agg(F.count(F.lit(1))).scalar().alias("master_codes"),
        f.agg(F.count(F.lit(1))).scalar().alias("nav_codes"),
    )


def table_counts(spark, names: Sequence[str], reader) -> DataFrame:
    """Row count of each named table; a table that cannot be read is reported
    with ``exists = false`` and does not stop the others.

    ``reader(name)`` returns the table's DataFrame or raises.
    """
    parts = []
    for name in names:
        try:
            df = reader(name)
        except AnalysisException:
            parts.append(spark.createDataFrame(
                [(name, False, None)], "table_name string, exists boolean, row_count bigint"))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
