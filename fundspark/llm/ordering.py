"""Positions in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed


def with_position(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 0, when sorted by the columns ``order``.

    Rows are dealt out by ranges of the sort columns and numbered within their
    partition; the driver sees one count per partition. ``df`` is read twice,
    the first time to find the ranges, so an expensive one should be
    checkpointed. Rows that tie on ``order`` are placed in any order.
    """
    at = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at)
    ranged = checkpointed(ranged)
    partition = F.shiftright("_at", 33)
    before, offsets = 0, []
    for row in ranged.groupBy(partition.alias("p")).count().orderBy("p").toLocalIterator():
        offsets.append((row["p"], before))
        before += row["count"]
    starts = df.sparkSession.createDataFrame(offsets, "_partition long, _start long")
    ranged = ranged.withColumn("_partition", partition).join(F.broadcast(starts), "_partition")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(name, F.col("_start") + within).drop("_at", "_partition", "_start")
