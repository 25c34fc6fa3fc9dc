"""Building blocks shared by the streaming jobs.

Every job is a ``foreachBatch`` stream with a checkpoint, so Spark tracks
which input files have been consumed. Inside a micro-batch, rows are appended
to a ``BatchLog``: each batch is written to a fresh folder and then recorded
in a commit log keyed by the batch id, and a replayed batch whose record
exists is not appended again. Logs and derived tables are kept in parts by fund
(``fundspark.sources.sinks``), and a batch reads and writes only the parts it
touches. Nothing is overwritten or deleted, so a
stop at any point, followed by a restart from the checkpoint, neither loses
nor repeats input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fundspark.sources.sinks import part_of

_LOG_SCHEMA = "batch_id bigint, path string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit state folder")
    return root.rstrip("/")


class BatchLog:
    """An append-only table of micro-batch outputs, exactly once per batch id.

    With a ``key`` its rows lie in the same parts as those of a table kept in
    parts by that key, and can be read part by part.
    """

    def __init__(self, spark: SparkSession, root: str, key: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(
                f"{self.root}/commits")
        except AnalysisException:
            return None

    def has(self, batch_id: int) -> bool:
        rec = self._records()
        return rec is not None and rec.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append ``df`` for ``batch_id`` unless that batch is already recorded.

        Returns True when the rows were appended now.
        """
        if self.has(batch_id):
            return False
        path = f"{self.root}/data/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        writer = df.write
        if self.key is not None:
            writer = df.withColumn("part", part_of(self.key)).repartition("part").write.partitionBy("part")
        writer.parquet(path)
        record = self.spark.createDataFrame([(batch_id, path)], _LOG_SCHEMA)
        record.coalesce(1).write.json(f"{self.root}/commits/{batch_id}-{uuid.uuid4().hex[:8]}")
        return True

    def read(self, schema: str, only: Sequence[int] | None = None) -> DataFrame:
        """All committed rows (the first record of a batch id wins), or those of the parts ``only``."""
        rec = self._records()
        paths = [] if rec is None else [
            r["path"] for r in rec.groupBy("batch_id").agg(F.min("path").alias("path")).collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        kept = schema if self.key is None else f"{schema}, part int"
        rows = self.spark.read.schema(kept).option("basePath", f"{self.root}/data").parquet(*paths)
        if only is not None:
            rows = rows.where(F.col("part").isin(*only))
        return rows.drop("batch_id", "attempt", "part")


def run_stream(
    source: DataFrame,
    process,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start ``source`` with ``foreachBatch(process)`` and a checkpoint.

    With ``available_now`` the query consumes what has arrived (in as many
    micro-batches as the source's limits give) and stops; the caller waits
    with ``awaitTermination``.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
