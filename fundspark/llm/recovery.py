"""Reliable cut points for jobs that read an intermediate result again."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which executors share, so
    the copy outlives a lost executor; where the setting is missing, a folder
    inside the warehouse is used. Spark removes the copy once nothing refers
    to it if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return df.checkpoint()
