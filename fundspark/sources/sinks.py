"""Versioned table publishing and CSV export.

A published table is a folder of immutable versions plus a commit log:

    <root>/<name>/v=<version>/...        data files of one complete write
    <root>/<name>/commits/<version>/    written only after that write finished

Readers take the newest committed version, so a new version replaces the old
one only once it is complete, a failed write leaves the previous contents in
place, and nothing is ever deleted or overwritten (old versions are kept for
readers still using them and are retired by the operator's retention policy).
Paths work on any Hadoop-compatible shared file system.

A table can also be kept in parts, by a hash of its key. Its record then names
the version that holds each part, so a change writes the parts it touches and
leaves the files of all others alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Cells come back as they were written: quotes are doubled, and white space, line
# breaks and backslashes stay.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose cells may hold line breaks is read by one task, so a large table comes in many.
LINES_A_FILE = 500_000


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def table_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def stage(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new, not yet committed version of table ``name``; return its id.

    Readers ignore the staged version until ``commit`` records it, so it can
    be validated first.
    """
    version = new_version()
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version_path(root, name, version))
    return version


def version_path(root: str, name: str, version: str) -> str:
    return f"{table_root(root, name)}/v={version}"


def commit(spark: SparkSession, root: str, name: str, version: str, fmt: str = "parquet") -> None:
    """Record a staged version as the newest committed version of ``name``."""
    record = spark.createDataFrame(
        [(version, fmt, dt.datetime.now(dt.timezone.utc).isoformat())],
        "version string, format string, committed_at string",
    )
    record.coalesce(1).write.json(f"{table_root(root, name)}/commits/{version}")


def publish(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Stage ``df`` as a new version of ``name`` and commit it; return the version id."""
    version = stage(df, root, name, fmt, partition_by, options)
    commit(df.sparkSession, root, name, version, fmt)
    return version


def latest_version(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """``(version, format)`` of the newest committed version, or None if there is none."""
    try:
        commits = spark.read.schema("version string, format string, committed_at string").option(
            "recursiveFileLookup", "true").json(
            f"{table_root(root, name)}/commits"
        )
        row = commits.agg(F.max_by(F.struct("version", "format"), "version").alias("v")).first()
    except AnalysisException:
        return None
    if row is None or row["v"] is None:
        return None
    return row["v"]["version"], row["v"]["format"]


def read_published(
    spark: SparkSession, root: str, name: str, schema: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The newest committed version of table ``name``, or None if none exists."""
    latest = latest_version(spark, root, name)
    if latest is None:
        return None
    version, fmt = latest
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, name, version))


PARTS = 64
_MANIFEST = "version string, parts array<struct<part: int, version: string>>"


def part_of(*key: Column) -> Column:
    """The part, from 0 to 63, that rows with this key belong to."""
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")


def touched_parts(df: DataFrame, *key: Column) -> list[int]:
    """The parts that ``df`` has rows in."""
    return sorted(row["part"] for row in df.select(part_of(*key).alias("part")).distinct().collect())


def _manifest(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The version that holds each part of a table kept in parts."""
    try:
        records = spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true").json(
            f"{table_root(root, name)}/manifests")
        newest = records.agg(F.max_by("parts", "version").alias("parts")).first()
    except AnalysisException:
        return {}
    return {part["part"]: part["version"] for part in newest["parts"] or []}


def replace_parts(df: DataFrame, root: str, name: str, key: Column, touched: Sequence[int]) -> str:
    """Make ``df`` the whole contents of the parts ``touched`` of table ``name``; others keep their files.

    One record switches all parts at once, after their rows are written.
    """
    spark, version = df.sparkSession, new_version()
    path = version_path(root, name, version)
    parted = df.withColumn("part", part_of(key)).repartition("part")
    parted.write.partitionBy("part").parquet(path)
    written = spark.read.schema(parted.schema).parquet(path).select("part").distinct()
    parts = {part: held for part, held in _manifest(spark, root, name).items() if part not in touched}
    parts |= {row["part"]: version for row in written.collect()}
    record = spark.createDataFrame([(version, sorted(parts.items()))], _MANIFEST)
    record.coalesce(1).write.json(f"{table_root(root, name)}/manifests/{version}")
    return version


def read_parts(
    spark: SparkSession, root: str, name: str, schema: str, only: Sequence[int] | None = None
) -> DataFrame:
    """The current rows of a table kept in parts, of the parts ``only`` if given; none before the first write."""
    held = _manifest(spark, root, name)
    paths = [f"{version_path(root, name, v)}/part={part}" for part, v in held.items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see: the checkpoint folder, else the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def published_root(spark: SparkSession) -> str:
    """The shared folder for tables whose caller names none."""
    return f"{shared_folder(spark)}/fundspark-published"


def written_once(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    With ``bucket_by`` its rows are stored by a hash of that column, in as many
    buckets as a shuffle has partitions, so later windows, groups and joins by
    it need no shuffle of this table.

    Writing a table computes the plan once (an eager ``checkpoint()`` runs it
    twice, once to count and once to save), and the copy is columnar, so the
    branches that read it prune columns and push filters into the scan. Each
    call writes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = f"{shared_folder(spark)}/fundspark-tables/{table}"
    if bucket_by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by)
    stored.option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def publish_and_read(df: DataFrame, name: str) -> DataFrame:
    """``df`` as the new version of table ``name`` in the shared folder, read back from there."""
    spark, root = df.sparkSession, published_root(df.sparkSession)
    version = publish(df, root, name)
    return spark.read.schema(df.schema).parquet(version_path(root, name, version))


def write_csv(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Publish ``df`` as a header CSV table (one folder per value of ``partition_by``)."""
    options = CSV_OPTIONS | {"maxRecordsPerFile": str(LINES_A_FILE)}
    return publish(df, root, name, fmt="csv", partition_by=partition_by, options=options)
