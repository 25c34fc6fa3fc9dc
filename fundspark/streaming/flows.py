"""Keep monthly fund flows current as trades arrive, late trades included.

Each micro-batch cleans its trades, keeps only the cleaned rows not seen
before (an exact repeat in a later batch is dropped, as in the batch cleaner),
appends them to the trade log, and recomputes the flows of the parts those rows
fall in. Repeats share their fund, so only these parts of the log are read. A
trade arriving after its month has closed updates that month's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.functions import strip
from fundspark.operators.cleaning import TRADE_COLUMNS, clean_transactions
from fundspark.operators.investors import fund_monthly_net_flows
from fundspark.sources import sinks
from fundspark.sources.raw import RAW_SCHEMAS
from fundspark.streaming.common import BatchLog, run_stream

FLOW_TABLE = "fund_flows"
FLOW_SCHEMA = (
    "amfi_code string, month date, purchases bigint, redemptions bigint, net_flow bigint, trades bigint"
)
TRADE_SCHEMA = (
    "investor_id string, transaction_date date, amfi_code string, transaction_type string, "
    "amount_inr bigint, state string, city string, city_tier string, age_group string, "
    "gender string, annual_income_lakh double, payment_mode string, kyc_status string, _h bigint"
)


def _hashed(df: DataFrame) -> DataFrame:
    return df.withColumn("_h", F.xxhash64(*[F.col(c) for c in TRADE_COLUMNS]))


def new_trades(batch_clean: DataFrame, seen: DataFrame) -> DataFrame:
    """Cleaned rows of the batch that are not exact repeats of rows already seen.

    The anti-join is on a row hash plus a null-safe comparison of every column,
    so it is exact.
    """
    b = _hashed(batch_clean)
    cond = reduce(lambda a, c: a & b[c].eqNullSafe(seen[c]), TRADE_COLUMNS, b["_h"] == seen["_h"])
    return b.join(seen, cond, "left_anti")


def start_flow_stream(
    spark: SparkSession, landing_dir: str, state_root: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``landing_dir`` maintaining ``fund_flows`` under ``state_root``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["investor_trades"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)
    fund = F.col("amfi_code")
    log = BatchLog(spark, f"{state_root}/trade_log", fund)

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = clean_transactions(batch)
        touched = sinks.touched_parts(batch, strip("amfi_code"))
        if not log.has(batch_id):
            log.append(new_trades(clean, log.read(TRADE_SCHEMA, touched)), batch_id)
        flows = fund_monthly_net_flows(log.read(TRADE_SCHEMA, touched).drop("_h"))
        sinks.replace_parts(flows, state_root, FLOW_TABLE, fund, touched)

    return run_stream(source, process, f"{state_root}/checkpoints/fund_flows", available_now)


def read_fund_flows(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained monthly flow table."""
    return sinks.read_parts(spark, state_root, FLOW_TABLE, FLOW_SCHEMA)
