"""Queries that load, read, audit and compact bronze."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sheetlake.analytics import history
from sheetlake.audits import loads
from sheetlake.functions import keys
from sheetlake.plans import exports, upkeep
from sheetlake.plans.intake import ValidatedBatch, Load
from sheetlake.plans.lake import Lake
from sheetlake.queries.inputs import RUN_TIME, Inputs
from sheetlake.runs import Run
from sheetlake.schemas import BRONZE_COLUMNS
from sheetlake.sources.scratch import new_scratch_path


def raw_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash of each valid row, used to detect duplicates and previously loaded rows."""
    return Inputs(spark, folder).valid.select(
        "row_id", keys.raw_row_hash().alias("row_hash_raw")
    )


def bronze_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run only the load step of the daily pipeline and return the rows appended to bronze."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake("watermarks", "manifest")
    _load(lake, inputs, Run.at(run_time))
    return lake.loads.read().select("row_id", "load_path", *BRONZE_COLUMNS)


def catalog_publish(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the run's rows, publish them twice to a catalog copy of bronze to show idempotency, and return the table."""
    inputs = Inputs(spark, folder)
    run = Run.at(run_time)
    table = f"bronze_ads_{uuid.uuid4().hex}"
    lake = inputs.new_lake("bronze", "watermarks", "manifest")
    inputs["bronze_ads"].write.saveAsTable(
        table, "parquet", path=new_scratch_path(spark, "catalog")
    )
    _load(lake, inputs, run)
    for _ in range(2):
        exports.publish_run(lake, run.key, table)
    return spark.table(table)


def _load(lake: Lake, inputs: Inputs, run: Run) -> None:
    with ValidatedBatch(lake, run, inputs["sheet_rows"]) as batch:
        if Load(batch, inputs["sheet_registry"]).write_files():
            lake.append_load(run)


def backfill_range(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 2, 1),
    last_day: date = date(2025, 2, 28),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill a copy of bronze for a report date range and return the added rows."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake("bronze")
    run = upkeep.backfill(lake, inputs["sheet_rows"], first_day, last_day, run_time)
    return lake.loads.read(run).select("row_id", *BRONZE_COLUMNS)


def bronze_compaction(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Compact a copy of bronze, retaining recent history and the rows needed for merges, and return the result."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake("bronze")
    upkeep.compact_bronze(lake, cutoff)
    return lake.bronze.read()


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot for each ad and day."""
    return Inputs(spark, folder).latest.select(*BRONZE_COLUMNS)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of an ad's daily metrics with its validity period, to explain changes in reports."""
    return history.snapshot_history(Inputs(spark, folder)["bronze_ads"])


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving ads that are behind their source's watermark and will never load without a backfill."""
    inputs = Inputs(spark, folder)
    return loads.late_rows_missed(inputs.routed, inputs["bronze_ads"])


def edits_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Find sheet edits to previously loaded days for which bronze still has stale values."""
    inputs = Inputs(spark, folder)
    return loads.edits_missed(inputs.routed, inputs["bronze_ads"])


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each past load's size, date range and amount of new data, to detect full reloads and retries."""
    return loads.run_audit(Inputs(spark, folder)["bronze_ads"])


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ad keys per shop and day across sheets, bronze and silver, to find the layer that drops ads."""
    inputs = Inputs(spark, folder)
    return loads.layer_reconciliation(
        inputs.valid, inputs["bronze_ads"], inputs["silver_ads"]
    )


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each shop's daily reports, which could otherwise be mistaken for days without ads."""
    return loads.missing_days(Inputs(spark, folder)["bronze_ads"])
