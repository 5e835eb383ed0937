"""Queries on the state persisted between runs: watermarks, the error manifest and recovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetlake.audits import loads
from sheetlake.operators import recovery, watermarks
from sheetlake.operators.validation import TAB_DAY_KEY
from sheetlake.plans.intake import ValidatedBatch, Load
from sheetlake.queries.inputs import RUN_TIME, Inputs
from sheetlake.runs import Run
from sheetlake.schemas import FIX_RECORDS

_ROW_COLUMNS = ("row_id", "source_id", "sheet_name", "tanggal")


def watermark_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's watermark after reconciling legacy and current records."""
    return Inputs(spark, folder).watermarks.select(
        "source_id", "last_processed_date", "n_records", "n_old_shape"
    )


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows past their source's watermark, which make up an incremental load."""
    inputs = Inputs(spark, folder)
    return watermarks.filter_new_rows(inputs.valid, inputs.stored_watermarks).select(
        *_ROW_COLUMNS, "last_processed_date"
    )


def watermark_advance(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Advance the watermarks for the current batch, and return the persisted state."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake("watermarks", "manifest")
    with ValidatedBatch(lake, Run.at(run_time), inputs["sheet_rows"]) as batch:
        lake.watermarks.publish(
            Load(batch, inputs["sheet_registry"]).draft_watermarks()
        )
    return lake.watermarks.read().withColumn(
        "last_processed_date", watermarks.record_date()
    )


def watermark_audit(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare stored watermarks with bronze. A watermark ahead of bronze skips rows; a lagging one reloads them."""
    inputs = Inputs(spark, folder)
    return loads.watermark_audit(
        inputs.watermarks,
        inputs["sheet_registry"],
        inputs["bronze_ads"],
        run_time.date(),
    )


def future_dates(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the sources where a mistyped future date would advance the watermark and block later reports."""
    return loads.future_dates(Inputs(spark, folder).tab_days, run_time.date())


def manifest_sync(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the error manifest from the current batch, and return the persisted manifest."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake("manifest")
    with ValidatedBatch(lake, Run.at(run_time), inputs["sheet_rows"]) as batch:
        lake.fixes.write(batch.run, batch.fixes)
        if staged_manifest := batch.draft_manifest():
            lake.manifest.publish(staged_manifest)
    return lake.manifest.read()


def fix_records(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and return the fix records for repaired days, which form the recovery audit trail."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake()
    lake.fixes.write(
        Run.at(run_time), recovery.fix_records(inputs.repaired_days, run_time)
    )
    return lake.fixes.read().select(*FIX_RECORDS.names)


def recovered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows recovered from repaired days, flagging those the watermark would have filtered out."""
    recovered_df = Inputs(spark, folder).routed.filter(col("load_path") == "recovered")
    return recovered_df.select(
        *_ROW_COLUMNS,
        "biaya",
        (~watermarks.is_past_watermark()).alias("behind_watermark"),
    )


def recovery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the current status of each source's open errors, to track owners' progress on fixes."""
    return recovery.recovery_report(Inputs(spark, folder).reviewed_entries)


def stuck_errors(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the open errors the current batch does not resolve, each with its blocking reason and age."""
    return recovery.stuck_errors(
        Inputs(spark, folder).reviewed_entries, run_time.date()
    )


def mixed_day_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired rows that standard recovery misses because their day was only partially invalid."""
    inputs = Inputs(spark, folder)
    recovered_df = recovery.recover_mixed_days(
        inputs.valid, inputs.reviewed_entries, inputs["bronze_ads"]
    )
    return recovered_df.select("row_id", *TAB_DAY_KEY, "row_hash_raw")
