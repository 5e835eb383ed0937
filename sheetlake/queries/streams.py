"""Queries that replay an input table through a streaming job, with a restart, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetlake.audits.outputs import validated_per_day
from sheetlake.functions.text import canonical, or_empty
from sheetlake.operators.validation import error_rows
from sheetlake.queries.inputs import Inputs
from sheetlake.schemas import AD_COLUMNS
from sheetlake.sources import files
from sheetlake.sources.scratch import new_scratch_path
from sheetlake.streaming import sheets, snapshots
from sheetlake.streaming.arrivals import replay_table

_SNAPSHOT_ID_COLUMNS = ("run_id", "row_hash_raw")


def stream_grid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of grid rows, with headers in any order, and return the stacked rows table."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "grid-stream")
    start_stream = partial(
        sheets.start_grid_ingest, registry=inputs["sheet_registry"], folder=work_dir
    )
    replay_table(
        inputs["sheet_grids"],
        work_dir,
        start_stream,
        ["sheet_name", "fetched_at", "row_no"],
    )
    return sheets.stacked_rows_table(spark, work_dir).read()


def stream_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Route streamed rows to the valid and quarantine sinks, and return the counts per tab and day."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "validation-stream")
    valid_path = f"{work_dir}/valid"
    quarantine_path = f"{work_dir}/quarantine"
    start_stream = partial(
        sheets.start_validation, valid_path=valid_path, quarantine_path=quarantine_path
    )
    replay_table(inputs["sheet_rows"], work_dir, start_stream, ["row_id"])
    return validated_per_day(
        files.read_if_present(spark, valid_path, inputs.valid.schema),
        files.read_if_present(
            spark, quarantine_path, error_rows(inputs.triaged).schema
        ),
    )


def stream_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed rows, append them to bronze, and return their identifying columns."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "bronze-stream")
    start_stream = partial(
        sheets.start_bronze_append, state=inputs.stored_watermarks, path=work_dir
    )
    replay_table(inputs["sheet_rows"], work_dir, start_stream, ["row_id"])
    ad_columns = (or_empty(canonical(name)).alias(name) for name in AD_COLUMNS)
    bronze_df = sheets.streamed_bronze_table(spark, work_dir).read()
    return bronze_df.select(
        "row_hash_raw",
        "row_id",
        "tanggal",
        *ad_columns,
        "biaya",
        "impresi_iklan_produk",
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed bronze snapshots into silver, handling out-of-order arrival, and return the table."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "silver-stream")
    start_stream = partial(
        snapshots.start_silver_upsert, rules=inputs["scaling_rules"], path=work_dir
    )
    replay_table(inputs["bronze_ads"], work_dir, start_stream, _SNAPSHOT_ID_COLUMNS)
    return snapshots.silver_table(spark, work_dir).read()


def stream_shop_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per shop and day from the bronze stream, without double-counting revised ads."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "totals-stream")
    start_stream = partial(
        snapshots.start_shop_totals, rules=inputs["scaling_rules"], folder=work_dir
    )
    replay_table(inputs["bronze_ads"], work_dir, start_stream, _SNAPSHOT_ID_COLUMNS)
    return snapshots.shop_totals_table(spark, work_dir).read()


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and lag per source and hour from the bronze stream, to detect delayed sources."""
    inputs = Inputs(spark, folder)
    work_dir = new_scratch_path(spark, "monitor-stream")
    start_stream = partial(snapshots.start_load_monitor, path=work_dir)
    replay_table(inputs["bronze_ads"], work_dir, start_stream, _SNAPSHOT_ID_COLUMNS)
    return snapshots.hourly_loads_table(spark, work_dir).read()
