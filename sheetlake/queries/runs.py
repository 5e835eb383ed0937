"""Queries that run the pipeline end to end, from sheets to stored tables and state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sheetlake.audits.outputs import output_counts, run_counts
from sheetlake.operators.grids import select_latest_fetch
from sheetlake.plans import upkeep
from sheetlake.plans.daily import Step, run_daily, run_daily_on_grids
from sheetlake.plans.lake import BY_TAB_AND_ROW, Lake
from sheetlake.queries.inputs import LAKE_TABLES, RUN_TIME, Inputs
from sheetlake.runs import Run
from sheetlake.sources.grid_files import export_grids, read_exported_grids
from sheetlake.sources.scratch import new_scratch_path


def _run(
    lake: Lake, inputs: Inputs, run_time: datetime, stop_after: Step | None = None
) -> Run:
    tables = (
        inputs[name] for name in ("sheet_rows", "sheet_registry", "scaling_rules")
    )
    return run_daily(lake, Run.at(run_time), *tables, stop_after=stop_after).run


def daily_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the daily pipeline on copies of the tables and state, and return the resulting silver table."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake(*LAKE_TABLES)
    _run(lake, inputs, run_time)
    return lake.silver.read()


def daily_run_restart(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interrupt a run after bronze and after silver, resume it, and return output counts to verify the restarts."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake(*LAKE_TABLES)
    for stop_after in (Step.BRONZE, Step.SILVER, None):
        _run(lake, inputs, run_time, stop_after)
    return output_counts(lake)


def daily_run_repeat(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    pause: timedelta = timedelta(hours=9),
) -> DataFrame:
    """Run the pipeline twice on the same sheets, and return per-source counts to show what the rerun processes."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake(*LAKE_TABLES)
    sources_df = inputs["sheet_rows"].select("source_id")
    registry_df = inputs["sheet_registry"]
    first_counts_df = run_counts(
        lake, _run(lake, inputs, run_time), sources_df, registry_df
    )
    second_counts_df = run_counts(
        lake, _run(lake, inputs, run_time + pause), sources_df, registry_df
    )
    return first_counts_df.unionByName(second_counts_df)


def first_run_from_files(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bootstrap an empty lake from CSV exports of each tab's latest grid, and return its first silver table."""
    inputs = Inputs(spark, folder)
    export_dir = new_scratch_path(spark, "exports")
    lake = inputs.new_lake(position=BY_TAB_AND_ROW)
    registry_df = inputs["sheet_registry"]
    export_grids(select_latest_fetch(inputs["sheet_grids"]), export_dir)
    grids_df = read_exported_grids(spark, export_dir, registry_df, run_time)
    lake.silver.create()
    run_daily_on_grids(
        lake, Run.at(run_time), grids_df, registry_df, inputs["scaling_rules"]
    )
    return lake.silver.read()


def replay_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Replay archived fetches in order through the daily run, as in disaster recovery, and return the loaded rows."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake(position=BY_TAB_AND_ROW)
    upkeep.replay_fetches(lake, inputs["sheet_grids"], inputs["sheet_registry"])
    return lake.loads.read().selectExpr(
        "sheet_name",
        "snapshot_ts AS fetched_at",
        "row_no",
        "source_id",
        "load_path",
        "tanggal",
        "biaya",
        "impresi_iklan_produk",
        "row_hash_raw",
    )
