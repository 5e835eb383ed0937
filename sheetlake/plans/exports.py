"""Export lake data to downstream tools and users. These jobs never modify the lake."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, ifnull, max_by, when

from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.validation import names_in_mask, validate_rows
from sheetlake.plans.journal import RunJournal
from sheetlake.plans.lake import BY_ROW_ID, BY_TAB_AND_ROW, Lake
from sheetlake.schemas import BRONZE, REPORT_COLUMNS
from sheetlake.sources import files
from sheetlake.sources.scratch import ScratchSpace


class UnfinishedLoadError(RuntimeError):
    """Raised when a run's files exist but are uncommitted, so a restart may still overwrite them."""


def publish_run(lake: Lake, run_key: str, table: str) -> int:
    """Append the rows loaded by a run to a catalog table and return the number of rows added.

    Creates the table if it does not exist. Only missing rows are appended, so publishing is idempotent,
    even after a partial write. Missing rows are identified from the row hashes alone; full rows are
    joined only when recovering from a partial write.
    """
    spark = lake.spark
    path = lake.loads.path_of(run_key)
    if (
        files.exists(spark, path)
        and not lake.bronze.has_folder(path)
        and RunJournal(lake).find(run_key) is None
    ):
        raise UnfinishedLoadError(f"The load of run {run_key} is not part of bronze.")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source="parquet", schema=BRONZE)
    loaded_rows = lake.loads.read(run_key)
    if (first_row := loaded_rows.select("run_id").first()) is None:
        return 0

    spark.catalog.refreshTable(table)
    published_hashes = (
        spark.table(table)
        .filter(col("run_id") == first_row.run_id)
        .select("row_hash_raw")
    )
    with ScratchSpace(spark) as scratch:
        missing_rows, missing_hashes = loaded_rows, loaded_rows.select("row_hash_raw")
        if not published_hashes.isEmpty():
            missing_hashes = scratch.keep(
                missing_hashes.join(published_hashes, "row_hash_raw", "left_anti")
            )
            missing_rows = lookup_join(
                loaded_rows, missing_hashes, ["row_hash_raw"], "left_semi"
            )
        if n_missing := missing_hashes.count():
            missing_rows.to(spark.table(table).schema).write.insertInto(table)
    return n_missing


def export_quarantine(
    lake: Lake, path: str, fetches: DataFrame | None = None
) -> DataFrame:
    """Write the output of `summarize_quarantine` to a new folder as plain Parquet and read it back."""
    summary = summarize_quarantine(lake, fetches)
    summary.write.parquet(path)
    return lake.spark.read.schema(summary.schema).parquet(path)


def summarize_quarantine(lake: Lake, fetches: DataFrame | None = None) -> DataFrame:
    """Deduplicate quarantined rows across runs for sheet owners, with latest position, errors and first/last seen.

    `still_there` is true if the row was last seen in its tab's latest fetch. `fetches` holds (`sheet_name`,
    `fetched_at`) and defaults to the lake's tab reports. Unlisted tabs fall back to the time of the last run.
    """
    # Stored rows may use either position scheme, so read the columns of both.
    quarantined = replace(lake, position=BY_ROW_ID + BY_TAB_AND_ROW).quarantine.read()
    dedup_columns = ("sheet_name", "source_id", *REPORT_COLUMNS)
    rows_per_run = quarantined.groupBy(*dedup_columns, "seen_at").agg(
        F.min(coalesce("row_no", "row_id")).alias("row_no"),
        count("*").alias("n_copies"),
    )
    deduplicated = rows_per_run.groupBy(*dedup_columns).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        count("*").alias("n_runs"),
        *(max_by(name, "seen_at").alias(name) for name in ("row_no", "n_copies")),
    )

    fetches = lake.tab_reports.read() if fetches is None else fetches
    latest_fetches = fetches.groupBy("sheet_name").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    last_run = RunJournal(lake).last()
    fetched_at = (
        ifnull("fetched_at", timestamp_ntz_literal(last_run.run.time))
        if last_run
        else col("fetched_at")
    )
    bad_columns = concat_ws(
        "|", when(col("report_ts").isNull(), "tanggal"), names_in_mask("corrupt_mask")
    )
    return validate_rows(
        lookup_join(deduplicated, latest_fetches, ["sheet_name"])
    ).select(
        *(
            "sheet_name",
            "source_id",
            "first_seen",
            "last_seen",
            "n_runs",
            "row_no",
            "n_copies",
        ),
        (col("last_seen") == fetched_at).alias("still_there"),
        "error_reason",
        bad_columns.alias("bad_columns"),
        *REPORT_COLUMNS,
    )
