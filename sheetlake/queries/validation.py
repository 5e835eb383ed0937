"""Queries that parse, validate and quarantine the current batch of sheet rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetlake.audits import cells, shifts
from sheetlake.functions.dates import parse_timestamp
from sheetlake.functions.numbers import parse_number
from sheetlake.operators import validation
from sheetlake.operators.silver import parsed_rates
from sheetlake.plans import exports, upkeep
from sheetlake.plans.intake import validate_only
from sheetlake.plans.lake import BY_TAB_AND_ROW
from sheetlake.queries.inputs import RUN_TIME, Inputs
from sheetlake.runs import Run
from sheetlake.schemas import DATE_COLUMNS, NUMBER_COLUMNS
from sheetlake.sources.scratch import new_scratch_path


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the six numeric columns from Indonesian notation into decimals, for inspection."""
    number_columns = (parse_number(col(name)).alias(name) for name in NUMBER_COLUMNS)
    return Inputs(spark, folder)["sheet_rows"].select("row_id", *number_columns)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the two date columns into timestamps, to show how each date format is interpreted."""
    date_columns = (parse_timestamp(col(name)).alias(name) for name in DATE_COLUMNS)
    return Inputs(spark, folder)["sheet_rows"].select("row_id", *date_columns)


def parse_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the nine rate columns into their silver representation, to show which values parse successfully."""
    rate_columns = (rate.alias(name) for name, rate in parsed_rates().items())
    return Inputs(spark, folder)["sheet_rows"].select("row_id", *rate_columns)


def corrupt_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells that cause rows to be quarantined, each with its error, so owners can fix them."""
    return validation.corrupt_cells(Inputs(spark, folder)["sheet_rows"])


def row_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet row's validation outcome (dropped, quarantined or valid), for tracing missing rows."""
    return Inputs(spark, folder).triaged.select(
        "row_id", "source_id", "sheet_name", "outcome", "error_reason"
    )


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that pass validation, with the report date and numeric columns parsed."""
    return Inputs(spark, folder).valid


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary for the on-call engineer: passed and failed row counts, and error locations."""
    return validation.validation_report(Inputs(spark, folder).tab_days)


def validate_and_quarantine(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine invalid rows unmodified to preserve the raw input, and return the quarantine table."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake()
    validate_only(lake, Run.at(run_time), inputs["sheet_rows"])
    return lake.quarantine.read().drop("seen_at")


def tab_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, invalid and blank rows per tab and report date. Recovery is based on these counts."""
    return Inputs(spark, folder).tab_days.selectExpr(
        "sheet_name",
        "source_id",
        "error_date AS report_date",
        "n_valid",
        "n_error",
        "n_blank",
    )


def error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the current batch's errors by tab and day. Each group becomes an error manifest entry."""
    return validation.error_groups(Inputs(spark, folder).tab_days)


def number_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each tab's numeric columns for fractional values, since bronze stores most of them as integers."""
    return cells.number_column_profile(Inputs(spark, folder).valid)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows dropped as duplicates of an earlier row, flagging those whose other metrics differ from it."""
    return cells.duplicate_rows(Inputs(spark, folder).valid)


def tab_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tabs by error rate, to prioritise follow-up with their owners."""
    return cells.tab_quality(Inputs(spark, folder).triaged)


def silent_misreads(spark: SparkSession, folder: str) -> DataFrame:
    """Report where cells pass validation but are silently parsed to an unintended value."""
    return cells.silent_misreads(Inputs(spark, folder).triaged)


def frequent_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent corrupt cell values, since one data entry habit or formula often explains many."""
    return cells.frequent_bad_values(corrupt_cells(spark, folder))


def quarantine_export(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows from all archived fetches, and export each once for its owner, with errors and age."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake(position=BY_TAB_AND_ROW)
    grids_df = inputs["sheet_grids"]
    upkeep.quarantine_fetches(lake, grids_df, inputs["sheet_registry"])
    return exports.export_quarantine(
        lake, new_scratch_path(spark, "quarantine"), grids_df
    )


def quarantine_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of each tab's invalid rows, for when the quarantine is too large to review."""
    return cells.review_sample(Inputs(spark, folder).triaged)


def shifted_row_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Propose realignments for invalid rows with shifted columns, for the tab's owner to review."""
    return shifts.propose_realignments(Inputs(spark, folder).triaged)
