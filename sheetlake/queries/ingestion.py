"""Queries that ingest and audit the fetched grids."""

from pyspark.sql import DataFrame, SparkSession

from sheetlake.audits import fetches
from sheetlake.operators import grids
from sheetlake.plans import ingest
from sheetlake.queries.inputs import Inputs
from sheetlake.sources.scratch import new_scratch_path


def header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw header to its normalized column name, to explain why a tab's column is or is not ingested."""
    return grids.header_names(Inputs(spark, folder)["sheet_grids"])


def sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Align all registered grids to the report schema and write them to a single table for validation."""
    inputs = Inputs(spark, folder)
    return ingest.ingest_grids(
        inputs["sheet_grids"], inputs["sheet_registry"], new_scratch_path(spark, "raw")
    )


def rows_per_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Count data rows and fetches per registered tab, to detect tabs that have stopped producing data."""
    inputs = Inputs(spark, folder)
    return grids.rows_per_tab(
        grids.stack_rows(inputs["sheet_grids"], inputs["sheet_registry"])
    )


def evolving_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the fetches, including their extra columns, and report column completeness per fetch."""
    inputs = Inputs(spark, folder)
    path = new_scratch_path(spark, "raw-all-columns")
    ingest.append_with_all_columns(
        inputs["sheet_grids"], inputs["sheet_registry"], path
    )
    return ingest.column_completeness(ingest.read_with_all_columns(spark, path))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each registered tab's status at its latest fetch: missing, no header, or read with column mismatches."""
    inputs = Inputs(spark, folder)
    return fetches.ingest_report(inputs["sheet_grids"], inputs["sheet_registry"])


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Track schema drift in tab headers over time, as an early warning of columns that will stop loading."""
    return fetches.header_drift(Inputs(spark, folder)["sheet_grids"])


def fetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure row churn per tab between consecutive fetches, to assess how reliable an append-only load is."""
    inputs = Inputs(spark, folder)
    return fetches.fetch_changes(inputs["sheet_grids"], inputs["sheet_registry"])
