"""Error manifest and recovery: track which tab days failed validation and which are verified as fixed.

The watermark advances past days that fail validation. Once the sheet owner fixes such a day, its rows
must be backfilled exactly once. The absence of errors is not enough, as the rows may have been deleted
or lost their dates. A day is resolved only if its valid row count equals its recorded error count.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, ifnull, lit, when

from sheetlake.functions.dates import day_of, parse_iso_date
from sheetlake.functions.keys import raw_row_hash
from sheetlake.functions.numbers import total
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.validation import TAB_DAY_KEY, day_label, error_groups
from sheetlake.schemas import FIX_RECORDS, MANIFEST
from sheetlake.sources.scratch import materialize

VERDICTS = ("still_failing", "resolved", "absent", "count_mismatch")


def review_entries(manifest: DataFrame, day_stats: DataFrame) -> DataFrame:
    """Return the open manifest entries with `bad_rows_now`, `valid_rows_now` and a `verdict` from `VERDICTS`."""
    open_entries = manifest.filter(col("status") == "open")
    error_count = ifnull("n_error", lit(0))
    valid_count = ifnull("n_valid", lit(0))
    verdict = (
        when(error_count > 0, "still_failing")
        .when(valid_count == 0, "absent")
        .when(valid_count == col("n_rows"), "resolved")
        .otherwise("count_mismatch")
    )
    return open_entries.join(day_stats, list(TAB_DAY_KEY), "left").select(
        *MANIFEST.names,
        error_count.alias("bad_rows_now"),
        valid_count.alias("valid_rows_now"),
        verdict.alias("verdict"),
    )


def resolved_entries(reviewed_entries: DataFrame) -> DataFrame:
    return reviewed_entries.filter(col("verdict") == "resolved")


def fix_records(reviewed_entries: DataFrame, run_time: datetime) -> DataFrame:
    """Return one fix record per entry resolved in this run."""
    resolution_columns = {
        "resolved_at": lit(run_time.isoformat()),
        "status": lit("fixed"),
    }
    return (
        resolved_entries(reviewed_entries)
        .withColumns(resolution_columns)
        .select(*FIX_RECORDS.names)
    )


def next_manifest(
    reviewed_entries: DataFrame,
    day_stats: DataFrame,
    affected_columns: Sequence[str],
    run_time: datetime,
    quarantine_path: str,
) -> DataFrame:
    """Build the next manifest: a new entry per failing day, plus the other unresolved entries unchanged."""
    new_entries = error_groups(day_stats).withColumns(
        {
            "affected_columns": lit(list(affected_columns)).cast("array<string>"),
            "reported_at": lit(run_time.isoformat()),
            "path": lit(quarantine_path),
            "status": lit("open"),
        }
    )
    retained_entries = reviewed_entries.filter(
        col("verdict").isin("absent", "count_mismatch")
    )
    return new_entries.select(*MANIFEST.names).unionByName(
        retained_entries.select(*MANIFEST.names)
    )


def with_error_date(
    valid_df: DataFrame, timestamp_column: str = "tanggal"
) -> DataFrame:
    return valid_df.withColumn("error_date", day_label(day_of(timestamp_column)))


def with_recovered(
    valid_df: DataFrame, fixes: DataFrame, timestamp_column: str = "tanggal"
) -> DataFrame:
    """Add a `recovered` flag that is true if the row's tab day has a fix record."""
    fixed_days = fixes.select(*TAB_DAY_KEY, lit(True).alias("recovered"))
    joined_df = lookup_join(
        with_error_date(valid_df, timestamp_column), fixed_days, TAB_DAY_KEY
    )
    return joined_df.withColumn("recovered", col("recovered").isNotNull()).drop(
        "error_date"
    )


def non_recovered_days(day_stats: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the tab days without a fix record. Only these may advance a watermark."""
    return day_stats.join(fixes, list(TAB_DAY_KEY), "left_anti")


def recovery_report(
    reviewed_entries: DataFrame, by: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Count open entries per verdict and recovered rows, grouped by `by`, or overall if it is empty."""
    return reviewed_entries.groupBy(*by).agg(
        count("*").alias("open_entries"),
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS),
        total(when(col("verdict") == "resolved", col("n_rows"))).alias(
            "recovered_rows"
        ),
    )


def stuck_errors(reviewed_entries: DataFrame, today: date) -> DataFrame:
    """Return the unresolved entries, each with its `cause` and the age of its report date in days."""
    report_date = parse_iso_date(col("error_date"))
    expected_count = col("n_rows")
    valid_count = col("valid_rows_now")
    cause = (
        when(report_date.isNull(), "undated")
        .when(col("verdict") == "still_failing", "still_failing")
        .when(col("verdict") == "absent", "rows_gone")
        .when(expected_count.isNull() | (expected_count < 1), "no_count")
        .when(valid_count > expected_count, "more_rows")
        .otherwise("fewer_rows")
    )
    return reviewed_entries.filter(col("verdict") != "resolved").select(
        *TAB_DAY_KEY,
        "n_rows",
        "bad_rows_now",
        "valid_rows_now",
        cause.alias("cause"),
        datediff(lit(today), report_date).alias("age_days"),
    )


def recover_mixed_days(
    valid_df: DataFrame, reviewed_entries: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the fixed rows of partially loaded days, with `error_date` and `row_hash_raw`.

    A day that had both valid and invalid rows never resolves, as its valid count exceeds the recorded error
    count. Its originally valid rows are already in bronze. If the number of rows missing from bronze equals
    the recorded count, those are the fixed rows.
    """
    entries = reviewed_entries.filter(
        "verdict = 'count_mismatch' AND valid_rows_now > n_rows AND n_rows > 0"
    )
    mixed_days = materialize(entries.select(*TAB_DAY_KEY, "n_rows"), "mixed-days")
    day_rows = lookup_join(with_error_date(valid_df), mixed_days, TAB_DAY_KEY, "inner")
    hashed_df = day_rows.withColumn("row_hash_raw", raw_row_hash())
    loaded_hashes = bronze.select("row_hash_raw").distinct()
    missing_df = materialize(
        lookup_join(hashed_df, loaded_hashes, ["row_hash_raw"], "left_anti"),
        "unloaded-rows",
    )
    fixed_days = (
        missing_df.groupBy(*TAB_DAY_KEY, "n_rows")
        .count()
        .filter(col("count") == col("n_rows"))
    )
    return lookup_join(
        missing_df, fixed_days.select(*TAB_DAY_KEY), TAB_DAY_KEY, "left_semi"
    ).drop("n_rows")
