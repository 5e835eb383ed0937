"""Watermarks: the latest report date loaded from each source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    when,
)

from sheetlake.functions.dates import parse_iso_date
from sheetlake.functions.text import or_empty, trimmed
from sheetlake.operators.relational import lookup_join


def record_date() -> Column:
    """Parse a watermark record's date, ignoring padding and any time component. Return null if unparsable."""
    return parse_iso_date(substring(trimmed("last_processed_date"), 1, 10))


def watermark_state(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per source with the latest parsable date among its stored records.

    Legacy records have a tab name but no source id. They are assigned to the tab's source. If the tab is no
    longer registered, its name is used as the source id, so that they cannot block loads from another source.
    """
    is_legacy = or_empty("source_id") == ""
    tab_sources = registry.select("sheet_name", col("source_id").alias("tab_source"))
    source_id = when(is_legacy, coalesce("tab_source", "sheet_name")).otherwise(
        col("source_id")
    )
    return (
        lookup_join(records, tab_sources, ["sheet_name"])
        .groupBy(source_id.alias("source_id"))
        .agg(
            F.max(record_date()).alias("last_processed_date"),
            count("*").alias("n_records"),
            count_if(is_legacy).alias("n_old_shape"),
            F.max("sheet_name").alias("sheet_name"),
            F.max("updated_at").alias("updated_at"),
        )
    )


def with_watermark(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Add the `last_processed_date` of each row's source, or null if the source has no watermark."""
    return lookup_join(
        rows, state.select("source_id", "last_processed_date"), ["source_id"]
    )


def is_past_watermark(
    timestamp_column: str = "tanggal", *, inclusive: bool = False
) -> Column:
    """Check whether a row is later than the start of its watermark date. `inclusive` reloads that whole day."""
    watermark_ts = col("last_processed_date").cast("timestamp_ntz")
    return watermark_ts.isNull() | (
        col(timestamp_column) >= watermark_ts
        if inclusive
        else col(timestamp_column) > watermark_ts
    )


def filter_new_rows(
    valid_df: DataFrame, state: DataFrame, *, inclusive: bool = False
) -> DataFrame:
    """Return the valid rows past their source's watermark, or all rows for a source without one."""
    return with_watermark(valid_df, state).filter(
        is_past_watermark(inclusive=inclusive)
    )


def latest_loaded_dates(non_recovered_days: DataFrame, state: DataFrame) -> DataFrame:
    """Return each source's `newest_date` among tab days that have a valid row past the watermark."""
    latest_df = (
        non_recovered_days.filter("n_valid > 0")
        .groupBy("source_id")
        .agg(F.max("newest_valid_ts").alias("ts"))
    )
    return (
        with_watermark(latest_df, state)
        .filter(is_past_watermark("ts"))
        .select("source_id", col("ts").cast("date").alias("newest_date"))
    )


def advance_watermarks(
    state: DataFrame, latest_dates: DataFrame, registry: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the watermark records to store after a load: one per source, in the current format, ordered by source."""
    last_tabs = registry.groupBy("source_id").agg(
        F.max(struct("sheet_no", "sheet_name")).alias("tab")
    )
    sources = state.join(latest_dates, "source_id", "full").join(
        last_tabs, "source_id", "left"
    )
    advanced_at = when(col("newest_date").isNotNull(), run_time.isoformat())
    watermark_date = coalesce("newest_date", "last_processed_date")
    return sources.select(
        "source_id",
        coalesce("tab.sheet_name", "sheet_name", "source_id").alias("sheet_name"),
        or_empty(watermark_date.cast("string")).alias("last_processed_date"),
        coalesce(advanced_at, "updated_at", lit("")).alias("updated_at"),
    ).orderBy("source_id")
