"""Bronze layer: filter and cast incoming rows, add run metadata, and query the accumulated snapshots."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from sheetlake.functions.dates import day_of, timestamp_ntz_literal, parse_timestamp
from sheetlake.functions.keys import ad_key, dedup_key, newest_first, raw_row_hash
from sheetlake.functions.numbers import round_half_even
from sheetlake.operators import validation
from sheetlake.operators.recovery import with_recovered
from sheetlake.operators.relational import (
    CandidateKeys,
    first_per_key,
    key_hashes,
    find_duplicate_hashes,
)
from sheetlake.operators.watermarks import is_past_watermark, with_watermark
from sheetlake.runs import Run
from sheetlake.schemas import BRONZE_COLUMNS, KEY_COLUMNS, WHOLE_NUMBER_COLUMNS
from sheetlake.sources.scratch import ScratchSpace


def route_rows(
    rows: DataFrame, state: DataFrame, fixes: DataFrame, timestamp_col: str = "tanggal"
) -> DataFrame:
    """Add the `last_processed_date` and `load_path` columns.

    Rows from repaired days are 'recovered' regardless of the watermark, and other rows past the watermark are
    'regular'. The rest have a null load path and are not loaded.
    """
    flagged_df = with_recovered(with_watermark(rows, state), fixes, timestamp_col)
    load_path = when(col("recovered"), "recovered").when(
        is_past_watermark(timestamp_col), "regular"
    )
    return flagged_df.withColumn("load_path", load_path).drop("recovered")


def select_loadable_rows(
    sheet_rows: DataFrame, state: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return the valid rows that have a load path. Routing by date first avoids parsing the cells of skipped rows."""
    routed_df = route_rows(
        validation.with_report_ts(sheet_rows), state, fixes, "report_ts"
    )
    return validation.valid_rows(
        validation.validate_rows(routed_df.filter(col("load_path").isNotNull()))
    )


def split_duplicate_candidates(
    sheet_rows: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into unique rows and potential duplicates, shuffling only their key hashes."""
    timestamped_df = validation.with_report_ts(sheet_rows)
    key = dedup_key(col("report_ts"))
    candidate_keys = CandidateKeys(
        scratch.keep(find_duplicate_hashes(key_hashes(timestamped_df, key)))
    )
    return candidate_keys.outside(timestamped_df, key), candidate_keys.among(
        timestamped_df, key
    )


def deduplicate_rows(
    valid_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `row_hash_raw` and keep the first row per hash, across all tabs."""
    return first_per_key(
        valid_df.withColumn("row_hash_raw", raw_row_hash()), ["row_hash_raw"], order_by
    )


def exclude_stored_rows(deduplicated_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the rows from `deduplicate_rows` whose hash is not in bronze.

    Both sides are unique on the join key, so the join is not skewed.
    """
    return deduplicated_df.join(
        bronze.select("row_hash_raw").distinct(), "row_hash_raw", "left_anti"
    )


@cache
def _bronze_types() -> dict[str, Column]:
    rounded_columns = {name: round_half_even(name) for name in WHOLE_NUMBER_COLUMNS}
    return {"waktu_posting": parse_timestamp(col("waktu_posting")), **rounded_columns}


def to_snapshots(
    hashed_df: DataFrame, run: Run, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast valid, hashed rows to the bronze schema and add run metadata. `extra_columns` come first in the output."""
    run_metadata = {
        "snapshot_ts": timestamp_ntz_literal(run.time),
        "snapshot_date": lit(run.time.date()),
        "run_id": lit(run.id),
    }
    return hashed_df.withColumns(_bronze_types() | run_metadata).select(
        *extra_columns, *BRONZE_COLUMNS
    )


def load_rows(
    loadable_df: DataFrame,
    run: Run,
    position: Sequence[str] = ("row_id",),
    unique_df: DataFrame | None = None,
) -> DataFrame:
    """Build the bronze rows for a run. Deduplication prefers regular over recovered rows, then the first by `position`.

    `unique_df` holds additional loadable rows known to have no duplicates, which skip the shuffle.
    """
    deduplicated_df = deduplicate_rows(
        loadable_df, [col("load_path") == "recovered", *position]
    )
    if unique_df is not None:
        deduplicated_df = deduplicated_df.unionByName(
            unique_df.withColumn("row_hash_raw", raw_row_hash())
        )
    return to_snapshots(deduplicated_df, run, [*position, "load_path"])


def backfill_rows(
    valid_df: DataFrame,
    bronze: DataFrame,
    first_day: date,
    last_day: date,
    run: Run,
    position: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build the rows missing from bronze for a range of report dates, ignoring watermarks."""
    in_range_df = valid_df.filter(day_of("tanggal").between(first_day, last_day))
    return to_snapshots(
        exclude_stored_rows(deduplicate_rows(in_range_df, position), bronze),
        run,
        position,
    )


def newest_snapshots(bronze: DataFrame) -> DataFrame:
    """Return the latest row per ad key with its stored values, adding the key as the `ad_key` struct column."""
    return first_per_key(
        bronze.withColumn("ad_key", ad_key()), ["ad_key"], newest_first()
    )


def latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Return `newest_snapshots` with the five key columns normalized to a date and canonical text."""
    return newest_snapshots(bronze).withColumns(
        {name: col(f"ad_key.{name}") for name in KEY_COLUMNS}
    )


def distinct_keys(bronze: DataFrame) -> DataFrame:
    """Return the distinct `ad_key` values in bronze, reading only the key columns."""
    return bronze.select(ad_key().alias("ad_key")).distinct()


def keys_per_shop_day(bronze: DataFrame) -> DataFrame:
    return (
        distinct_keys(bronze)
        .groupBy("ad_key.toko", "ad_key.tanggal")
        .agg(count("*").alias("n_keys"))
    )


def compact(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Remove duplicates left by retried appends, and snapshots superseded before the cutoff.

    Point-in-time views at or after the cutoff are unchanged.
    """
    is_recent = col("snapshot_ts") >= timestamp_ntz_literal(cutoff)
    recent_df = first_per_key(
        bronze.filter(is_recent), ["row_hash_raw", "run_id"], ["snapshot_ts"]
    )
    return recent_df.unionByName(
        newest_snapshots(bronze.filter(~is_recent)).drop("ad_key")
    )
