"""Build silver rows: the latest snapshot per ad and day, with canonical labels, parsed rates and scaled amounts."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from sheetlake.functions.dates import day_of, timestamp_ntz_literal
from sheetlake.functions.keys import ad_key, clean_row_hash, stored_key
from sheetlake.functions.numbers import (
    parse_any_percent,
    parse_dot_percent,
    parse_plain_ratio,
)
from sheetlake.functions.text import canonical
from sheetlake.operators import merge
from sheetlake.operators.bronze import distinct_keys, newest_snapshots
from sheetlake.operators.projections import (
    with_columns_evaluated_once,
    with_column_groups,
)
from sheetlake.operators.relational import (
    CandidateKeys,
    key_hashes,
    find_duplicate_hashes,
)
from sheetlake.operators.scaling import scale_money
from sheetlake.schemas import (
    CLICK_RATE_COLUMN_MAP,
    COUNT_COLUMN_MAP,
    LABEL_COLUMNS,
    SILVER_COLUMNS,
    VIEW_RATE_COLUMN_MAP,
)
from sheetlake.sources.scratch import ScratchSpace


@cache
def parsed_rates() -> dict[str, Column]:
    """Return the expressions that parse each silver rate column from the raw report text."""
    return {
        "roi": parse_plain_ratio(col("roi")),
        **{
            rate: parse_dot_percent(col(raw))
            for raw, rate in CLICK_RATE_COLUMN_MAP.items()
        },
        **{
            rate: parse_any_percent(col(raw))
            for raw, rate in VIEW_RATE_COLUMN_MAP.items()
        },
    }


@cache
def _canonical_labels() -> dict[str, Column]:
    return {
        "tanggal": day_of("tanggal"),
        **{name: canonical(name) for name in LABEL_COLUMNS},
    }


def _to_silver(snapshots: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the silver columns to snapshots, plus the scaling `problem`, if any, that excludes a row from the merge."""
    normalised_df = with_column_groups(
        snapshots, _canonical_labels()
    ).withColumnsRenamed(COUNT_COLUMN_MAP)
    return with_column_groups(
        scale_money(normalised_df, periods),
        parsed_rates(),
        {"row_hash_clean": clean_row_hash()},
    )


def silver_source(bronze: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the source rows for a silver merge, with `ad_key`. Keys with a scaling problem are excluded."""
    return (
        _to_silver(newest_snapshots(bronze), periods)
        .filter("problem IS NULL")
        .select("ad_key", *SILVER_COLUMNS)
    )


def silver_changes(
    bronze: DataFrame, periods: DataFrame, target: DataFrame, *, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose merge `action` is 'insert', 'update', or 'set_aside' for a scaling `problem`.

    The target's hashes are joined first, while the latest snapshots are still partitioned by key.
    """
    joined_df = _to_silver(
        merge.with_stored_hashes(newest_snapshots(bronze), target, null_safe=null_safe),
        periods,
    )
    action = when(col("problem").isNotNull(), "set_aside").otherwise(merge.action())
    classified_df = with_columns_evaluated_once(joined_df, action=action)
    return classified_df.filter("action != 'unchanged'").select(
        *SILVER_COLUMNS, "problem", "action"
    )


def pruned_silver_changes(
    bronze: DataFrame,
    periods: DataFrame,
    target: DataFrame,
    scratch: ScratchSpace,
    *,
    null_safe: bool = False
) -> DataFrame:
    """Compute `silver_changes` without shuffling the snapshots of keys that are already up to date in the target."""
    source = _to_silver(bronze.withColumn("ad_key", ad_key()), periods)
    candidate_keys = CandidateKeys(
        scratch.keep(merge.merge_candidate_hashes(source, target, null_safe=null_safe))
    )
    pruned_bronze = candidate_keys.among(bronze, ad_key())
    pruned_target = candidate_keys.among(target, stored_key())
    return silver_changes(pruned_bronze, periods, pruned_target, null_safe=null_safe)


def prefiltered_silver_changes(
    bronze: DataFrame,
    periods: DataFrame,
    target: DataFrame,
    scratch: ScratchSpace,
    *,
    null_safe: bool = False
) -> DataFrame:
    """Compute `pruned_silver_changes`, skipping deduplication and comparison for new keys with a single snapshot.

    If the target is more than half the size of `bronze`, this saves little, so new keys get no special handling.
    """
    if 2 * target.count() > bronze.count():
        return pruned_silver_changes(
            bronze, periods, target, scratch, null_safe=null_safe
        )

    hashes = key_hashes(bronze, ad_key()).union(key_hashes(target, stored_key()))
    duplicate_keys = CandidateKeys(scratch.keep(find_duplicate_hashes(hashes)))
    action = (
        when(col("problem").isNotNull(), "set_aside")
        .otherwise("insert")
        .alias("action")
    )
    new_df = _to_silver(duplicate_keys.outside(bronze, ad_key()), periods).select(
        *SILVER_COLUMNS, "problem", action
    )
    return new_df.union(
        pruned_silver_changes(
            duplicate_keys.among(bronze, ad_key()),
            periods,
            target,
            scratch,
            null_safe=null_safe,
        )
    )


def silver_as_of(bronze: DataFrame, periods: DataFrame, cutoff: datetime) -> DataFrame:
    """Rebuild silver from the snapshots taken before `cutoff`. `reloaded_since` flags keys with later snapshots."""
    is_before_cutoff = col("snapshot_ts") < timestamp_ntz_literal(cutoff)
    reloaded_keys = distinct_keys(bronze.filter(~is_before_cutoff))
    as_of_df = silver_source(bronze.filter(is_before_cutoff), periods)
    flagged_df = as_of_df.join(
        reloaded_keys.withColumn("reloaded", lit(True)), "ad_key", "left"
    )
    return flagged_df.select(
        *SILVER_COLUMNS, col("reloaded").isNotNull().alias("reloaded_since")
    )
