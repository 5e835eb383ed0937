"""Silver table jobs. Each commits a single new version, so a failure leaves the previous version intact."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.functions.keys import ad_key, clean_row_hash, stored_key
from sheetlake.functions.numbers import total
from sheetlake.operators import merge, restatement
from sheetlake.operators.bronze import keys_per_shop_day
from sheetlake.operators.relational import CandidateKeys, key_hashes
from sheetlake.operators.scaling import scaling_periods, with_scale_factor
from sheetlake.operators.silver import prefiltered_silver_changes
from sheetlake.plans.lake import Lake
from sheetlake.schemas import KEY_COLUMNS
from sheetlake.session import run_concurrently
from sheetlake.sources.scratch import ScratchSpace, materialize
from sheetlake.sources.tables import Batch, DatePartitionedTable, StagedPartitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of ad keys that a merge inserted, updated, or rejected for a conflicting or zero scale factor."""

    inserted: int = 0
    updated: int = 0
    set_aside: int = 0


class MergeRefusedError(RuntimeError):
    """Raised when a strict merge finds invalid scaling rules. `reasons` has one row per affected shop and day."""

    def __init__(self, reasons: DataFrame):
        super().__init__(
            "Scaling rules conflict or are zero on days that have bronze rows."
        )
        self.reasons = reasons


def merge_into_silver(
    lake: Lake,
    bronze: DataFrame,
    rules: DataFrame,
    *,
    incremental: bool = False,
    null_safe: bool = False,
    strict: bool = False,
    batch: Batch | None = None,
) -> MergeReport:
    """Rescale the latest snapshots in `bronze` and upsert them into the lake's silver table.

    Reads only keys and hashes, and only from the silver partitions that `bronze` affects. Changed partitions
    are rewritten; if nothing changes, no version is committed. Rejected keys are written to `lake.set_aside`.

    - `incremental`: merge only snapshots newer than any in silver. Rule changes are not applied to older keys.
    - `null_safe`: match keys with null-safe equality, and deduplicate all partitions to the latest row per key.
    - `strict`: raise `MergeRefusedError` before any write instead of rejecting individual keys.
    - `batch`: skip the merge if this batch was already applied. Null keys would otherwise be inserted again.
    """
    silver = lake.silver
    periods = scaling_periods(rules)
    if silver.has_applied(batch):
        return MergeReport()
    watermark = silver.mark if silver.folders else datetime.min
    if incremental and silver.folders:
        watermark = (
            watermark
            or _summarize_write(StagedPartitions(silver.folders, silver.read())).newest
        )
        bronze = _filter_after_watermark(bronze, watermark)
    if strict:
        scaling_problems = materialize(
            find_scaling_problems(bronze, periods), "scaling-problems"
        )
        if not scaling_problems.isEmpty():
            raise MergeRefusedError(scaling_problems)

    target = silver.read_periods(silver.periods_of(bronze) if silver.folders else ())
    with ScratchSpace(lake.spark) as scratch:
        changes = prefiltered_silver_changes(
            bronze, scratch.keep(periods), target, scratch, null_safe=null_safe
        )
        actions = ("insert", "update", "set_aside")
        staged = silver.write_apart(
            changes, "action", actions, row_hash_clean=clean_row_hash()
        )
    inserts, updates, rejects = staged
    inserted, updated, rejected, _ = run_concurrently(
        lake.spark,
        *(partial(_summarize_write, part) for part in staged),
        partial(_record_rejected_keys, lake, rejects, bronze),
    )
    _publish_changes(
        silver,
        inserts,
        updates,
        null_safe,
        batch,
        watermark and max(watermark, inserted.newest, updated.newest),
    )
    report = MergeReport(inserted.n_rows, updated.n_rows, rejected.n_rows)
    log.info("Merged into %s: %s.", silver.path, report)
    return report


def read_unmerged_bronze(lake: Lake) -> DataFrame:
    """Read bronze for an incremental merge, skipping folders known to be covered by silver's watermark."""
    return lake.bronze.read_after(lake.silver.mark)


def _filter_after_watermark(bronze: DataFrame, watermark: datetime) -> DataFrame:
    new_rows = bronze.filter(col("snapshot_ts") > timestamp_ntz_literal(watermark))
    # Logically redundant, but it skips old loads: Parquet predicate pushdown supports DATE, not TIMESTAMP_NTZ.
    return new_rows.filter(
        col("snapshot_date") >= new_rows.agg(F.min("snapshot_date")).first()[0]
    )


class _WriteSummary(NamedTuple):
    n_rows: int
    newest: datetime


def _summarize_write(written: StagedPartitions) -> _WriteSummary:
    n_rows, latest_ts = (
        written.rows.agg(count("*"), F.max("snapshot_ts")).first()
        if written.folders
        else (0, None)
    )
    return _WriteSummary(n_rows, latest_ts or datetime.min)


def _record_rejected_keys(
    lake: Lake, refused: StagedPartitions, bronze: DataFrame
) -> None:
    """Record the keys rejected by this merge, retaining existing entries whose keys are not in `bronze`."""
    table = lake.set_aside
    existing_rejects = table.read().withColumn("ad_key", stored_key())
    source_keys = bronze.select(ad_key().alias("ad_key"))
    reprocessed_keys = source_keys.join(
        existing_rejects, "ad_key", "left_semi"
    ).distinct()
    if refused.folders or (table.exists() and not reprocessed_keys.isEmpty()):
        retained_rejects = existing_rejects.join(
            reprocessed_keys, "ad_key", "left_anti"
        )
        table.overwrite(
            retained_rejects.to(table.schema).union(refused.rows.to(table.schema))
        )


def _publish_changes(
    silver: DatePartitionedTable,
    inserts: StagedPartitions,
    updates: StagedPartitions,
    null_safe: bool,
    batch: Batch | None,
    watermark: datetime | None,
) -> None:
    """Commit the staged changes. In rewritten partitions, only rows with updated or duplicate keys shuffle by key."""
    with ScratchSpace(silver.spark) as scratch:
        partitions, hashes = updates.periods, key_hashes(updates.rows, stored_key())
        if null_safe:
            duplicate_keys = scratch.keep(merge.find_duplicate_keys(silver.read()))
            partitions |= silver.periods_of(duplicate_keys)
            hashes = hashes.union(key_hashes(duplicate_keys, stored_key()))
        if not partitions and not inserts.folders:
            silver.create()
            return

        merged = filter_unaffected = None
        if partitions:
            candidate_keys = CandidateKeys(hashes)
            affected = candidate_keys.among(
                silver.read_periods(partitions), stored_key()
            )
            merged = merge.apply_updates(
                merge.without_repeated_keys(affected) if null_safe else affected,
                updates.rows,
            )
            filter_unaffected = partial(candidate_keys.outside, key=stored_key())
        silver.replace_periods(
            partitions,
            merged,
            batch,
            inserts.folders,
            watermark,
            keeping=filter_unaffected,
        )


def find_scaling_problems(bronze: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the shop-days in bronze with an ambiguous or zero scale factor, with their key and rule counts."""
    flagged = with_scale_factor(keys_per_shop_day(bronze), periods).filter(
        col("problem").isNotNull()
    )
    return flagged.select("toko", "tanggal", "problem", "n_keys", "n_rules")


def verify_merge(silver: DataFrame, bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a single row reconciling silver's row count with the number of distinct ad keys in `bronze`.

    `ok` accounts for rejected keys. `raw_ok` compares against the raw, unnormalized keys, so it is false
    whenever an ad has more than one spelling.
    """
    raw_keys = bronze.groupBy(*KEY_COLUMNS).agg(count("*").alias("bronze_rows"))
    ad_keys = raw_keys.groupBy(ad_key().alias("ad_key")).agg(
        F.sum("bronze_rows").alias("bronze_rows"), count("*").alias("raw_keys")
    )
    counts = with_scale_factor(
        ad_keys.select("ad_key.*", "bronze_rows", "raw_keys"), scaling_periods(rules)
    ).agg(
        lit(silver.count()).cast("bigint").alias("silver_rows"),
        total("bronze_rows").alias("bronze_rows"),
        total("raw_keys").alias("raw_keys"),
        count("*").alias("ad_keys"),
        count("problem").alias("set_aside"),
    )
    return counts.selectExpr(
        "*",
        "silver_rows = raw_keys AS raw_ok",
        "silver_rows + set_aside = ad_keys AS ok",
    )


def preview_rows(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows in key order for manual inspection."""
    return silver.orderBy(
        *(asc_nulls_last(name) for name in (*KEY_COLUMNS, "row_hash_clean"))
    ).limit(limit)


def restate_silver(lake: Lake, bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Rescale silver's monetary columns with updated rules and return the change per shop and month.

    Each row keeps its source snapshot. Rows whose snapshot has expired from bronze are left unchanged.
    """
    silver = lake.silver
    rescaled = restatement.rescaled_snapshots(bronze, scaling_periods(rules))
    misstated = materialize(
        restatement.misstated_rows(silver.read(), rescaled), "misstated"
    )
    if partitions := silver.periods_of(misstated):
        silver.replace_periods(
            partitions, restatement.restate(silver.read_periods(partitions), misstated)
        )
    return restatement.restatement_summary(misstated)
