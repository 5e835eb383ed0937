"""Join-based upserts for silver rows.

The source has one row per `ad_key`. The target may contain duplicate keys; every duplicate is matched and
retained. A key with a null shop, campaign or product never matches, following SQL equality semantics,
unless the merge is null-safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    every,
    ifnull,
    inline,
    lit,
    some,
    struct,
    when,
    xxhash64,
)

from sheetlake.functions.keys import newest_first, stored_key
from sheetlake.functions.numbers import total, totals_of
from sheetlake.operators.relational import all_of, first_per_key, lookup_join
from sheetlake.schemas import (
    AMOUNT_TYPE,
    COUNT_COLUMN_MAP,
    KEY_COLUMNS,
    LABEL_COLUMNS,
    MONEY_COLUMN_MAP,
    SILVER_COLUMNS,
    SILVER_METRICS,
    SNAPSHOT_ORDER,
)

UPDATED_COLUMNS = tuple(name for name in SILVER_COLUMNS if name not in KEY_COLUMNS)


def _with_ad_key(df: DataFrame) -> DataFrame:
    return df.withColumn("ad_key", stored_key())


def _has_non_null_key() -> Column:
    return all_of(
        col(name).isNotNull()
        for name in ("tanggal", "toko", "id_campaign", "id_produk")
    )


def with_stored_hashes(
    source: DataFrame, target: DataFrame, *, null_safe: bool = False
) -> DataFrame:
    """Add the minimum and maximum content hash of the target rows that match each source row.

    Only the target's keys and hashes are read, and they are aggregated to one row per key before the join.
    """
    matchable_df = target if null_safe else target.filter(_has_non_null_key())
    target_hashes_df = (
        _with_ad_key(matchable_df)
        .groupBy("ad_key")
        .agg(
            F.min("row_hash_clean").alias("least_hash"),
            F.max("row_hash_clean").alias("greatest_hash"),
        )
    )
    return source.join(target_hashes_df, "ad_key", "left")


def merge_candidate_hashes(
    source: DataFrame, target: DataFrame, *, null_safe: bool = False
) -> DataFrame:
    """Return the `key_hash` of each source key that may need an insert or update.

    A key is skipped if it exists in the target and all its rows on both sides have the same content. `source`
    may hold several rows per `ad_key`; any row with a scaling `problem` keeps its key a candidate.
    Only two 64-bit hashes are shuffled per row: one of the key, and one of the key and content hash.
    """
    # xxhash64 skips nulls, so include null flags to distinguish which key fields are null.
    content_hash = xxhash64(
        "ad_key",
        *(col("ad_key")[name].isNull() for name in KEY_COLUMNS),
        "row_hash_clean",
    )

    def select_hashes(df: DataFrame, is_target: bool, has_problem: Column) -> DataFrame:
        flags = lit(is_target).alias("stored"), has_problem.alias("barred")
        return df.select(
            xxhash64("ad_key").alias("key_hash"), content_hash.alias("content"), *flags
        )

    matchable_df = target if null_safe else target.filter(_has_non_null_key())
    combined_df = select_hashes(source, False, col("problem").isNotNull()).union(
        select_hashes(_with_ad_key(matchable_df), True, lit(False))
    )
    is_unchanged = (
        some("stored") & ~some("barred") & (F.min("content") == F.max("content"))
    )
    keys_df = combined_df.groupBy("key_hash").agg(
        (every("stored") | is_unchanged).alias("settled")
    )
    return keys_df.filter(~col("settled")).select("key_hash")


def action() -> Column:
    """Classify a row from `with_stored_hashes` as 'insert', 'update' (any matching row differs) or 'unchanged'."""
    min_hash = col("least_hash")
    max_hash = col("greatest_hash")
    source_hash = col("row_hash_clean")
    is_unchanged = (min_hash == source_hash) & (max_hash == source_hash)
    return (
        when(min_hash.isNull(), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )


def _with_incoming(
    target: DataFrame, source: DataFrame, columns: tuple[str, ...], how: str
) -> DataFrame:
    """Add an `incoming` struct with the given columns of the matching source row, if its content differs."""
    incoming_df = source.select("ad_key", struct(*columns).alias("incoming"))
    # With `!=`, the optimizer would infer a null check on the source hash and compute the hash twice.
    has_changed = ~col("row_hash_clean").eqNullSafe(col("incoming.row_hash_clean"))
    return lookup_join(
        _with_ad_key(target), incoming_df, ["ad_key"], how, where=has_changed
    )


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the target with `updates` applied to every matching row whose content differs."""
    joined_df = _with_incoming(target, _with_ad_key(updates), UPDATED_COLUMNS, "left")
    merged_df = joined_df.select(
        *KEY_COLUMNS, ifnull("incoming", struct(*UPDATED_COLUMNS)).alias("values")
    )
    return merged_df.select(*KEY_COLUMNS, "values.*").select(*SILVER_COLUMNS)


def select_upserts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return source rows whose key is new (`action` 'insert') or has an older snapshot in the target ('update').

    Rows are compared by snapshot order, not content. Both sides have one row per key, and the join is null-safe.
    """
    version = struct(*SNAPSHOT_ORDER)
    joined_df = source.join(
        _with_ad_key(target).select("ad_key", version.alias("stored_stamps")),
        "ad_key",
        "left",
    )
    action = when(col("stored_stamps").isNull(), "insert").when(
        version > col("stored_stamps"), "update"
    )
    return joined_df.select(*target.columns, action.alias("action")).dropna(
        subset="action"
    )


def exclude_replaced_keys(target: DataFrame, replacements: DataFrame) -> DataFrame:
    return (
        _with_ad_key(target)
        .join(_with_ad_key(replacements), "ad_key", "left_anti")
        .drop("ad_key")
    )


def without_repeated_keys(target: DataFrame) -> DataFrame:
    """Keep the latest row per key, treating nulls as equal.

    Duplicates with the same snapshot metadata can still differ, so ties are broken by content.
    """
    tiebreakers = map(desc, ("row_hash_clean", *LABEL_COLUMNS, *SILVER_METRICS))
    return first_per_key(
        _with_ad_key(target), ["ad_key"], [*newest_first(), *tiebreakers]
    ).drop("ad_key")


def find_duplicate_keys(target: DataFrame) -> DataFrame:
    """Return the keys that occur more than once in the target, treating nulls as equal."""
    return (
        _with_ad_key(target)
        .groupBy("ad_key")
        .count()
        .filter(col("count") > 1)
        .select("ad_key.*")
    )


def merge_actions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the rows a merge would produce, by day, shop and merge action.

    Both sides are aggregated by key and content hash instead of joined, so duplicates are reduced before any shuffle.
    """

    def tag_rows(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select("ad_key", "row_hash_clean", lit(is_source).alias("offered"))

    in_source = col("offered")
    n_target = col("stored")
    n_unchanged = col("equal")
    key_counts_df = (
        tag_rows(source, True)
        .union(tag_rows(_with_ad_key(target), False))
        .groupBy("ad_key", "row_hash_clean")
        .agg(some(in_source).alias("offered"), count_if(~in_source).alias("stored"))
        .groupBy("ad_key")
        .agg(
            some(in_source).alias("offered"),
            *totals_of("stored"),
            total(when(in_source, n_target)).alias("equal"),
        )
        .select("ad_key.*", in_source, n_target, n_unchanged)
    )
    is_matched = in_source & (n_target > 0) & _has_non_null_key()
    counts_by_action = {
        "insert": when(in_source & ~is_matched, 1),
        "update": when(is_matched, n_target - n_unchanged),
        "unchanged": when(is_matched, n_unchanged),
        "target_only": when(~is_matched, n_target),
    }
    counts_df = key_counts_df.groupBy("tanggal", "toko").agg(
        *(F.sum(count).alias(name) for name, count in counts_by_action.items())
    )
    return counts_df.unpivot(
        ["tanggal", "toko"], list(counts_by_action), "action", "n_rows"
    ).filter("n_rows > 0")


def change_log(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per target row and money or count metric that a merge would change."""
    metric_columns = (*MONEY_COLUMN_MAP.values(), *COUNT_COLUMN_MAP.values())
    updated_df = _with_incoming(
        target.filter(_has_non_null_key()),
        source,
        (*metric_columns, "run_id", "row_hash_clean"),
        "inner",
    )
    value_pairs = array(
        *(
            struct(
                lit(name).alias("column_name"),
                col(name).cast(AMOUNT_TYPE).alias("old_value"),
                col(f"incoming.{name}").cast(AMOUNT_TYPE).alias("new_value"),
            )
            for name in metric_columns
        )
    )
    return updated_df.select(
        *KEY_COLUMNS,
        inline(value_pairs),
        col("run_id").alias("old_run_id"),
        col("incoming.run_id").alias("new_run_id"),
    ).filter(~col("old_value").eqNullSafe(col("new_value")))
