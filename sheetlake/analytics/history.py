"""Change history of daily ad metrics and ad delivery status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    dense_rank,
    ifnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from sheetlake.functions.keys import ad_key
from sheetlake.functions.text import canonical
from sheetlake.operators.relational import lookup_join, running_totals
from sheetlake.schemas import AD_COLUMNS, SNAPSHOT_ORDER
from sheetlake.sources.scratch import materialize

TRACKED_METRICS = (
    "biaya",
    "pesanan_sku",
    "pendapatan_kotor",
    "impresi_iklan_produk",
    "jumlah_klik_iklan_produk",
)
SNAPSHOTS_PER_TASK = 100_000


def snapshot_history(
    bronze: DataFrame, snapshots_per_task: int = SNAPSHOTS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an ad day's metrics and its validity period.

    A new version starts whenever the metrics differ from the previous snapshot. Skewed keys with more than
    `snapshots_per_task` snapshots are distributed across tasks, with identical results.
    """
    snapshots = bronze.select(
        ad_key().alias("ad_key"),
        *SNAPSHOT_ORDER,
        struct(*TRACKED_METRICS).alias("figures"),
    )
    skewed_keys = (
        snapshots.groupBy("ad_key")
        .count()
        .filter(col("count") > snapshots_per_task)
        .select("ad_key")
    )
    skewed_keys = materialize(skewed_keys, "crowded-keys")
    if skewed_keys.isEmpty():
        versions = _versions_by_window(snapshots)
    else:
        regular, skewed = (
            lookup_join(snapshots, skewed_keys, ["ad_key"], how)
            for how in ("left_anti", "left_semi")
        )
        versions = _versions_by_window(regular).unionByName(_versions_by_join(skewed))
    return versions.select(
        "ad_key.*",
        col("version").cast("int"),
        "figures.*",
        (ifnull("next.position", col("n_rows") + 1) - col("position"))
        .cast("bigint")
        .alias("n_snapshots"),
        col("snapshot_ts").alias("valid_from"),
        col("next.snapshot_ts").alias("valid_to"),
    )


def _is_version_start() -> Column:
    return ~col("figures").eqNullSafe(col("previous"))


def _versions_by_window(snapshots: DataFrame) -> DataFrame:
    """Return each version's first snapshot with its `position`, its key's `n_rows` and the `next` version's start.

    Duplicate rows share a dense rank and cannot start a version, so no deduplication shuffle is needed.
    """
    window = Window.partitionBy("ad_key").orderBy(*SNAPSHOT_ORDER)
    ranked = snapshots.withColumns(
        {"position": dense_rank().over(window), "previous": lag("figures").over(window)}
    )
    starts = ranked.withColumn(
        "n_rows", F.max("position").over(Window.partitionBy("ad_key"))
    ).filter(_is_version_start())
    next_start = lead(struct("position", "snapshot_ts")).over(window)
    return starts.withColumns(
        {"version": row_number().over(window), "next": next_start}
    )


def _versions_by_join(snapshots: DataFrame) -> DataFrame:
    """Compute the same result as `_versions_by_window` using row numbers and self-joins, with no per-key window."""
    numbered = running_totals(
        snapshots.distinct(), ["ad_key"], SNAPSHOT_ORDER, position=lit(1)
    )
    numbered = materialize(numbered, "numbered-snapshots")
    previous_snapshots = numbered.selectExpr(
        "ad_key", "position + 1 AS position", "figures AS previous"
    )
    starts = numbered.join(previous_snapshots, ["ad_key", "position"], "left").filter(
        _is_version_start()
    )

    versions = running_totals(starts, ["ad_key"], ["position"], version=lit(1))
    next_versions = versions.selectExpr(
        "ad_key", "version - 1 AS version", "struct(position, snapshot_ts) AS next"
    )
    row_counts = numbered.groupBy("ad_key").agg(count("*").alias("n_rows"))
    return lookup_join(
        versions.join(next_versions, ["ad_key", "version"], "left"),
        row_counts,
        ["ad_key"],
    )


def status_spells(latest_snapshots: DataFrame) -> DataFrame:
    """Return the runs of consecutive days on which an ad had the same delivery status (gaps and islands).

    An ad has at most one row per day, so the date range bounds each window partition. Within a run, the date
    minus its row number for that ad and status is constant.
    """
    ad_days = latest_snapshots.withColumn("status", canonical("status"))
    status_window = Window.partitionBy(*AD_COLUMNS, "status").orderBy("tanggal")
    status_runs = (
        ad_days.withColumn(
            "spell", date_sub("tanggal", row_number().over(status_window))
        )
        .groupBy(*AD_COLUMNS, "status", "spell")
        .agg(
            F.min("tanggal").alias("first_day"),
            F.max("tanggal").alias("last_day"),
            count("*").alias("n_days"),
            F.sum("impresi_iklan_produk").alias("impressions"),
        )
    )
    return status_runs.select(
        *AD_COLUMNS, "first_day", "last_day", "status", "n_days", "impressions"
    )
