"""Audits of bronze load completeness, watermarks and cross-layer reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    ifnull,
    inline,
    lead,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from sheetlake.functions.dates import day_of
from sheetlake.functions.keys import ad_key
from sheetlake.functions.numbers import round_half_even
from sheetlake.functions.text import canonical
from sheetlake.operators.bronze import distinct_keys, newest_snapshots
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import AMOUNT_TYPE, NUMBER_COLUMNS


def _skipped_rows(routed: DataFrame) -> DataFrame:
    return routed.filter(col("load_path").isNull()).withColumn("ad_key", ad_key())


def late_rows_missed(routed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return skipped rows whose ad key is not in bronze, with their lag behind the watermark in days."""
    return lookup_join(
        _skipped_rows(routed), distinct_keys(bronze), ["ad_key"], "left_anti"
    ).select(
        "row_id",
        "source_id",
        "sheet_name",
        "ad_key.tanggal",
        "ad_key.toko",
        "biaya",
        datediff("last_processed_date", "ad_key.tanggal").alias("days_behind"),
    )


def edits_missed(routed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return numeric values edited after their report date was loaded, one row per sheet row and column."""
    loaded = newest_snapshots(bronze).select(
        "ad_key", "snapshot_ts", struct(*NUMBER_COLUMNS).alias("loaded")
    )
    value_pairs = array(
        *(
            struct(
                lit(name).alias("column_name"),
                (col(name) if name == "pendapatan_kotor" else round_half_even(name))
                .cast(AMOUNT_TYPE)
                .alias("sheet_value"),
                col(f"loaded.{name}").cast(AMOUNT_TYPE).alias("bronze_value"),
            )
            for name in NUMBER_COLUMNS
        )
    )
    return (
        lookup_join(_skipped_rows(routed), loaded, ["ad_key"], "inner")
        .select("row_id", "sheet_name", "snapshot_ts", inline(value_pairs))
        .filter(~col("sheet_value").eqNullSafe(col("bronze_value")))
        .select(
            "row_id",
            "column_name",
            "sheet_name",
            "sheet_value",
            "bronze_value",
            "snapshot_ts",
        )
    )


def watermark_audit(
    state: DataFrame, registry: DataFrame, bronze: DataFrame, today: date
) -> DataFrame:
    """Compare each source's stored watermark with its latest report date in bronze."""
    bronze_dates = bronze.groupBy("source_id").agg(
        F.max("tanggal").cast("date").alias("bronze_date")
    )
    sources = (
        state.select("source_id", col("last_processed_date").alias("stored_date"))
        .join(bronze_dates, "source_id", "full")
        .join(registry.select("source_id").distinct(), "source_id", "full")
    )
    stored_date = col("stored_date")
    bronze_date = col("bronze_date")
    verdict = (
        when(stored_date.isNull() & bronze_date.isNull(), "new")
        .when(stored_date.isNull(), "state_lost")
        .when(bronze_date.isNull(), "no_rows")
        .when(stored_date > bronze_date, "ahead")
        .when(stored_date < bronze_date, "behind")
        .otherwise("agrees")
    )
    return sources.withColumns(
        {"verdict": verdict, "lag_days": datediff(lit(today), bronze_date)}
    )


def future_dates(daily_counts: DataFrame, today: date) -> DataFrame:
    """Return sources with valid rows dated after today, which are nearly always data entry errors.

    Loading such a row advances the source's watermark to `newest_date`. Correctly dated reports are then
    dropped for `days_ahead` days, unless the watermark is reset to `newest_plausible_date`.
    """
    report_date = col("report_date")
    sources = (
        daily_counts.filter("n_valid > 0")
        .groupBy("source_id")
        .agg(
            F.sum(when(report_date > today, col("n_valid"))).alias("n_rows"),
            F.max(report_date).alias("newest_date"),
            F.max(when(report_date <= today, report_date)).alias(
                "newest_plausible_date"
            ),
            datediff(F.max(report_date), lit(today)).alias("days_ahead"),
        )
    )
    return sources.filter("days_ahead > 0")


def run_audit(bronze: DataFrame) -> DataFrame:
    """Summarize the rows each run appended. Full reloads show as few `new_keys`, retries as `repeated_rows`.

    Bronze is scanned once and aggregated by run and ad key. Rows with the same hash have the same key, so
    the distinct hash counts per key sum to the run's distinct hash count.
    """
    per_key = bronze.groupBy(ad_key().alias("ad_key"), "run_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        count("*").alias("n_rows"),
        count_distinct("row_hash_raw").alias("n_hashes"),
        collect_set("source_id").alias("sources"),
    )
    is_new = (
        row_number().over(Window.partitionBy("ad_key").orderBy("snapshot_ts", "run_id"))
        == 1
    )
    exploded = per_key.withColumn("is_new", is_new).select(
        "*", posexplode_outer("sources").alias("nth", "source_id")
    )
    is_first_source = ifnull("nth", lit(0)) == 0
    return exploded.groupBy("run_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.sum(when(is_first_source, col("n_rows"))).alias("n_rows"),
        F.sum(when(is_first_source, col("n_rows") - col("n_hashes"))).alias(
            "repeated_rows"
        ),
        count_distinct("source_id").alias("n_sources"),
        F.min("ad_key.tanggal").alias("first_date"),
        F.max("ad_key.tanggal").alias("last_date"),
        count_if(is_first_source).alias("n_keys"),
        count_if(is_first_source & col("is_new")).alias("new_keys"),
    )


def layer_reconciliation(
    valid: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count ad keys per shop and day in sheets, bronze and silver, and those missing from the next layer."""

    def select_keys(df: DataFrame, layer: str) -> DataFrame:
        return df.select(ad_key().alias("ad_key"), lit(layer).alias("layer"))

    all_keys = (
        select_keys(valid, "sheet")
        .union(select_keys(bronze, "bronze"))
        .union(select_keys(silver, "silver"))
    )
    layers = ("sheet", "bronze", "silver")
    key_counts = all_keys.groupBy("ad_key").agg(
        *(count_if(col("layer") == name).alias(name) for name in layers)
    )
    in_sheet, in_bronze, in_silver = (col(name) > 0 for name in layers)
    return key_counts.groupBy("ad_key.toko", "ad_key.tanggal").agg(
        count_if(in_sheet).alias("sheet_keys"),
        count_if(in_bronze).alias("bronze_keys"),
        count_if(in_silver).alias("silver_keys"),
        count_if(in_sheet & ~in_bronze).alias("not_in_bronze"),
        count_if(in_bronze & ~in_silver).alias("not_in_silver"),
        (F.sum("silver") - count_if(in_silver)).alias("silver_surplus"),
    )


def missing_days(bronze: DataFrame) -> DataFrame:
    """Return the gaps between each shop's report dates."""
    shop_days = bronze.select(
        canonical("toko").alias("toko"), day_of("tanggal").alias("day")
    ).distinct()
    next_day = lead("day").over(Window.partitionBy("toko").orderBy("day"))
    gaps = shop_days.filter("toko != ''").select(
        "toko",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "day") - 1).alias("n_days"),
    )
    return gaps.filter("n_days > 0")
