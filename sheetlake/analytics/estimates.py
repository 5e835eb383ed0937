"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from sheetlake.functions.keys import ad_key
from sheetlake.functions.numbers import total
from sheetlake.functions.text import is_valid_id
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import AD_COLUMNS
from sheetlake.sources.scratch import materialize

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, and a standard error of 0.8%.
LOG_BUCKETS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_key_counts(bronze: DataFrame) -> DataFrame:
    """Count rows and approximate distinct ad keys per source, plus a grand total row with a null source."""
    # xxhash64 skips nulls, so include null flags to distinguish keys that differ only in null positions.
    key_hash = xxhash64("ad_key", *(isnull(f"ad_key.{name}") for name in AD_COLUMNS))
    per_source = (
        bronze.withColumn("ad_key", ad_key())
        .groupBy("source_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(key_hash, LOG_BUCKETS).alias("keys"),
        )
    )
    grand_total = per_source.agg(
        total("n_rows").alias("n_rows"), hll_union_agg("keys").alias("keys")
    )
    combined = per_source.unionByName(grand_total, allowMissingColumns=True)
    return combined.select(
        "source_id", "n_rows", hll_sketch_estimate("keys").alias("est_keys")
    )


def approx_spend_quantiles(silver: DataFrame) -> DataFrame:
    """Return each shop's approximate p50, p90 and p99 spend over ad days with positive spend.

    The sketch uses doubles, which can lose precision, so a second pass maps each estimate back to
    an exact stored amount.
    """
    spend_rows = silver.filter("spend > 0").select(
        "toko", "spend", col("spend").cast("double").alias("rough")
    )
    quantiles = spend_rows.groupBy("toko").agg(
        count("*").alias("n_rows"),
        percentile_approx("rough", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    quantiles = materialize(quantiles, "spend-quantiles")

    def get_exact_spend(index: int) -> Column:
        return F.min(when(col("rough") == col("estimates")[index], col("spend")))

    matches = lookup_join(
        spend_rows,
        quantiles,
        ["toko"],
        "inner",
        where=array_contains("estimates", col("rough")),
    )
    return matches.groupBy("toko", "n_rows").agg(
        *(get_exact_spend(i).alias(name) for i, name in enumerate(QUANTILES))
    )


def store_daily_video_sketches(silver: DataFrame, path: str) -> DataFrame:
    """Write and return daily HyperLogLog sketches of videos with impressions, mergeable over any date range."""
    active_rows = silver.filter(is_valid_id("id_video") & (col("impressions") > 0))
    sketches = active_rows.groupBy("tanggal").agg(
        hll_sketch_agg("id_video", LOG_BUCKETS).alias("videos")
    )
    sketches.write.parquet(path)
    return silver.sparkSession.read.schema(sketches.schema).parquet(path)


def approx_active_videos(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate active videos for each date with a sketch and for the `window_days` calendar days ending on it."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("videos"))
    estimates = exploded.groupBy(date_add("tanggal", "age").alias("tanggal")).agg(
        F.max(daily_estimate).alias("est_videos_day"),
        hll_sketch_estimate(hll_union_agg("videos")).alias(
            f"est_videos_{window_days}d"
        ),
    )
    return estimates.filter(col("est_videos_day").isNotNull())
