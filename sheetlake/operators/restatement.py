"""Rescale existing silver rows after the scaling rules change, without picking up newer snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, trunc, when

from sheetlake.functions.dates import day_of
from sheetlake.functions.keys import clean_row_hash
from sheetlake.functions.numbers import total
from sheetlake.functions.text import canonical
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.scaling import scale_money
from sheetlake.schemas import MONEY_COLUMN_MAP, SILVER_COLUMNS

# Lineage columns that link a silver row to its source snapshot in bronze.
SNAPSHOT_ID = ("row_hash_raw", "run_id")
_AMOUNTS = tuple(MONEY_COLUMN_MAP.values())


def rescaled_snapshots(bronze: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each snapshot's amounts under the current rules as a `restated` struct, skipping scaling problems."""
    snapshots = bronze.select(
        *SNAPSHOT_ID,
        canonical("toko").alias("toko"),
        day_of("tanggal").alias("tanggal"),
        *MONEY_COLUMN_MAP,
    ).distinct()
    scaled_df = scale_money(snapshots, periods).filter(col("problem").isNull())
    return scaled_df.select(*SNAPSHOT_ID, struct(*_AMOUNTS).alias("restated"))


def _with_restated(silver: DataFrame, rescaled_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        silver,
        rescaled_df,
        SNAPSHOT_ID,
        how,
        where=struct(*_AMOUNTS) != col("restated"),
    )


def misstated_rows(silver: DataFrame, rescaled_df: DataFrame) -> DataFrame:
    """Return the shop, date and amounts of silver rows whose amounts differ from their `restated` values."""
    return _with_restated(
        silver.select("toko", "tanggal", *SNAPSHOT_ID, *_AMOUNTS), rescaled_df, "inner"
    )


def restate(silver: DataFrame, misstated_df: DataFrame) -> DataFrame:
    """Return silver with the amounts and content hash of the misstated rows updated."""
    joined_df = _with_restated(
        silver, misstated_df.select(*SNAPSHOT_ID, "restated").distinct(), "left"
    )
    is_unchanged = col("restated").isNull()
    amounts = {
        name: when(is_unchanged, col(name)).otherwise(col(f"restated.{name}"))
        for name in _AMOUNTS
    }
    content_hash = when(is_unchanged, col("row_hash_clean")).otherwise(clean_row_hash())
    return (
        joined_df.withColumns(amounts)
        .withColumn("row_hash_clean", content_hash)
        .select(*SILVER_COLUMNS)
    )


def restatement_summary(misstated_df: DataFrame) -> DataFrame:
    """Count restated rows per shop and month, with their total spend and revenue before and after."""
    return misstated_df.groupBy("toko", trunc("tanggal", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        total("spend").alias("spend_before"),
        total("restated.spend").alias("spend_after"),
        total("revenue_gross").alias("revenue_before"),
        total("restated.revenue_gross").alias("revenue_after"),
    )
