"""Tests that computed hashes match existing tables, so importing them causes no spurious updates or duplicates."""

from pyspark.sql.functions import col

from sheetlake.functions.keys import clean_row_hash, raw_row_hash
from sheetlake.queries.inputs import Inputs
from sheetlake.schemas import AMOUNT_TYPE


def test_clean_row_hash_matches_stored_silver_hashes(spark, data_root):
    silver_df = Inputs(spark, str(data_root / "sf0.1"))["silver_ads"]
    assert silver_df.filter(clean_row_hash() != col("row_hash_clean")).isEmpty()


def test_raw_row_hash_matches_stored_bronze_hashes(spark, data_root):
    """Stored hashes were computed before cost rounding, so only rows with originally whole-number costs match."""
    bronze_df = Inputs(spark, str(data_root / "sf0.1"))["bronze_ads"]
    decimal_df = bronze_df.withColumns(
        {
            name: col(name).cast(AMOUNT_TYPE)
            for name in ("biaya", "impresi_iklan_produk")
        }
    )
    assert (
        decimal_df.filter(raw_row_hash() == col("row_hash_raw")).count()
        > 0.9 * bronze_df.count()
    )
