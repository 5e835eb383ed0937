"""Business keys for daily ad records, and hashes of raw and silver rows."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, desc, ifnull, lit, sha2, struct

from sheetlake.functions.dates import day_of
from sheetlake.functions.numbers import amount_text, double_text
from sheetlake.functions.text import canonical, or_empty
from sheetlake.schemas import (
    AD_COLUMNS,
    MONEY_COLUMN_MAP,
    SILVER_METRICS,
    SILVER_RATES,
    SNAPSHOT_ORDER,
)

HASH_SEPARATOR = "||"

# String columns included in the silver row hash, in order. Nulls are hashed as ''.
_HASHED_LABELS = (
    "id_video",
    "nama_kampanye",
    "id_produk",
    "jenis_materi_iklan",
    "judul_video",
    "akun_tiktok",
    "status",
    "jenis_otorisasi",
    "mata_uang",
)


@cache
def ad_key() -> Column:
    """Build the business key for one ad on one day, ignoring case, surrounding whitespace and time of day.

    The key is a single struct so that null fields compare equal in joins, as they do when grouping, and so
    that a join can reuse the partitioning of an earlier window or aggregate.
    """
    return struct(
        day_of("tanggal").alias("tanggal"),
        canonical("toko").alias("toko"),
        canonical("id_campaign").alias("id_campaign"),
        canonical("id_produk").alias("id_produk"),
        or_empty(canonical("id_video")).alias("id_video"),
    )


@cache
def stored_key() -> Column:
    """Build the key of a silver row from its stored values, without normalizing case or whitespace."""
    return struct(
        "tanggal",
        "toko",
        "id_campaign",
        "id_produk",
        or_empty("id_video").alias("id_video"),
    )


def newest_first() -> list[Column]:
    return [desc(name) for name in SNAPSHOT_ORDER]


def fingerprint(*cols: Column, null_token: str | None = None) -> Column:
    """Hash the concatenated columns with SHA-256. Nulls and their separators are skipped unless `null_token` is set."""
    if null_token is not None:
        cols = tuple(ifnull(col, lit(null_token)) for col in cols)
    return sha2(concat_ws(HASH_SEPARATOR, *cols), 256)


@cache
def raw_row_hash() -> Column:
    """Hash a valid row's key, cost and impressions, independent of their input formatting."""
    return fingerprint(
        F.col("tanggal").cast("string"),
        *(or_empty(canonical(name)) for name in AD_COLUMNS),
        amount_text(F.col("biaya")),
        amount_text(F.col("impresi_iklan_produk")),
    )


def dedup_key(report_ts: Column) -> Column:
    """Build the key prefix of the `raw_row_hash` input. Duplicate rows share it, and it needs no number parsing."""
    return concat_ws(
        HASH_SEPARATOR,
        report_ts.cast("string"),
        *(or_empty(canonical(name)) for name in AD_COLUMNS),
    )


@cache
def clean_row_hash() -> Column:
    """Hash a silver row's content, excluding load metadata, for change detection during merges."""
    return fingerprint(
        F.col("tanggal").cast("string"),
        F.col("toko"),
        F.col("id_campaign"),
        *(or_empty(name) for name in _HASHED_LABELS),
        *(_metric_as_string(name) for name in SILVER_METRICS),
    )


def _metric_as_string(name: str) -> Column:
    if name in SILVER_RATES:
        return double_text(F.col(name))
    if name in MONEY_COLUMN_MAP.values():
        return amount_text(F.col(name))
    return F.col(name).cast("string")
