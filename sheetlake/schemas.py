"""Column groups of the ad report and the schemas of every table that is read or stored."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The normalised Indonesian column names of a shop's daily ad report, in sheet order.
REPORT_COLUMNS = (
    "tanggal",
    "toko",
    "nama_kampanye",
    "id_campaign",
    "id_produk",
    "jenis_materi_iklan",
    "judul_video",
    "id_video",
    "waktu_posting",
    "akun_tiktok",
    "status",
    "jenis_otorisasi",
    "biaya",
    "pesanan_sku",
    "biaya_per_pesanan",
    "pendapatan_kotor",
    "roi",
    "impresi_iklan_produk",
    "jumlah_klik_iklan_produk",
    "tingkat_klik_iklan_produk",
    "rasio_konversi_iklan",
    "rasio_tayang_video_iklan_2_detik",
    "rasio_tayang_video_iklan_6_detik",
    "rasio_tayang_video_iklan_25",
    "rasio_tayang_video_iklan_50",
    "rasio_tayang_video_iklan_75",
    "rasio_tayang_video_iklan_100",
    "mata_uang",
)

# Report metric columns mapped to their silver names, grouped by metric type.
MONEY_COLUMN_MAP = {
    "biaya": "spend",
    "biaya_per_pesanan": "cpo",
    "pendapatan_kotor": "revenue_gross",
}
COUNT_COLUMN_MAP = {
    "pesanan_sku": "orders_sku",
    "impresi_iklan_produk": "impressions",
    "jumlah_klik_iklan_produk": "clicks",
}
CLICK_RATE_COLUMN_MAP = {
    "tingkat_klik_iklan_produk": "ctr",
    "rasio_konversi_iklan": "cvr",
}
VIEW_RATE_COLUMN_MAP = {
    "rasio_tayang_video_iklan_2_detik": "vtr_2s",
    "rasio_tayang_video_iklan_6_detik": "vtr_6s",
    "rasio_tayang_video_iklan_25": "vtr_25",
    "rasio_tayang_video_iklan_50": "vtr_50",
    "rasio_tayang_video_iklan_75": "vtr_75",
    "rasio_tayang_video_iklan_100": "vtr_100",
}

DATE_COLUMNS = ("tanggal", "waktu_posting")
NUMBER_COLUMNS = tuple(
    name
    for name in REPORT_COLUMNS
    if name in MONEY_COLUMN_MAP or name in COUNT_COLUMN_MAP
)
PERCENT_COLUMNS = (*CLICK_RATE_COLUMN_MAP, *VIEW_RATE_COLUMN_MAP)
LABEL_COLUMNS = tuple(
    name
    for name in REPORT_COLUMNS
    if name not in (*DATE_COLUMNS, *NUMBER_COLUMNS, *PERCENT_COLUMNS, "roi")
)
# Bronze stores these as integers; only revenue keeps its decimals.
WHOLE_NUMBER_COLUMNS = tuple(
    name for name in NUMBER_COLUMNS if name != "pendapatan_kotor"
)

AD_COLUMNS = ("toko", "id_campaign", "id_produk", "id_video")
KEY_COLUMNS = ("tanggal", *AD_COLUMNS)
AUDIT_COLUMNS = ("snapshot_ts", "snapshot_date", "run_id", "row_hash_raw")
# Sort columns for snapshots of the same ad key; the latest snapshot sorts highest.
SNAPSHOT_ORDER = ("snapshot_ts", "run_id", "row_hash_raw")

SILVER_RATES = ("roi", *CLICK_RATE_COLUMN_MAP.values(), *VIEW_RATE_COLUMN_MAP.values())
SILVER_METRICS = (
    "spend",
    "orders_sku",
    "cpo",
    "revenue_gross",
    "roi",
    "impressions",
    "clicks",
    *CLICK_RATE_COLUMN_MAP.values(),
    *VIEW_RATE_COLUMN_MAP.values(),
)
SILVER_COLUMNS = (
    "tanggal",
    *LABEL_COLUMNS,
    *SILVER_METRICS,
    *AUDIT_COLUMNS,
    "row_hash_clean",
)
BRONZE_COLUMNS = (*REPORT_COLUMNS, "source_id", "sheet_name", *AUDIT_COLUMNS)

AMOUNT_TYPE = DecimalType(38, 9)
FACTOR_TYPE = DecimalType(18, 3)


def build_schema(column_names: Iterable[str], **column_types: DataType) -> StructType:
    """Build a schema from the given columns, defaulting to `StringType` for those not in `column_types`."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names
        ]
    )


SHEET_ROWS = build_schema(
    ("row_id", "source_id", "sheet_name", *REPORT_COLUMNS), row_id=LongType()
)

SHEET_GRIDS = build_schema(
    ("sheet_name", "fetched_at", "row_no", "cells"),
    fetched_at=TimestampNTZType(),
    row_no=LongType(),
    cells=ArrayType(StringType()),
)

STACKED_ROWS = build_schema(
    ("sheet_name", "fetched_at", "row_no", "source_id", *REPORT_COLUMNS),
    fetched_at=TimestampNTZType(),
    row_no=LongType(),
)

REGISTRY = build_schema(("sheet_name", "source_id", "sheet_no"), sheet_no=LongType())

WATERMARKS = build_schema(
    ("source_id", "sheet_name", "last_processed_date", "updated_at")
)

MANIFEST = build_schema(
    (
        "sheet_name",
        "source_id",
        "error_date",
        "affected_columns",
        "n_rows",
        "reported_at",
        "path",
        "status",
    ),
    affected_columns=ArrayType(StringType()),
    n_rows=LongType(),
)

FIX_RECORDS = build_schema(
    (
        "sheet_name",
        "source_id",
        "error_date",
        "affected_columns",
        "resolved_at",
        "path",
        "status",
    ),
    affected_columns=ArrayType(StringType()),
)

SCALING_RULES = build_schema(
    ("toko", "start_date", "end_date", "scale_factor"),
    start_date=DateType(),
    end_date=DateType(),
    scale_factor=FACTOR_TYPE,
)

BRONZE = build_schema(
    BRONZE_COLUMNS,
    **dict.fromkeys((*DATE_COLUMNS, "snapshot_ts"), TimestampNTZType()),
    **dict.fromkeys(WHOLE_NUMBER_COLUMNS, LongType()),
    pendapatan_kotor=AMOUNT_TYPE,
    snapshot_date=DateType(),
)

SILVER = build_schema(
    SILVER_COLUMNS,
    **dict.fromkeys(("tanggal", "snapshot_date"), DateType()),
    **dict.fromkeys(MONEY_COLUMN_MAP.values(), AMOUNT_TYPE),
    **dict.fromkeys(COUNT_COLUMN_MAP.values(), LongType()),
    **dict.fromkeys(SILVER_RATES, DoubleType()),
    snapshot_ts=TimestampNTZType(),
)

REJECTED_KEYS = build_schema((*KEY_COLUMNS, "problem"), tanggal=DateType())

TAB_COUNT_COLUMNS = ("quarantined_rows", "first_bad_row", "loaded_rows", "silver_rows")
TAB_REPORTS = build_schema(
    (
        "sheet_name",
        "source_id",
        "fetched_at",
        "state",
        "n_rows",
        "missing_columns",
        "extra_columns",
        *TAB_COUNT_COLUMNS,
    ),
    fetched_at=TimestampNTZType(),
    **dict.fromkeys(("n_rows", *TAB_COUNT_COLUMNS), LongType()),
    **dict.fromkeys(("missing_columns", "extra_columns"), ArrayType(StringType())),
)
