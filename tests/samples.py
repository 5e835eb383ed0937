"""Row and DataFrame factories for tests. All names and figures are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetlake import schemas
from sheetlake.queries.inputs import TABLES

SAMPLE_REPORT = {
    "tanggal": "2025-03-04",
    "toko": "Shop",
    "nama_kampanye": "Spring",
    "id_campaign": "1800000000000001",
    "id_produk": "1730000000000000001",
    "jenis_materi_iklan": "Video",
    "judul_video": "A title",
    "id_video": "7450000000000000001",
    "waktu_posting": "2025-02-17 22:35",
    "akun_tiktok": "some.account",
    "status": "Tayang",
    "jenis_otorisasi": "Akun toko",
    "biaya": "Rp 1.200",
    "pesanan_sku": "2",
    "biaya_per_pesanan": "Rp 600",
    "pendapatan_kotor": "Rp 4.800,50",
    "roi": "4.00",
    "impresi_iklan_produk": "1.000",
    "jumlah_klik_iklan_produk": "40",
    "tingkat_klik_iklan_produk": "4.00%",
    "rasio_konversi_iklan": "5.00%",
    **dict(
        zip(schemas.VIEW_RATE_COLUMN_MAP, ("42,5%", "32%", "26%", "18%", "13%", "8%"))
    ),
    "mata_uang": "IDR",
}


def sheet_row(**cells: object) -> dict:
    return {"source_id": "source", "sheet_name": "tab", **SAMPLE_REPORT, **cells}


def snapshot(taken: str = "2025-03-05", **values: object) -> dict:
    """Build a bronze row. The row hash is derived from `values`, so identical calls return identical rows."""
    snapshot_ts = datetime.fromisoformat(taken)
    typed_defaults = {
        "tanggal": datetime(2025, 3, 4),
        "waktu_posting": datetime(2025, 2, 17, 22, 35),
        "biaya": 1200,
        "pesanan_sku": 2,
        "biaya_per_pesanan": 600,
        "pendapatan_kotor": Decimal("4800.5"),
        "impresi_iklan_produk": 1000,
        "jumlah_klik_iklan_produk": 40,
        "snapshot_ts": snapshot_ts,
        "snapshot_date": snapshot_ts.date(),
        "run_id": f"run-{taken}",
        "row_hash_raw": sha256(repr(values).encode()).hexdigest(),
    }
    return sheet_row(**typed_defaults | values)


def rule(
    factor: object,
    start: str | None = "2025-01-01",
    end: str | None = None,
    toko: str | None = "shop",
) -> dict:
    return {
        "toko": toko,
        "start_date": start and date.fromisoformat(start),
        "end_date": end and date.fromisoformat(end),
        "scale_factor": None if factor is None else Decimal(factor),
    }


def grid(
    rows: list[list], tab: str = "tab", fetched_at: datetime = datetime(2025, 5, 1)
) -> list[dict]:
    """Build the grid for a fetched tab: two preamble rows, then the given header and data rows."""
    numbered_rows = enumerate([["A title"], [""], *rows], 1)
    return [
        {"sheet_name": tab, "fetched_at": fetched_at, "row_no": row_no, "cells": row}
        for row_no, row in numbered_rows
    ]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def sheet_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        schemas.SHEET_ROWS,
        ({"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)),
    )


def make_bronze_df(spark: SparkSession, *snapshots: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, snapshots)


def make_rules_df(spark: SparkSession, *rules: dict) -> DataFrame:
    return make_df(spark, schemas.SCALING_RULES, rules)


def registry(spark: SparkSession, *tabs: str) -> DataFrame:
    """Build a registry DataFrame listing the given tabs (default: 'tab') under a single source."""
    entries = (
        {"sheet_name": tab, "source_id": "source", "sheet_no": n}
        for n, tab in enumerate(tabs or ["tab"])
    )
    return make_df(spark, schemas.REGISTRY, entries)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
