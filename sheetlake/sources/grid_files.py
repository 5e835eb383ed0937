"""Tabs as CSV files, read as all-text grids: (sheet_name, fetched_at, row_no, cells).

Two layouts are read. Downloads are what a spreadsheet saves: one `<tab>.csv` per tab. Exports are
written here. A file whose cells hold line breaks cannot be split, so exports cut each tab into pages,
`tab=<label>/page=<n>/`, and a tab of any length is written and read by many tasks.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    left,
    lit,
    md5,
    regexp_replace,
    size,
    when,
)

from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import build_schema
from sheetlake.sources import files
from sheetlake.sources.csv_records import read_records
from sheetlake.sources.scratch import ScratchSpace

ROWS_PER_PAGE = 100_000

# RFC 4180 quoting, with whitespace preserved.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_grids(
    grids_df: DataFrame, folder: str, rows_per_page: int = ROWS_PER_PAGE
) -> None:
    """Write one grid per tab as CSV, with the row number as the first field of each record.

    Empty strings are written as "" and nulls as unquoted empty fields, so they can be distinguished on read.
    """
    width = max(grids_df.agg(F.max(size("cells"))).first()[0] or 0, 1)
    records_df = grids_df.select(
        _tab_folder_name().alias("tab"),
        floor((col("row_no") - 1) / rows_per_page).alias("page"),
        "row_no",
        *(
            get("cells", index).alias(name)
            for index, name in enumerate(_cell_names(width))
        ),
    )
    pages_df = records_df.hint("rebalance", "tab", "page").sortWithinPartitions(
        "tab", "page", "row_no"
    )
    pages_df.write.partitionBy("tab", "page").options(**_DIALECT).csv(
        folder, emptyValue='""', lineSep="\n"
    )
    files.create_json(grids_df.sparkSession, f"{folder}/_export.json", {"width": width})


def read_exported_grids(
    spark: SparkSession, folder: str, tabs_df: DataFrame, fetched_at: datetime
) -> DataFrame:
    """Read the exported grids for the tabs listed in `tabs_df`, usually the registry."""
    cell_columns = _cell_names(
        files.read_json(spark, f"{folder}/_export.json")["width"]
    )
    reader = spark.read.schema(
        build_schema(["row_no", *cell_columns, "tab", "page"])
    ).options(**_DIALECT)
    # Use a nullValue that matches no cell, so only unquoted empty fields become null and "" stays an empty string.
    records_df = reader.csv(
        folder, multiLine=True, nullValue=uuid.uuid4().hex, lineSep="\n"
    )
    labels_df = tabs_df.select("sheet_name", _tab_folder_name().alias("tab"))
    return records_df.join(labels_df, "tab").select(
        "sheet_name",
        timestamp_ntz_literal(fetched_at).alias("fetched_at"),
        col("row_no").cast("bigint"),
        array(*cell_columns).alias("cells"),
    )


def read_downloaded_grids(
    spark: SparkSession,
    folder: str,
    tabs_df: DataFrame,
    fetched_at: datetime,
    scratch: ScratchSpace,
) -> DataFrame:
    """Read a folder of `<tab>.csv` files of any width and length, keeping every record, including blank lines.

    A tab listed in `tabs_df`, usually the registry, may also be saved under its `file_stem`. The result is
    only valid until the scratch space is closed.
    """
    records_df = read_records(spark, folder, scratch).withColumn(
        "stem", regexp_replace("file", r"\.csv\z", "")
    )
    renamed_tabs_df = tabs_df.select("sheet_name", file_stem().alias("stem")).filter(
        "stem != sheet_name"
    )
    return lookup_join(records_df, renamed_tabs_df, ["stem"]).select(
        coalesce("sheet_name", "stem").alias("sheet_name"),
        timestamp_ntz_literal(fetched_at).alias("fetched_at"),
        "row_no",
        "cells",
    )


def file_stem() -> Column:
    """Return a portable file stem that Spark does not treat as hidden, using the tab name where possible."""
    is_safe_name = col("sheet_name").rlike(r"\A[A-Za-z0-9][\w .-]{0,99}\z")
    return when(is_safe_name, col("sheet_name")).otherwise(
        concat(lit("tab-"), _tab_folder_name())
    )


def _cell_names(width: int) -> list[str]:
    return [f"cell_{position}" for position in range(1, width + 1)]


def _tab_folder_name() -> Column:
    """Return a readable, unique and filesystem-safe folder name for a tab."""
    slug = left(regexp_replace("sheet_name", r"\W+", "_"), lit(40))
    return concat_ws("-", slug, md5("sheet_name"))
