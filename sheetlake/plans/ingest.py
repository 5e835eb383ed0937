"""Jobs that ingest fetched grids into tables with named columns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
)

from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.operators.grids import (
    METADATA_COLUMNS,
    align_columns,
    non_empty_layouts,
    unique_column_names,
    rows_per_tab,
    stack_rows,
)
from sheetlake.schemas import STACKED_ROWS
from sheetlake.sources import files
from sheetlake.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

# Suffix for sheet columns named like a metadata column. Column names never contain '-', so it cannot collide.
_CELL_SUFFIX = "-cell"


def ingest_grids(grids: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Write the stacked rows of all registered grids to a new folder and read them back.

    Rows are written to `rows` and per-tab row counts to `rows_per_tab`.
    """
    stack_rows(grids, registry).select(*STACKED_ROWS.names).write.parquet(
        f"{folder}/rows"
    )
    ingested_rows = grids.sparkSession.read.schema(STACKED_ROWS).parquet(
        f"{folder}/rows"
    )
    rows_per_tab(ingested_rows).write.json(f"{folder}/rows_per_tab")
    log.info("The rows read per tab are listed in %s/rows_per_tab.", folder)
    return ingested_rows


def append_with_all_columns(grids: DataFrame, registry: DataFrame, path: str) -> None:
    """Append each fetch to a table, oldest first, with a schema derived from all of that fetch's headers."""
    layouts = non_empty_layouts(grids, registry)
    column_names = layouts.select(
        "fetched_at", explode_outer(unique_column_names()).alias("name")
    )
    fetch_schemas = (
        column_names.groupBy("fetched_at")
        .agg(sort_array(collect_set("name")))
        .collect()
    )
    with ScratchSpace(grids.sparkSession) as scratch:
        # Parquet has no predicate pushdown for TIMESTAMP_NTZ, so each fetch would otherwise need a full scan.
        fetches = scratch.keep(grids, "fetched_at")
        for fetched_at, columns in sorted(fetch_schemas):
            fetch_filter = col("fetched_at") == timestamp_ntz_literal(fetched_at)
            rows = align_columns(
                fetches.filter(fetch_filter), layouts.filter(fetch_filter), columns
            )
            output_columns = (
                name + _CELL_SUFFIX if name in METADATA_COLUMNS else name
                for name in columns
            )
            rows.toDF(*METADATA_COLUMNS, *output_columns).write.mode("append").parquet(
                path
            )


def read_with_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read all appended fetches with schema merging. Columns missing from a fetch are null."""
    if not files.exists(spark, path):
        return files.no_rows(spark, STACKED_ROWS)
    return spark.read.parquet(path, mergeSchema=True)


def column_completeness(df: DataFrame) -> DataFrame:
    """Count null, empty and filled cells per fetch and sheet column in the output of `read_with_all_columns`."""
    # User-entered headers may contain any character, so alias the columns by position.
    aliases = [
        name if name in METADATA_COLUMNS else f"cell_{position}"
        for position, name in enumerate(df.columns)
    ]
    counts = array(
        *(
            struct(
                lit(name.removesuffix(_CELL_SUFFIX)),
                count(alias),
                count_if(col(alias) == ""),
            )
            for name, alias in zip(df.columns, aliases)
            if name not in METADATA_COLUMNS
        )
    ).cast("array<struct<column_name: string, n_present: bigint, n_empty: bigint>>")
    fetch_stats = (
        df.toDF(*aliases)
        .groupBy("fetched_at")
        .agg(count("*").alias("n_rows"), counts.alias("tallies"))
    )
    return fetch_stats.select("fetched_at", "n_rows", inline("tallies")).selectExpr(
        "fetched_at",
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_null",
        "n_empty",
        "n_present - n_empty AS n_filled",
    )
