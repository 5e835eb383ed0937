"""Convert raw grids of positional cells into rows with named columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from sheetlake.functions.text import column_name
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import REPORT_COLUMNS
from sheetlake.sources.scratch import materialize

# A grid is one fetch of one tab. Two preamble rows precede its header.
GRID_KEY = ("sheet_name", "fetched_at")
HEADER_ROW = 3
# Lineage columns for a stacked row. sheet_no and row_no define the read order.
METADATA_COLUMNS = (*GRID_KEY, "row_no", "source_id", "sheet_no")


def headers(grids: DataFrame) -> DataFrame:
    """Return each grid's header row, if present, with its raw `cells` and normalized column `names`."""
    header_df = grids.filter(col("row_no") == HEADER_ROW)
    return header_df.select(
        *GRID_KEY, "cells", transform("cells", column_name).alias("names")
    )


def data_rows(grids: DataFrame) -> DataFrame:
    return grids.filter(col("row_no") > HEADER_ROW)


def unique_column_names() -> Column:
    """Return the distinct, non-empty column `names` of a header."""
    return array_remove(array_distinct("names"), "")


def header_names(grids: DataFrame) -> DataFrame:
    """Return one row per header cell with its column name and outcome: 'kept', 'repeated' or 'empty'."""
    cells_df = headers(grids).select(
        *GRID_KEY, "names", posexplode("cells").alias("index", "header")
    )
    name = get("names", col("index"))
    position = col("index") + 1
    outcome = (
        when(name == "", "empty")
        .when(array_position("names", name) < position, "repeated")
        .otherwise("kept")
    )
    return cells_df.select(
        *GRID_KEY,
        position.alias("position"),
        "header",
        name.alias("column_name"),
        outcome.alias("outcome"),
    )


def layouts(grids: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the column `names` and the tab's `source_id` and `sheet_no` for each registered grid with a header."""
    return lookup_join(headers(grids).drop("cells"), registry, ["sheet_name"], "inner")


def align_columns(
    grids: DataFrame, grid_layouts: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Project the data rows of grids that have a layout to `METADATA_COLUMNS` followed by `columns`.

    Each column is read from the cell under the leftmost matching header, or is null if no header matches.
    """
    target_names = lit(list(columns)).cast("array<string>")
    # array_position is 1-based and returns 0 for a missing name; get is 0-based and returns null for -1.
    indexes = transform(
        target_names, lambda name: (array_position("names", name) - 1).cast("int")
    )
    indexed_df = lookup_join(
        data_rows(grids),
        grid_layouts.withColumn("indexes", indexes).drop("names"),
        GRID_KEY,
        "inner",
    )
    cell_exprs = (f"get(cells, indexes[{i}])" for i in range(len(columns)))
    return indexed_df.selectExpr(*METADATA_COLUMNS, *cell_exprs).toDF(
        *METADATA_COLUMNS, *columns
    )


def stack_rows(grids: DataFrame, registry: DataFrame) -> DataFrame:
    """Align the data rows of all registered grids to the report schema, with tab and source metadata.

    A single scan handles any number of tabs and column orders. The layouts are materialized first, so the
    rows are shuffled only if the layouts are actually too large to broadcast.
    """
    return align_columns(grids, materialize(layouts(grids, registry), "layouts"))


def non_empty_layouts(grids: DataFrame, registry: DataFrame) -> DataFrame:
    """Materialize and return the `layouts` of grids that have data rows."""
    non_empty_keys_df = data_rows(grids).select(*GRID_KEY).distinct()
    return materialize(
        layouts(grids, registry).join(non_empty_keys_df, list(GRID_KEY), "left_semi"),
        "layouts",
    )


def select_latest_fetch(grids: DataFrame) -> DataFrame:
    """Return the most recently fetched grid for each tab."""
    latest_fetches_df = grids.groupBy("sheet_name").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return lookup_join(
        grids, materialize(latest_fetches_df, "newest-fetches"), GRID_KEY, "left_semi"
    )


def rows_per_tab(stacked_df: DataFrame) -> DataFrame:
    """Count the stacked rows and contributing fetches for each tab."""
    fetch_counts_df = stacked_df.groupBy(
        "sheet_name", "source_id", "fetched_at"
    ).count()
    return fetch_counts_df.groupBy("sheet_name", "source_id").agg(
        count("*").alias("n_fetches"), F.sum("count").alias("n_rows")
    )
