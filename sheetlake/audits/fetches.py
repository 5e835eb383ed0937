"""Audits of tab ingestion status, schema drift and data changes between fetches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_union,
    col,
    count_if,
    every,
    explode,
    expr,
    ifnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    sort_array,
    when,
)

from sheetlake.operators.grids import (
    GRID_KEY,
    HEADER_ROW,
    align_columns,
    non_empty_layouts,
    headers,
    unique_column_names,
)
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import KEY_COLUMNS, NUMBER_COLUMNS, REPORT_COLUMNS


def _fetch_order() -> WindowSpec:
    """Return a per-tab window ordered by fetch time. Applied to one row per fetch, never to data rows."""
    return Window.partitionBy("sheet_name").orderBy("fetched_at")


def ingest_report(grids: DataFrame, registry: DataFrame) -> DataFrame:
    """Report the status, row count, and missing or extra columns of each registered tab's latest fetch."""
    row_counts = grids.groupBy(*GRID_KEY).agg(
        count_if(col("row_no") > HEADER_ROW).alias("n_rows")
    )
    latest = row_counts.groupBy("sheet_name").agg(
        F.max("fetched_at").alias("fetched_at"),
        max_by("n_rows", "fetched_at").alias("n_rows"),
    )
    fetch_metadata = latest.join(
        headers(grids).select(*GRID_KEY, unique_column_names().alias("kept")),
        list(GRID_KEY),
        "left",
    )

    has_header = col("kept").isNotNull()
    expected_columns = lit(list(REPORT_COLUMNS))
    state = (
        when(has_header, "read")
        .when(col("fetched_at").isNull(), "never_fetched")
        .otherwise("no_header")
    )
    return registry.join(fetch_metadata, "sheet_name", "left").select(
        "sheet_name",
        "source_id",
        "fetched_at",
        state.alias("state"),
        when(has_header, col("n_rows")).otherwise(0).alias("n_rows"),
        ifnull(sort_array(array_except(expected_columns, "kept")), array()).alias(
            "missing_columns"
        ),
        ifnull(sort_array(array_except("kept", expected_columns)), array()).alias(
            "extra_columns"
        ),
    )


def header_drift(grids: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved since each tab's previous fetch with a header."""
    header_pairs = headers(grids).select(
        *GRID_KEY, "names", lag("names").over(_fetch_order()).alias("old_names")
    )
    all_names = array_remove(array_union("old_names", "names"), "")
    columns = header_pairs.filter("names != old_names").withColumn(
        "column_name", explode(all_names)
    )

    old_pos, new_pos = (
        nullif(array_position(names_column, col("column_name")), lit(0)).cast("int")
        for names_column in ("old_names", "names")
    )
    change_type = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .when(old_pos != new_pos, "moved")
    )
    return columns.select(
        *GRID_KEY,
        "column_name",
        change_type.alias("change"),
        old_pos.alias("old_position"),
        new_pos.alias("new_position"),
    ).filter(col("change").isNotNull())


def fetch_changes(grids: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the raw keys that were added, removed, edited or unchanged between consecutive fetches of a tab.

    A key is unchanged if its rows form the same multiset of numeric cell tuples. Rows are counted rather than
    joined pairwise, so any number of rows may share a key.
    """
    columns = (*KEY_COLUMNS, *NUMBER_COLUMNS)
    fetches = non_empty_layouts(grids, registry)
    adjacent_fetches = fetches.select(
        *GRID_KEY,
        lag("fetched_at").over(_fetch_order()).alias("previous"),
        lead("fetched_at").over(_fetch_order()).alias("next"),
    )

    # Emit each row twice: as the new side of the diff with the previous fetch, and the old side with the next.
    diff_keys = ("sheet_name", "fetched_at", "previous_fetched_at")
    diff_sides = expr(
        "stack(2, fetched_at, previous, true, next, fetched_at, false)"
        " AS (fetched_at, previous_fetched_at, is_later)"
    )
    rows = lookup_join(
        align_columns(grids, fetches, columns), adjacent_fetches, GRID_KEY
    ).select("sheet_name", *columns, diff_sides)
    row_counts = (
        rows.dropna(subset=diff_keys)
        .groupBy(*diff_keys, *columns)
        .agg(
            count_if(~col("is_later")).alias("before"),
            count_if("is_later").alias("after"),
        )
    )
    change_type = (
        when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(every(col("before") == col("after")), "same")
        .otherwise("edited")
    )
    key_changes = row_counts.groupBy(*diff_keys, *KEY_COLUMNS).agg(
        change_type.alias("change")
    )
    change_types = ("added", "removed", "edited", "same")
    return key_changes.groupBy(*diff_keys).agg(
        *(
            count_if(col("change") == kind).alias(f"{kind}_keys")
            for kind in change_types
        )
    )
