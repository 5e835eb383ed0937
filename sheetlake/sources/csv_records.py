"""Read CSV files as numbered records with any number of columns.

Spark's CSV source is unsuitable: it skips empty lines, which shifts the header, needs the column count in
advance, and reads each multiline file in a single task. Instead, files are read as text lines, in blocks
processed in parallel. A line ends a record unless it ends inside quotes. That depends on whether its block
starts inside quotes, so both start states are evaluated, then resolved using one summary row per block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    ifnull,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)

from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import ScratchSpace

# Quoting follows RFC 4180. A quote that does not begin a cell is treated as a literal character.
_QUOTED = '(?:[^"]++|"")*+'
_CLOSED_CELL = f'(?:"{_QUOTED}"|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"

_BLOCK_KEY = ("file", "block")


def read_records(spark: SparkSession, folder: str, scratch: ScratchSpace) -> DataFrame:
    """Read a folder's UTF-8 `*.csv` files as (`file`, `row_no`, `cells`). An empty line yields one empty cell."""
    lines_df = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    lines_df = scratch.keep(_count_records_within_blocks(lines_df))
    start_state = col("begins_open")
    row_no = (
        col("records_before")
        + col("n_ended")[start_state]
        + col("ends_open")[start_state]
    )
    record_lines = sort_array(collect_list(struct("block", "line", "value")))["value"]
    records_df = (
        lookup_join(lines_df, _block_start_states(lines_df), _BLOCK_KEY, "inner")
        .groupBy("file", row_no.alias("row_no"))
        .agg(array_join(record_lines, "\n").alias("record"))
    )
    # Spark percent-encodes file names but leaves '+' as is. Escape it so it is not decoded as a space.
    file_name = url_decode(replace("file", lit("+"), lit("%2B")))
    return records_df.select(
        file_name.alias("file"), "row_no", _parse_cells(col("record")).alias("cells")
    )


def _count_records_within_blocks(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state (`ends_open`) and running record count (`n_ended`) for both block start states."""
    block_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_end_states = (
        ~concat(lit(prefix), "value").rlike(_CLOSED_LINE) for prefix in ("", '"')
    )
    n_ended = (
        count_if(col("ends_open")[start_state] == 0).over(block_window)
        for start_state in (0, 1)
    )
    return (
        lines_df.withColumn("ends_open", array(*line_end_states).cast("array<int>"))
        .withColumn(
            "ends_open",
            array(
                *(_ends_in_quotes(block_window, start_state) for start_state in (0, 1))
            ),
        )
        .withColumn("n_ended", array(*n_ended))
    )


def _block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (`begins_open`) and record offset in its file (`records_before`)."""
    last_line = max_by(struct("ends_open", "n_ended"), "line")
    blocks_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(last_line.alias("last"))
        .select(*_BLOCK_KEY, "last.*")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offset = ifnull(
        F.sum(col("n_ended")[col("begins_open")]).over(preceding_window), lit(0)
    )
    resolved_df = blocks_df.withColumn(
        "begins_open", _ends_in_quotes(preceding_window, 0)
    )
    return resolved_df.select(
        *_BLOCK_KEY, "begins_open", record_offset.alias("records_before")
    )


def _ends_in_quotes(window: WindowSpec, start_state: int) -> Column:
    """Return 1 if the window's lines or blocks end inside quotes, given each one's `ends_open` per start state.

    Each line or block toggles the quote state, preserves it, or resets it to a fixed value. Only the last
    reset and the toggles after it affect the result.
    """
    end_if_unquoted = col("ends_open")[0]
    end_if_quoted = col("ends_open")[1]
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    n_toggles = count_if(end_if_unquoted > end_if_quoted)
    reset_value = when(
        end_if_unquoted == end_if_quoted,
        end_if_unquoted + n_toggles.over(running_window),
    )
    last_reset = ifnull(
        last(reset_value, ignorenulls=True).over(window), lit(start_state)
    )
    return ((last_reset + n_toggles.over(window)) % 2).cast("int")


def _parse_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(cell, rf'(?s)"({_QUOTED})"?(.*)', group) for group in (1, 2)
        )
        return when(
            cell.startswith('"'),
            concat(replace(quoted_text, lit('""'), lit('"')), suffix),
        ).otherwise(cell)

    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED})?[^,]*+)'), 1
    )
    return transform(raw_cells, unquote)
