"""Row validation: classify raw rows and record the error reason for those sent to quarantine."""

from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    collect_set,
    concat_ws,
    count_if,
    ifnull,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sheetlake.functions import cells
from sheetlake.functions.dates import day_of, parse_timestamp
from sheetlake.functions.numbers import parse_number, total
from sheetlake.functions.text import SPACE, or_empty
from sheetlake.operators.projections import (
    with_columns_evaluated_once,
    with_column_groups,
)
from sheetlake.operators.relational import prefilter_by_hash
from sheetlake.schemas import NUMBER_COLUMNS, PERCENT_COLUMNS, REPORT_COLUMNS

CHECKED_COLUMNS = (*NUMBER_COLUMNS, *PERCENT_COLUMNS)
# Errors are tracked per tab and report date. Rows with an unparsable date are grouped under INVALID_DATE.
TAB_DAY_KEY = ("sheet_name", "source_id", "error_date")
INVALID_DATE = "INVALID_DATE"

_VALIDATION_COLUMNS = ("report_ts", "corrupt_mask", "outcome")


def has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def mask_bit(name: str) -> int:
    """Return the bit for a checked column. Column sets are bitmasks, which aggregate cheaply with `bit_or`."""
    return 1 << CHECKED_COLUMNS.index(name)


def in_mask(mask: str, name: str) -> Column:
    return col(mask).bitwiseAND(mask_bit(name)) != 0


@cache
def names_in_mask(mask: str) -> Column:
    """Decode a bitmask column into an array of column names, in report order."""
    return array_compact(
        array(*(when(in_mask(mask, name), name) for name in CHECKED_COLUMNS))
    )


@cache
def _corrupt_mask() -> Column:
    def bit_if_corrupt(name: str) -> Column:
        is_corrupt = (
            cells.is_corrupt_number
            if name in NUMBER_COLUMNS
            else cells.is_corrupt_percent
        )
        return when(is_corrupt(col(name)), mask_bit(name)).otherwise(0)

    return reduce(add, map(bit_if_corrupt, CHECKED_COLUMNS))


@cache
def _emptiness_checks() -> dict[str, Column]:
    return {
        "has_key": or_empty("id_campaign").rlike(f"[^{SPACE}]"),
        "is_blank": cells.are_blank(*map(col, REPORT_COLUMNS)),
    }


@cache
def _cell_checks() -> dict[str, Column]:
    return {
        "report_ts": parse_timestamp(col("tanggal")),
        "corrupt_mask": _corrupt_mask(),
    }


def with_report_ts(rows: DataFrame) -> DataFrame:
    """Parse only the report date, so that raw rows can be filtered by date before `validate_rows`."""
    return (
        rows
        if "report_ts" in rows.columns
        else with_columns_evaluated_once(rows, report_ts=_cell_checks()["report_ts"])
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Validate each raw row independently, leaving its values unchanged and adding these columns:

    - `outcome`: 'no_key' without a campaign id, 'blank' if all cells are blank, 'error', or 'valid'
    - `error_reason`: for errors, 'numeric_mixed', 'date_unparsable' or both, joined by '|'
    - `report_ts`: the parsed report date
    - `corrupt_mask`: a bitmask of the number and percent columns with a corrupt value

    A blank row has no date, so the blank check runs last, only to distinguish it from an error. Queries for
    valid rows can then skip that check and prune the label columns it reads. An existing `report_ts` from
    `with_report_ts` is reused.
    """
    checks = {
        name: check
        for name, check in _cell_checks().items()
        if name not in rows.columns
    }
    has_key = col("has_key")
    is_blank = col("is_blank")
    is_corrupt = col("corrupt_mask") != 0
    has_date_error = col("report_ts").isNull()
    outcome = (
        when(~has_key, "no_key")
        .when(is_corrupt | has_date_error, when(is_blank, "blank").otherwise("error"))
        .otherwise("valid")
    )
    reason = concat_ws(
        "|", when(is_corrupt, "numeric_mixed"), when(has_date_error, "date_unparsable")
    )
    result_columns = {
        "outcome": outcome,
        "error_reason": when(
            has_key & (is_corrupt | has_date_error) & ~is_blank, reason
        ),
    }
    return (
        with_columns_evaluated_once(rows.withColumns(_emptiness_checks()), **checks)
        .withColumns(result_columns)
        .drop(*_emptiness_checks())
    )


@cache
def _cleaned_cells() -> dict[str, Column]:
    numbers = {name: ifnull(parse_number(col(name)), lit(0)) for name in NUMBER_COLUMNS}
    return {"tanggal": col("report_ts"), **numbers}


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with the report date and numbers parsed. Empty numeric cells default to 0."""
    cleaned_df = with_column_groups(
        validated_df.filter(has_outcome("valid")), _cleaned_cells()
    )
    return cleaned_df.drop(*_VALIDATION_COLUMNS, "error_reason")


def error_rows(validated_df: DataFrame) -> DataFrame:
    """Return the error rows with their raw values and `error_reason`."""
    return validated_df.filter(has_outcome("error")).drop(*_VALIDATION_COLUMNS)


def corrupt_cells(rows: DataFrame) -> DataFrame:
    """Return one row per corrupt cell in any input row, with its `problem`: 'forbidden_character' or 'no_number'."""
    corrupt_df = with_columns_evaluated_once(rows, corrupt_mask=_corrupt_mask()).filter(
        "corrupt_mask != 0"
    )
    cell_structs = array(
        *(
            struct(
                lit(name).alias("column_name"),
                col(name).alias("cell"),
                in_mask("corrupt_mask", name).alias("corrupt"),
            )
            for name in CHECKED_COLUMNS
        )
    )
    is_malformed_number = col("column_name").isin(
        *NUMBER_COLUMNS
    ) & cells.has_only_number_characters(col("cell"))
    problem = when(is_malformed_number, "no_number").otherwise("forbidden_character")
    return (
        corrupt_df.select("row_id", "sheet_name", inline(cell_structs))
        .filter("corrupt")
        .select("row_id", "column_name", "sheet_name", "cell", problem.alias("problem"))
    )


def day_label(report_date: Column) -> Column:
    """Format a report date for the error manifest, using `INVALID_DATE` for null."""
    return ifnull(report_date.cast("string"), lit(INVALID_DATE))


def tab_days(validated_df: DataFrame) -> DataFrame:
    """Aggregate validation results per tab and report date, ignoring rows without a campaign id.

    The validation report, the error manifest, recovery and the next watermarks are all derived from this
    aggregate, so none of them rescans the raw rows.
    """
    keyed_df = validated_df.filter(~has_outcome("no_key"))
    day_stats = keyed_df.groupBy(
        "sheet_name", "source_id", day_of("report_ts").alias("report_date")
    ).agg(
        count_if(has_outcome("valid")).alias("n_valid"),
        count_if(has_outcome("error")).alias("n_error"),
        count_if(has_outcome("blank")).alias("n_blank"),
        bit_or("corrupt_mask").alias("corrupt_mask"),
        bit_or(when(has_outcome("error"), col("corrupt_mask")).otherwise(0)).alias(
            "error_mask"
        ),
        F.max(when(has_outcome("valid"), col("report_ts"))).alias("newest_valid_ts"),
    )
    return day_stats.withColumn("error_date", day_label(col("report_date")))


def filter_error_day_rows(rows: DataFrame, day_stats: DataFrame) -> DataFrame:
    """Keep raw rows whose `tab_days` entry has an error, without shuffling them. May include false positives."""
    day_hash = xxhash64("sheet_name", "source_id", "report_date")
    hashed_df = (
        with_report_ts(rows)
        .withColumn("report_date", day_of("report_ts"))
        .withColumn("day_hash", day_hash)
    )
    error_day_hashes = day_stats.filter("n_error > 0").select(
        day_hash.alias("day_hash")
    )
    return prefilter_by_hash(hashed_df, error_day_hashes, "day_hash").drop(
        "report_date", "day_hash"
    )


def error_groups(day_stats: DataFrame) -> DataFrame:
    """Return the tab days that have errors, with their error row count and corrupt columns."""
    return day_stats.filter("n_error > 0").select(
        *TAB_DAY_KEY,
        col("n_error").alias("n_rows"),
        names_in_mask("error_mask").alias("own_columns"),
    )


def validation_report(day_stats: DataFrame) -> DataFrame:
    """Return a single-row summary of pass and fail counts and the columns and dates with corrupt cells."""
    affected_date = when(col("corrupt_mask") != 0, col("report_date"))
    date_error_count = when(
        col("report_date").isNull(), col("n_error") + col("n_blank")
    )
    totals = day_stats.agg(
        total("n_valid").alias("n_valid_rows"),
        total("n_error").alias("n_bad_rows"),
        total("n_blank").alias("n_blank_rows"),
        total(date_error_count).alias("n_date_errors"),
        (total("n_error") > 0).alias("has_errors"),
        bit_or("corrupt_mask").alias("affected_columns"),
        sort_array(collect_set(affected_date))
        .cast("array<string>")
        .alias("affected_dates"),
        F.min(affected_date).alias("first_affected_date"),
        F.max(affected_date).alias("last_affected_date"),
    )
    return totals.withColumn("affected_columns", names_in_mask("affected_columns"))
