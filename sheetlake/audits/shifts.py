"""Propose repairs for invalid rows whose cells have shifted into the wrong columns.

Deleting or inserting cells in a sheet shifts the rest of the row. The row keeps the expected sequence of
cell types (dates, identifiers, text, numbers and percentages), offset from some column onward. Each distinct
type pattern is tested against every possible shift. Ties are broken by metric consistency checks: the row's
rates must match those computed from its counts and amounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    col,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from sheetlake.functions.cells import has_content
from sheetlake.functions.numbers import parse_any_percent, parse_number, ratio
from sheetlake.functions.text import PADDING, SPACE
from sheetlake.operators.projections import with_column_groups
from sheetlake.operators.relational import first_per_key, lookup_join
from sheetlake.operators.validation import error_rows, validate_rows
from sheetlake.schemas import (
    COUNT_COLUMN_MAP,
    DATE_COLUMNS,
    MONEY_COLUMN_MAP,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
    REPORT_COLUMNS,
)
from sheetlake.sources.scratch import materialize

_N_REPORT_COLUMNS = len(REPORT_COLUMNS)

# Patterns for inferring the type of a non-empty cell. The first match is used, with 'text' as the fallback.
_CELL_TYPE_PATTERNS = {
    "percent": rf"[0-9.,\-{SPACE}]++%",
    "id": "[A-Za-z_-]*+[0-9]{13,}+",
    "date": "[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{1,4}(?:[ T][0-9:]++)?",
    "comma decimal": "[0-9]++,[0-9]{1,2}",
    "dot decimal": r"[0-9]++\.[0-9]{1,2}",
    "number": rf"(?:Rp)?[0-9.,\-{SPACE}]++",
}
# Allowed cell types for each non-text column.
_EXPECTED_CELL_TYPES = {
    **dict.fromkeys(DATE_COLUMNS, ["date", "number"]),
    **dict.fromkeys(("id_campaign", "id_produk", "id_video"), ["id", "number"]),
    **dict.fromkeys(MONEY_COLUMN_MAP, ["number", "comma decimal"]),
    **dict.fromkeys(COUNT_COLUMN_MAP, ["number"]),
    **dict.fromkeys(PERCENT_COLUMNS, ["percent"]),
    "roi": ["comma decimal", "dot decimal"],
}


def propose_realignments(triaged: DataFrame) -> DataFrame:
    """Return one proposal with realigned report cells for each invalid row that appears shifted.

    - `shift`, `first_column`: the offset (positive to the right) and the column where the shift starts
    - `discarded_cells`: the cells dropped by the proposal; cells lost in the original shift become null in the row
    - `checks_passed`, `checks_failed`: the number of metric consistency checks the proposal passes and fails
    - `remaining_error`: the reason the proposed row would still be quarantined, or null if it is valid
    """
    id_cols = ("row_id", "source_id", "sheet_name")
    invalid = error_rows(triaged).select(
        *id_cols, array(*REPORT_COLUMNS).alias("cells")
    )
    invalid = materialize(
        invalid.withColumn("kinds", transform("cells", _infer_cell_type)), "bad-rows"
    )
    shifted = lookup_join(
        invalid,
        _find_best_shifts(invalid.select("kinds").distinct()),
        ["kinds"],
        "inner",
    )

    candidates = shifted.withColumns(
        {"discarded_cells": _discarded_cells("cells"), "cells": _realign_cells("cells")}
    ).selectExpr(
        *id_cols,
        "shift",
        "start",
        "discarded_cells",
        *(f"cells[{i}] AS {name}" for i, name in enumerate(REPORT_COLUMNS)),
    )
    check_counts = {
        "checks_passed": size(F.filter("checks", lambda passed: passed)),
        "checks_failed": size(F.filter("checks", lambda passed: ~passed)),
    }
    checked = with_column_groups(
        candidates, {"checks": _metric_consistency_checks()}, check_counts
    )
    tie_breakers = [F.abs("shift"), desc("start"), "shift"]
    best_candidates = first_per_key(
        checked, ["row_id"], ["checks_failed", desc("checks_passed"), *tie_breakers]
    )
    return validate_rows(best_candidates).select(
        *id_cols,
        "shift",
        element_at(lit(list(REPORT_COLUMNS)), col("start")).alias("first_column"),
        "discarded_cells",
        *check_counts,
        col("error_reason").alias("remaining_error"),
        *REPORT_COLUMNS,
    )


def _infer_cell_type(cell: Column) -> Column:
    cell_type = when(~has_content(cell), None)
    for name, pattern in _CELL_TYPE_PATTERNS.items():
        cell_type = cell_type.when(
            cell.rlike(rf"\A{PADDING}{pattern}{PADDING}\z"), name
        )
    return cell_type.otherwise("text")


def _find_best_shifts(patterns: DataFrame) -> DataFrame:
    """Return the shifts with the fewest errors per type pattern, if they leave under half the original count."""
    shifts = [
        shift for shift in range(1 - _N_REPORT_COLUMNS, _N_REPORT_COLUMNS) if shift
    ]
    candidates = (
        patterns.withColumn("faults_as_typed", _count_type_mismatches(col("kinds")))
        .filter("faults_as_typed > 0")
        .withColumn("shift", explode(lit(shifts)))
        .withColumn(
            "start", explode(sequence(lit(1), _N_REPORT_COLUMNS - F.abs("shift")))
        )
        .withColumn(
            "faults",
            _count_type_mismatches(_realign_cells("kinds"))
            + size(array_compact(_discarded_cells("kinds"))),
        )
        .filter("2 * faults < faults_as_typed")
    )
    min_errors = F.min("faults").over(Window.partitionBy("kinds"))
    return (
        candidates.withColumn("fewest", min_errors)
        .filter("faults = fewest")
        .select("kinds", "shift", "start")
    )


def _count_type_mismatches(cell_types: Column) -> Column:
    expected_types = lit(
        [_EXPECTED_CELL_TYPES.get(column, ["text"]) for column in REPORT_COLUMNS]
    )
    return size(
        F.filter(
            zip_with(expected_types, cell_types, array_contains),
            lambda is_match: ~is_match,
        )
    )


def _realign_cells(array_col: str) -> Column:
    """Realign an array whose elements from position `start` onward are offset by `shift`."""
    start, shift = col("start"), col("shift")
    n_inserted = greatest(shift, lit(0))
    n_deleted = greatest(-shift, lit(0))
    null_cell = lit(None).cast("string")
    parts = (
        F.slice(array_col, 1, start - 1),
        array_repeat(null_cell, n_deleted),
        F.slice(array_col, start + n_inserted, _N_REPORT_COLUMNS),
        array_repeat(null_cell, n_inserted),
    )
    return F.slice(concat(*parts), 1, _N_REPORT_COLUMNS)


def _discarded_cells(array_col: str) -> Column:
    """Return the cells dropped by realignment: inserted cells for a right shift, trailing cells for a left shift."""
    shift = col("shift")
    return F.slice(
        array_col, when(shift > 0, col("start")).otherwise(shift), F.abs(shift)
    )


def _metric_consistency_checks() -> Column:
    """Return an array with one boolean per consistency check, or null for a check with a missing input."""
    metrics = {
        (MONEY_COLUMN_MAP | COUNT_COLUMN_MAP)[name]: parse_number(col(name))
        for name in NUMBER_COLUMNS
    }

    def matches_ratio(
        reported: Column, numerator: str, denominator: str, tolerance: float
    ) -> Column:
        return (
            F.abs(reported - ratio(metrics[numerator], metrics[denominator]))
            <= tolerance
        )

    return array(
        matches_ratio(
            parse_any_percent(col("tingkat_klik_iklan_produk")),
            "clicks",
            "impressions",
            0.001,
        ),
        matches_ratio(
            parse_any_percent(col("rasio_konversi_iklan")),
            "orders_sku",
            "clicks",
            0.001,
        ),
        matches_ratio(
            100 * parse_any_percent(col("roi")), "revenue_gross", "spend", 0.01
        ),
        matches_ratio(metrics["cpo"], "spend", "orders_sku", 1),
        when((metrics["impressions"] > 0) & (metrics["spend"] == 0), False),
    )
