"""Parse manually entered dates. All timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from sheetlake.functions.text import PADDING

# Epoch for spreadsheet serial dates. Serials above LAST_SERIAL would overflow nanosecond timestamps in
# downstream tools, which is also why years are limited to 1678 through 2261.
SERIAL_EPOCH = date(1899, 12, 30)
LAST_SERIAL = 106_751

_YEAR = "(167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_TWO_PARTS = "([0-9]{1,2})[-./]([0-9]{1,2})"

# Supported formats as (regex, replacement) pairs that produce an ISO string.
_DATE_FORMATS = (
    (f"{_TWO_PARTS}[-./]{_YEAR}", "$3-$2-$1"),
    (f"{_YEAR}[-./]{_TWO_PARTS}", "$1-$2-$3"),
    (f"{_TWO_PARTS}[-./]([0-5][0-9]|6[0-8])", "20$3-$2-$1"),
    (
        f"{_YEAR}(-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}})?)",
        "$1$2",
    ),
    (f"{_TWO_PARTS}[-./](69|[7-9][0-9])", "19$3-$2-$1"),
)
_MONTH_FIRST = (f"([0-9]{{1,2}})[-./](1[3-9]|[23][0-9])[-./]{_YEAR}", "$3-$1-$2")


def parse_timestamp(cell: Column, *, month_first: bool = False) -> Column:
    """Parse year/month/day, day/month/year, a spreadsheet serial date or an ISO timestamp.

    Each cell is parsed independently; other formats and invalid dates return null. `month_first` also
    accepts dates like '12/31/2024', which cannot be parsed day first.
    """
    serial_pattern = _anchor_pattern("([0-9]{3,6})")
    serial = regexp_extract(cell, serial_pattern, 1).try_cast("int")
    serial_date = when(serial <= LAST_SERIAL, date_add(lit(SERIAL_EPOCH), serial))
    iso_text = when(cell.rlike(serial_pattern), serial_date.cast("string"))
    for date_pattern, replacement in (
        (_MONTH_FIRST, *_DATE_FORMATS) if month_first else _DATE_FORMATS
    ):
        pattern = _anchor_pattern(date_pattern)
        iso_text = iso_text.when(
            cell.rlike(pattern), regexp_replace(cell, pattern, replacement)
        )
    return iso_text.try_cast("timestamp_ntz")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{PADDING}{pattern}{PADDING}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def day_of(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timezone-naive timestamp literal. Plain `lit` would interpret the value in the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
