"""Validation checks for raw cell values. Each costs one regex match."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join

from sheetlake.functions.numbers import PARSEABLE_NUMBER
from sheetlake.functions.text import PADDING, SPACE, or_empty

# Case-insensitive markers for missing values and blank rows, respectively.
NO_CONTENT_MARKERS = ("", "-", "nan", "none", "n/a")
BLANK_MARKERS = ("", "-", "nan", "none", "nat")

# Characters allowed in numeric and percentage cells.
_NUMBER_CHARACTERS = rf"\A[0-9.,Rp#\-{SPACE}]*+\z"
_PERCENT_CHARACTERS = rf"\A[0-9.,%#\-{SPACE}]*+\z"


def _marker_pattern(markers: tuple[str, ...]) -> str:
    return rf"{PADDING}(?i:{'|'.join(markers)}){PADDING}"


_NO_CONTENT = rf"\A{_marker_pattern(NO_CONTENT_MARKERS)}\z"
# Fast path: the most common valid number format is tried first because it is cheap to match.
_COMMON_NUMBER = r"[Rp \xa0]*[0-9][0-9.]{0,17}+(?:,[0-9]*)?\z"
_VALID_NUMBER = (
    rf"\A(?:{_COMMON_NUMBER}|{_NO_CONTENT}|(?={_NUMBER_CHARACTERS}){PARSEABLE_NUMBER})"
)
_VALID_PERCENT = rf"\A(?:{_PERCENT_CHARACTERS}|{_NO_CONTENT})"


def are_blank(first: Column, *others: Column) -> Column:
    """Check whether every cell is null or a blank marker. Short-circuits if the first cell is not blank."""
    blank = _marker_pattern(BLANK_MARKERS)
    # The pattern requires an exact delimiter count, so a '|' inside a cell cannot be mistaken for a delimiter.
    joined = array_join(array(first, *others), "|", "")
    return or_empty(first).rlike(rf"\A{blank}\z") & joined.rlike(
        rf"\A{blank}(?:\|{blank}){{{len(others)}}}\z"
    )


def has_content(cell: Column) -> Column:
    return cell.isNotNull() & ~cell.rlike(_NO_CONTENT)


def has_only_number_characters(cell: Column) -> Column:
    return cell.rlike(_NUMBER_CHARACTERS)


def is_corrupt_number(cell: Column) -> Column:
    """Check whether a non-empty cell has an invalid character ('5%') or no parseable number ('######')."""
    return cell.isNotNull() & ~cell.rlike(_VALID_NUMBER)


def is_corrupt_percent(cell: Column) -> Column:
    """Check whether a non-empty cell has characters not allowed in a percentage, as in 'IDR' or 'Rp5'."""
    return cell.isNotNull() & ~cell.rlike(_VALID_PERCENT)
