"""Parsers for manually entered numbers and rates, and exact decimal arithmetic on amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_string,
    ifnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from sheetlake.functions.text import SPACE
from sheetlake.schemas import AMOUNT_TYPE

# Matches text with at least one digit, at most one comma and at most 18 significant digits before it.
PARSEABLE_NUMBER = (
    r"\A(?=[^0-9]*+[0-9])[^1-9,]*+(?:[0-9][^0-9,]*+){0,18}+(?:,[^,]*+)?\z"
)
MINUS_BEFORE_DIGITS = r"\A[^0-9-]*+-[^0-9]*+[0-9]"
# Stricter than Spark's cast to double, which also accepts 'NaN', '1e3' and '1.5d'.
_SIGNED_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_number(cell: Column, *, signed: bool = False) -> Column:
    """Parse an amount or count with dot thousands separators and a decimal comma: 'Rp 1.234,56' becomes 1234.56.

    All characters except digits and the comma are ignored, including a minus sign unless `signed` is set.
    Returns null for input with no digits or multiple commas, and for values >= 10^18 to avoid bigint overflow.
    """
    in_range = when((octet_length(cell) <= 18) | cell.rlike(PARSEABLE_NUMBER), cell)
    digits = nullif(
        replace(regexp_replace(in_range, "[^0-9,]", ""), lit(","), lit(".")), lit("")
    )
    if signed:
        digits = concat(
            when(cell.rlike(MINUS_BEFORE_DIGITS), "-").otherwise(""), digits
        )
    return digits.try_cast(AMOUNT_TYPE)


def parse_plain_ratio(cell: Column) -> Column:
    """Parse a return on spend such as '3.45'. Commas are dropped, so '3,45' becomes 345."""
    return _as_double(regexp_replace(cell, "[^0-9.-]", ""))


def parse_dot_percent(cell: Column) -> Column:
    """Parse a percentage with a decimal point into a fraction: '1.5%' becomes 0.015, but '1,5%' becomes null."""
    return _as_double(regexp_replace(cell, f"[%{SPACE}]", "")) / 100


def parse_any_percent(cell: Column) -> Column:
    """Parse a percentage with a decimal point or comma into a fraction: '1.5%' and '1,5%' both become 0.015."""
    return (
        _as_double(replace(regexp_replace(cell, "[^0-9,.-]", ""), lit(","), lit(".")))
        / 100
    )


def _as_double(text: Column) -> Column:
    return nullif(regexp_extract(text, _SIGNED_DECIMAL, 0), lit("")).try_cast("double")


def round_half_even(amount: Column | str) -> Column:
    """Round to a bigint using half-even (banker's) rounding: 2.5 becomes 2."""
    return bround(amount).cast("bigint")


def divide_amount(amount: Column, factor: Column) -> Column:
    """Compute `amount / factor`, rounded half up to nine decimals and exact over the full range of both types.

    Dividing a decimal(38,9) directly would reduce the scale to six. Instead, the integer part of the quotient
    is computed first, and the remainder, which has a narrower type, is divided separately. The fractional part
    is truncated to ten decimals to avoid double rounding.
    """
    amount = amount.cast(AMOUNT_TYPE)
    remainder = amount % factor
    integer_part = ((amount - remainder) / factor).cast("decimal(28,0)")
    truncation_residual = remainder % (factor * lit(Decimal("0.0000000001")))
    fractional_part = ((remainder - truncation_residual) / factor).cast("decimal(10,9)")
    return when(factor == 1, amount).when(factor != 0, integer_part + fractional_part)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def total(col: Column | str) -> Column:
    """Return the exact sum of a column, treating nulls as 0."""
    return ifnull(F.sum(col), lit(0))


def totals_of(*col_names: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def amount_text(amount: Column) -> Column:
    """Format a decimal(38,9) in plain notation without trailing fractional zeros: '1200', '0.5', '0'."""
    return regexp_extract(amount.try_cast("string"), r"\A-?[0-9]+(?:\.[0-9]*[1-9])?", 0)


def double_text(value: Column) -> Column:
    """Format a double of any magnitude as the shortest plain decimal string, rounded half up to nine decimals."""
    overflow_fallback = when(value.isNotNull(), format_string("%.0f", value))
    return ifnull(amount_text(value.try_cast(AMOUNT_TYPE)), overflow_fallback)
