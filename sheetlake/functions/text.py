"""Trimming, case folding and header normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    ifnull,
    lit,
    lower,
    substring,
    translate,
    upper,
    when,
)

# The characters with the Unicode White_Space property. Spark's plain `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex equivalents: SPACE matches one of these characters, PADDING matches zero or more.
SPACE = r"\p{IsWhite_Space}"
PADDING = rf"{SPACE}*+"

# Placeholders that sheet owners enter when an ID does not apply, such as on product cards.
PLACEHOLDER_IDS = ("", "-", "N/A")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a list of characters is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    text = col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def canonical(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and uppercasing it. Nulls are preserved."""
    return upper(trimmed(text))


def or_empty(text: Column | str) -> Column:
    return ifnull(text, lit(""))


def is_valid_id(col_name: str) -> Column:
    """Check that a normalized identifier is neither null nor a placeholder."""
    return col(col_name).isNotNull() & ~col(col_name).isin(*PLACEHOLDER_IDS)


def column_name(header: Column | str) -> Column:
    """A typed header as a column name: 'Pesanan (SKU)' is 'pesanan_sku' and '(%)' is ''."""
    return translate(lower(or_empty(trimmed(header))), " .()%/-", "_")
