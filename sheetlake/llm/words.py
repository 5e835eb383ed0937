"""Word tokenization and spaced-seed hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.arrays import indexes

# In Java regexes, whitespace is the space and the ASCII control characters from tab to carriage return.
NON_WHITESPACE_PATTERN = r"\S+"


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of the word pattern, or an empty array for null text."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Percent-encoding preserves other letters and is much faster than `translate`."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(url_decode(lower(url_encode(text))))


def extract_spaced_seeds(texts_df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return one row per `position` in the `words` array and `mask_no`, with the selected words hashed as `seed`.

    A mask such as "1101" selects the words at its 1s and skips the rest. The seed is null where the mask extends
    past the end of the array. A text's exploded rows share its array only within one whole-stage codegen stage,
    so drop `words` before a shuffle or a higher-order function.
    """
    words = col("words")
    position = col("position")

    def compute_seed(mask: str) -> Column:
        selected_words = (
            words[position + offset] for offset, bit in enumerate(mask) if bit == "1"
        )
        return when(
            position + len(mask) <= size(words),
            xxhash64(lit(int(mask, 2)), *selected_words),
        )

    positions_df = texts_df.withColumn(
        "position", explode(indexes(size(words) - min(map(len, masks)) + 1))
    )
    return positions_df.select(
        "*", posexplode(array(*map(compute_seed, masks))).alias("mask_no", "seed")
    )
