"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single projection of built-in expressions, with no shuffle or Python UDFs.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    char,
    flatten,
    get,
    ifnull,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.arrays import indexes, let, running_sums


class SecretPattern(NamedTuple):
    """Regex for a known secret format. The full match is reported if `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


class CharacterClass(NamedTuple):
    """Entropy detector for runs of characters from `alphabet`.

    A run is reported if any `window` consecutive characters have at least `min_bits` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, min_length=6, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 20, 3.0),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.1),
)
# Known false positives of the entropy detectors.
ALLOWLIST_PATTERNS = (
    r"(?i)example|sample|dummy|placeholder|changeme|x{8}",  # placeholders
    r"(?i)abcdefgh|01234567|qwertyui",  # alphabets and keyboard rows
    r"^[0-9]+$",  # plain numbers
    r"^[A-Z/_-]+$",  # constant names
    r"^(?!.*[A-Z]{2})[A-Za-z/_-]+$",  # words, paths and camel-case names
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
)

# Sums of n log n use fixed point (multiples of 2 ** -32) so rounding errors cannot accumulate over a long run.
_FIXED_POINT_SCALE = 2**32
# Each count is stored as one character, and Spark's `char` only supports codes up to 255.
_MAX_WINDOW = 255
_WINDOW_BATCH_SIZE = 1024


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Scan each document and return `doc_id` and `secrets`, an array of (kind, start, end, entropy).

    Each pattern reports its leftmost non-overlapping matches, excluding those below its minimum length. Each
    character class reports runs that contain a high-entropy window, unless they contain an `allowlist` match.
    Pattern matches ignore the allowlist and have null entropy. Secrets are sorted by start offset, with ties
    broken by detector order. The secret values themselves are never returned.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text has no
    secrets, and text is never truncated. Empty input returns no rows; extra columns are ignored.
    """
    text = or_empty("text")
    findings = [_find_pattern_spans(text, p) for p in patterns] + [
        _find_high_entropy_spans(text, c, allowlist) for c in char_classes
    ]
    kinds = lit([detector.kind for detector in (*patterns, *char_classes)])

    def add_sort_keys(spans: Column, kind_idx: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"], kind_idx.alias("kind_no"), span.alias("span")
            ),
        )

    def build_finding(entry: Column) -> Column:
        fields = (
            entry["span"][name].alias(name) for name in ("start", "end", "entropy")
        )
        return struct(kinds[entry["kind_no"]].alias("kind"), *fields)

    sorted_entries = sort_array(flatten(transform(array(*findings), add_sort_keys)))
    return docs.select(
        "doc_id", transform(sorted_entries, build_finding).alias("secrets")
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of `window` characters.

    `run` must be at least `window` characters long. Given character counts n, the entropy is
    log(window) - sum(n log n) / window. Each step removes one character and adds another, so only two terms of
    the sum change. The window is initially filled with padding (symbol 0). Long runs are processed in
    overlapping blocks to cover every window without building one huge array.
    """
    if not 0 < window <= _MAX_WINDOW:
        raise ValueError(f"A window must have 1 to {_MAX_WINDOW} characters.")
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    deltas = lit([terms[count + 1] - terms[count] for count in range(window)]).cast(
        "array<bigint>"
    )
    max_sum = lit(terms[window]).cast("bigint")

    def make_state(counts: Column, total: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_sum.alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = ifnull(get(symbols, position - window), lit(0))

            def add_incoming(counts: Column) -> Column:
                total = (
                    state["total"]
                    - deltas[_get_count(counts, outgoing)]
                    + deltas[_get_count(counts, incoming)]
                )
                min_sum = least(state["least"], when(position >= window - 1, total))
                return make_state(_add_to_count(counts, incoming, 1), total, min_sum)

            return let(_add_to_count(state["counts"], outgoing, -1), add_incoming)

        initial_state = make_state(
            lit(chr(window) + chr(0) * len(alphabet)), max_sum, max_sum
        )
        return aggregate(indexes(size(symbols)), initial_state, slide_window)["least"]

    def find_block_min_sum(block: Column) -> Column:
        return let(
            transform(
                split(block, ""), lambda character: instr(lit(alphabet), character)
            ),
            find_min_sum,
        )

    block_pattern = f"(?s)(?=(.{{{window},{_WINDOW_BATCH_SIZE + window - 1}}})).{{1,{_WINDOW_BATCH_SIZE}}}"
    min_sums = transform(
        regexp_extract_all(run, lit(block_pattern), 1), find_block_min_sum
    )
    return math.log2(window) - least(array_min(min_sums), max_sum) / (
        window * _FIXED_POINT_SCALE
    )


def _get_count(counts: Column, symbol: Column) -> Column:
    return F.ascii(substring(counts, symbol + 1, lit(1)))


def _add_to_count(counts: Column, symbol: Column, delta: int) -> Column:
    """Add `delta` to the count for `symbol`.

    Counts are stored as character codes in a string, because updating one array element makes Spark evaluate all.
    """
    return overlay(counts, char(_get_count(counts, symbol) + delta), symbol + 1, lit(1))


def _find_pattern_spans(text: Column, detector: SecretPattern) -> Column:
    matches = _find_matches(text, detector.pattern, detector.group)
    valid_matches = F.filter(
        matches, lambda match: length(match["value"]) >= detector.min_length
    )
    return transform(
        valid_matches, lambda match: _span(match, lit(None).cast("double"))
    )


def _find_high_entropy_spans(
    text: Column, detector: CharacterClass, allowlist: Sequence[str]
) -> Column:
    char_pattern = f"[{re.escape(detector.alphabet)}]"
    runs = _find_matches(
        text, f"(?<!{char_pattern}){char_pattern}{{{detector.window},}}"
    )
    for pattern in allowlist:
        runs = _exclude_matching(runs, pattern)
    spans = transform(
        runs,
        lambda run: _span(
            run, peak_entropy(run["value"], detector.alphabet, detector.window)
        ),
    )
    return F.filter(spans, lambda span: span["entropy"] >= detector.min_bits)


def _exclude_matching(runs: Column, pattern: str) -> Column:
    return F.filter(runs, lambda run: ~run["value"].rlike(pattern))


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches as (value, start, end): the text of `group` and the offsets of the full match.

    Spark does not return match offsets, so they are derived from a running sum of gap and match lengths.
    """

    def get_offsets(match: Column, end: Column) -> Column:
        return struct((end - length(match)).alias("start"), end.alias("end"))

    def with_value(span: Column, value: Column) -> Column:
        return struct(
            value.alias("value"), span["start"].alias("start"), span["end"].alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(zip_with(matches, ends, get_offsets), values, with_value)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _span(match: Column, entropy: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        entropy.alias("entropy"),
    )
