"""Token counts for each section of a document.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries. Instead, each
document is encoded once and its token character spans are joined to its section spans. Both are in the
same row, so the join is a binary search within the task and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from enum import Enum
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.arrays import let, running_sums
from sheetlake.llm.tasks import map_rows
from sheetlake.llm.vocabulary import Vocabulary

_OUTPUT_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_unassigned bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>
"""


class BoundaryRule(Enum):
    """How to assign a token that spans several sections: by largest, earliest or latest overlap."""

    LARGEST_OVERLAP = "largest_overlap"
    FIRST = "first"
    LAST = "last"


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary | None = None,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens per document and section.

    Returns `doc_id`, `n_tokens`, `n_unassigned`, and `sections` with their `n_tokens` and `n_crossing`.

    `sections` is an array of (name, start, end), as returned by `line_sections` or `field_sections`. Sections may
    overlap or leave gaps. Each token is assigned to one overlapping section according to `rule`, with ties going
    to the section listed first. Tokens that overlap no section are unassigned, so the counts always sum to the
    total. `n_crossing` is the number of a section's tokens that extend beyond its bounds.

    Every input row produces one output row, including duplicates and rows with a null ID. Null or empty text has
    no tokens, and text is never truncated. A section gets no tokens if it has a null bound, is empty or lies
    outside the text; a null array has no sections. Empty input produces no rows. Other columns are ignored.
    """
    bounds = transform(
        sections,
        lambda section: _section(section["name"], section["start"], section["end"]),
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text"), bounds.alias("sections")
    )
    return map_rows(
        input_df,
        partial(
            _count_section_tokens, vocabulary or Vocabulary.load(), BoundaryRule(rule)
        ),
        _OUTPUT_SCHEMA,
    )


def line_sections(text: Column) -> Column:
    """Build one section per line, including its trailing newline: "title" for the first, "paragraph" for the rest."""
    lines = regexp_extract_all(or_empty(text), lit(r"[^\n]+\n?|\n"), 0)

    def build_sections(lengths: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            return _section(
                when(index == 0, "title").otherwise("paragraph"),
                end - lengths[index],
                end,
            )

        return transform(running_sums(lengths), build_section)

    return let(transform(lines, lambda line: length(line)), build_sections)


def field_sections(*fields: str, separator: str = "\n\n") -> tuple[Column, Column]:
    """Return the concatenated text of the given columns and one section per column.

    Nulls are treated as empty strings. Separators belong to no section.
    """
    sections, start = [], lit(0)
    for name in fields:
        end = start + length(or_empty(name))
        sections.append(_section(lit(name), start, end))
        start = end + len(separator)
    return concat_ws(separator, *map(or_empty, fields)), F.array(*sections)


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: BoundaryRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's assigned and boundary-crossing token counts. Token spans must be sorted."""
    first_tokens = np.searchsorted(token_ends, section_starts, "right")
    n_overlapping = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_tokens,
        0,
    )
    section = np.repeat(np.arange(len(section_starts)), n_overlapping)
    token = (
        np.arange(len(section))
        + (first_tokens - np.cumsum(n_overlapping) + n_overlapping)[section]
    )
    left = np.maximum(token_starts[token], section_starts[section])
    right = np.minimum(token_ends[token], section_ends[section])

    score = (
        -left
        if rule is BoundaryRule.FIRST
        else right if rule is BoundaryRule.LAST else right - left
    )
    priority = score * len(section_starts) - section
    max_priority = np.full(len(token_starts), np.iinfo(np.int64).min)
    np.maximum.at(max_priority, token, priority)
    assigned = priority == max_priority[token]
    crossing = right - left < (token_ends - token_starts)[token]
    return np.bincount(section[assigned], minlength=len(section_starts)), np.bincount(
        section[assigned & crossing], minlength=len(section_starts)
    )


def _section(name: Column, start: Column, end: Column) -> Column:
    return struct(name.alias("name"), start.alias("start"), end.alias("end"))


def _count_section_tokens(
    vocabulary: Vocabulary, rule: BoundaryRule, docs: Iterable[tuple]
) -> Iterator[tuple]:
    for doc_id, text, sections in docs:
        sections = [tuple(section.values()) for section in sections or ()]
        bounds = [
            (0, 0) if None in (start, end) else (start, end)
            for _, start, end in sections
        ]
        section_starts, section_ends = np.array(bounds, np.int64).reshape(-1, 2).T
        token_starts, token_ends = vocabulary.spans(text or "")
        counts, crossing_counts = (
            array.tolist()
            for array in allocate_tokens(
                token_starts, token_ends, section_starts, section_ends, rule
            )
        )
        section_stats = [
            (*section, *stats)
            for section, *stats in zip(sections, counts, crossing_counts)
        ]
        yield doc_id, len(token_starts), len(token_starts) - sum(counts), section_stats
