import random

import pytest
from pyspark.sql.functions import col, size

from sheetlake.llm import queries
from sheetlake.llm.token_counts import (
    BoundaryRule,
    attribute_tokens,
    field_sections,
    line_sections,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    read_parquet_rows,
    table,
)

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def expected_token_counts(
    text: str, sections: list[tuple], rule: BoundaryRule, vocabulary
) -> tuple:
    """Compute expected counts by brute force, checking each token against every section."""
    counts = [0] * len(sections)
    crossing = [0] * len(sections)
    spans = vocabulary.spans(text)
    for start, end in zip(*spans):
        overlaps = {
            n: overlap
            for n, (_, *bounds) in enumerate(sections)
            if (overlap := {*range(start, end)} & {*range(*bounds)})
        }
        score = {
            BoundaryRule.LARGEST_OVERLAP: len,
            BoundaryRule.FIRST: lambda overlap: -min(overlap),
            BoundaryRule.LAST: max,
        }[rule]
        if overlaps:
            best_section = max(overlaps, key=lambda n: score(overlaps[n]))
            counts[best_section] += 1
            crossing[best_section] += len(overlaps[best_section]) < end - start
    return len(spans[0]), len(spans[0]) - sum(counts), counts, crossing


def summary(row) -> tuple:
    counts, crossing = (
        [section[name] for section in row.sections]
        for name in ("n_tokens", "n_crossing")
    )
    return row.n_tokens, row.n_unassigned, counts, crossing


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (BoundaryRule.FIRST, [2, 0, 0]),
        (BoundaryRule.LARGEST_OVERLAP, [1, 1, 0]),
        (BoundaryRule.LAST, [1, 0, 1]),
    ],
)
def test_boundary_rules_match_known_case_and_brute_force(
    spark, vocabulary, rule, expected
):
    rng = random.Random(1)
    rows = [(0, "hello world", [("a", 0, 6), ("b", 6, 10), ("c", 10, 11)])]
    for doc_id in range(1, 200):
        text = "".join(
            rng.choices(["hello", " world", "é", "😀", "中", "\n", "  "], k=doc_id % 20)
        )
        rows.append(
            (
                doc_id,
                text,
                [
                    ("s", rng.randint(-3, 40), rng.randint(-3, 60))
                    for _ in range(doc_id % 6)
                ],
            )
        )
    results = sorted(
        attribute_tokens(
            table(spark, SECTIONED_DOC_SCHEMA, rows), col("parts"), vocabulary, rule
        ).collect()
    )
    assert summary(results[0])[2] == expected
    assert list(map(summary, results)) == [
        expected_token_counts(text, sections, rule, vocabulary)
        for _, text, sections in rows
    ]


def test_handles_null_sections_and_bounds(spark, vocabulary):
    rows = [
        (1, "hello", None),
        (2, "hello", [None, ("a", None, 3), (None, 0, 5)]),
        (3, None, [("a", 0, 5)]),
    ]
    results = sorted(
        attribute_tokens(
            table(spark, SECTIONED_DOC_SCHEMA, rows), col("parts"), vocabulary
        ).collect()
    )
    assert [summary(row)[:3] for row in results] == [
        (1, 1, []),
        (1, 0, [0, 0, 1]),
        (0, 0, [0]),
    ]


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    records_df = table(
        spark,
        "doc_id long, title string, lead string, body string",
        [(1, "hello", None, "hello world")],
    )
    text, sections = field_sections("title", "lead", "body", separator="|")
    row = attribute_tokens(
        records_df.withColumn("text", text), sections, vocabulary
    ).first()
    assert [section[:4] for section in row.sections] == [
        ("title", 0, 5, 1),
        ("lead", 6, 6, 0),
        ("body", 7, 18, 2),
    ]
    assert row.n_unassigned == 1


def test_line_sections_cover_edge_case_and_stored_documents(
    spark, vocabulary, ordinary_folder
):
    edge_case_df = make_documents_df(spark, edge_case_rows())
    lines = line_sections(col("text"))
    result_df = attribute_tokens(edge_case_df, lines, vocabulary).union(
        queries.section_token_counts(spark, ordinary_folder)
    )
    rows = edge_case_rows() + read_parquet_rows(
        ordinary_folder, "documents", "doc_id", "text"
    )
    n_lines = (
        len(text.removesuffix("\n").split("\n")) if text else 0 for _, text, *_ in rows
    )
    expected = (
        (row[0], len(vocabulary.encode(row[1] or "")), 0, n)
        for row, n in zip(rows, n_lines)
    )
    assert row_multiset(
        result_df.withColumn("sections", size("sections"))
    ) == row_multiset(expected)
    assert attribute_tokens(edge_case_df.limit(0), lines, vocabulary).isEmpty()
