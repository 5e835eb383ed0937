"""Test license detection. The text surrounding the notices and the edits to them are synthetic."""

import random
import re

import pytest

from sheetlake.llm import queries
from sheetlake.llm.license_templates import NOTICES, Template
from sheetlake.llm.licenses import find_licenses
from tests.llm.corpus import (
    LOWER_ASCII,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    random_text,
    read_parquet_rows,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def expected_base_columns(doc_id: int | None, text: str | None, *_) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )
    positions = range(len(words))
    matches = [
        (pos, label)
        for label, phrase in PHRASES.items()
        for pos in positions
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_matches(
    spark, texts: list[str], *templates: Template
) -> list[list[tuple]]:
    rows = sorted(
        find_licenses(make_documents_df(spark, enumerate(texts)), templates).collect()
    )
    return [
        [(m.start_word, m.end_word, m.label, round(m.score, 3)) for m in row.licenses]
        for row in rows
    ]


def test_license_names_match_brute_force_on_random_edge_case_and_stored_texts(
    spark, tmp_path, ordinary_folder
):
    rng = random.Random(1)
    fragments = [
        "MIT ",
        "mit-",
        "Apache\n",
        "license ",
        "License.",
        "general ",
        "GENERAL public_",
        "public ",
        *"éİs ",
    ]
    rows = [(-n, "".join(rng.choices(fragments, k=30))) for n in range(1, 200)] + [
        (-200, "mit license " * 3000)
    ] * 2
    rows += [
        *edge_case_rows(),
        (None, "MIT License"),
        *read_parquet_rows(ordinary_folder, "documents", "doc_id", "text"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_findings(spark, str(tmp_path))
    findings = result_df.collect()
    assert row_multiset(row[:6] for row in findings) == row_multiset(
        expected_base_columns(*row) for row in rows
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in findings}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_edited_notices_match_across_adjacent_diagonals(spark):
    words = random_text(40, "notice").split()
    variants = [
        words,
        words[:10] + ["new", "words"] + words[10:25] + words[28:],
        words[:1] + ["other"] + words[2:38] + ["other"] + words[39:],
        words[:32],
        words[:31],
        words[20:] + words[:20],
        words + words,
        [
            word
            for start in range(0, 40, 4)
            for word in (*words[start : start + 4], "and", "so")
        ],
    ]
    matches = collect_license_matches(
        spark,
        [" ".join(["some", "start", *variant]) for variant in variants],
        Template("own", " ".join(words)),
    )
    assert matches == [
        [(2, 42, "own", 1.0)],
        [(2, 41, "own", 0.875)],
        [(2, 42, "own", 0.95)],
        [(2, 34, "own", 0.8)],
        [],
        [],
        [(2, 42, "own", 1.0), (42, 82, "own", 1.0)],
        [],
    ]


def test_labels_each_notice_despite_one_substitution(spark):
    texts = [
        f"{random_text(9, 1)} Xx {notice.text.partition(' ')[2]} {random_text(9, 2)}"
        for notice in NOTICES
    ]
    labels = [
        [match[2] for match in matches]
        for matches in collect_license_matches(spark, texts, *NOTICES)
    ]
    assert labels == [[notice.label] for notice in NOTICES]


def test_better_match_suppresses_overlap_despite_intervening_matches(spark):
    words = random_text(40, "notice").split()
    tail_template = Template("tail", " ".join([*words[30:35], "other", *words[36:]]))
    name_templates = [Template("name", word) for word in words[1:30]]
    [matches] = collect_license_matches(
        spark,
        [" ".join(words)],
        Template("whole", " ".join(words)),
        tail_template,
        *name_templates,
    )
    assert matches == [
        (0, 40, "whole", 1.0),
        *((pos, pos + 1, "name", 1.0) for pos in range(1, 30)),
    ]


def test_finds_thousands_of_edited_notices_in_one_document(spark):
    words = random_text(10, "notice").split()
    text = " ".join([*words[:5], "other", *words[6:], "and", "so"] * 10_000)
    [matches] = collect_license_matches(spark, [text], Template("own", " ".join(words)))
    assert matches == [(pos, pos + 10, "own", 0.9) for pos in range(0, 120_000, 12)]


def test_empty_input_and_invalid_options(spark):
    empty_df = make_documents_df(spark, [])
    assert find_licenses(empty_df).isEmpty()
    for options in (
        {"templates": []},
        {"templates": [Template("x", "...")]},
        {"gram_words": 5},
    ):
        with pytest.raises(ValueError):
            find_licenses(empty_df, **options)
