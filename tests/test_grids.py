"""Tests for sheet grid parsing, ingestion and file I/O. All cell values are synthetic."""

import csv
import random
from datetime import datetime
from io import StringIO

import pytest

from sheetlake.operators import grids
from sheetlake.plans.ingest import ingest_grids
from sheetlake.schemas import SHEET_GRIDS
from sheetlake.sources.grid_files import (
    export_grids,
    file_stem,
    read_downloaded_grids,
    read_exported_grids,
)
from sheetlake.sources.scratch import ScratchSpace
from tests.comparing import sorted_tuples
from tests.samples import make_df, grid, registry

FETCHED_AT = datetime(2025, 5, 1)
EDGE_CASE_CELLS = [
    *(
        'a "quote"',
        '"',
        '""',
        '",',
        "a,b",
        "two\nlines",
        "cr\ronly",
        "crlf\r\n",
        "\r",
        "\n",
        " padded\t",
        " ",
        "",
    ),
    *(
        "back\\slash\\",
        '\\"',
        "#comment",
        "\\N",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "nul\0",
        "🔥",
        "x" * 12_000,
    ),
]


def test_each_grid_is_parsed_with_its_own_header(spark):
    rows = [
        *grid(
            [
                ["Toko", "BIAYA ", "Biaya", "Note"],
                ["a", "1", "ignored", "x"],
                ["b"],
                ["", None],
            ],
            "first",
        ),
        *grid([["Biaya", "(%)", "toko"], ["2", "x", "c"]], "second"),
        *grid([["Toko"], ["not registered"]], "third"),
        *grid([], "headless"),
    ]
    stacked_df = grids.stack_rows(
        make_df(spark, SHEET_GRIDS, rows),
        registry(spark, "first", "second", "headless"),
    )
    assert sorted_tuples(
        stacked_df, "sheet_name", "row_no", "toko", "biaya", "roi"
    ) == [
        ("first", 4, "a", "1", None),
        ("first", 5, "b", None, None),
        ("first", 6, "", None, None),
        ("second", 4, "c", "2", None),
    ]


def test_ingest_reports_row_counts_per_tab(spark, tmp_path):
    rows = grid([["Toko"], ["a"], ["a"]]) + grid(
        [["Toko"], ["a"]], fetched_at=datetime(2025, 4, 1)
    )
    ingested_df = ingest_grids(
        make_df(spark, SHEET_GRIDS, rows), registry(spark), str(tmp_path)
    )
    assert ingested_df.count() == 3
    report_df = spark.read.json(str(tmp_path / "rows_per_tab"))
    assert sorted_tuples(report_df, "sheet_name", "n_fetches", "n_rows") == [
        ("tab", 2, 3)
    ]


def test_exported_grids_round_trip(spark, tmp_path):
    tabs = ["plain", "a/b=c%20 é🔥", "a_b_c_20_", ""]
    rows = [
        {
            "sheet_name": tab,
            "fetched_at": FETCHED_AT,
            "row_no": 2 * n,
            "cells": [cell, None, "", cell],
        }
        for tab in tabs
        for n, cell in enumerate([*EDGE_CASE_CELLS, None], 1)
    ]
    original_df = make_df(spark, SHEET_GRIDS, rows)
    export_dir = tmp_path / "exports"
    export_grids(original_df, str(export_dir), rows_per_page=20)
    assert sorted_tuples(
        read_exported_grids(spark, str(export_dir), registry(spark, *tabs), FETCHED_AT)
    ) == sorted_tuples(original_df)
    assert len(list(export_dir.glob("tab=plain-*/page=*"))) == 3


@pytest.mark.parametrize(
    ("line_end", "block_bytes"), [("\n", "128m"), ("\r\n", "128m"), ("\r\n", "150")]
)
def test_downloaded_tab_row_numbers_match_csv_records(
    spark, tmp_path, configure, line_end, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = random.Random(1)
    csv_rows = [
        ["A title"],
        [],
        ["Toko", "Biaya"],
        *([cell, "1"] for cell in EDGE_CASE_CELLS),
        list(map(str, range(100))),
    ]
    csv_rows += [
        rng.choices([*EDGE_CASE_CELLS[:-1], "a,\n" * 70], k=rng.randint(0, 4))
        for _ in range(100)
    ]
    rows_by_tab = {"other": csv_rows[:9], "shop a+b 100%": csv_rows}
    for name, rows in rows_by_tab.items():
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(rows)
    (tmp_path / "notes.txt").write_text("not a tab")

    grids_df = read_downloaded_grids(
        spark, str(tmp_path), registry(spark), FETCHED_AT, ScratchSpace(spark)
    )
    assert sorted_tuples(grids_df, "sheet_name", "row_no", "cells") == [
        (name, row_no, row or [""])
        for name, rows in rows_by_tab.items()
        for row_no, row in enumerate(rows, 1)
    ]


def test_malformed_quote_parsing_matches_python_csv_reader(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    content = "".join(random.Random(2).choices('"",a\n', k=2000)) + "end"
    (tmp_path / "tab.csv").write_text(content)
    grids_df = read_downloaded_grids(
        spark, str(tmp_path), registry(spark), FETCHED_AT, ScratchSpace(spark)
    )
    expected = [
        (row_no, row or [""])
        for row_no, row in enumerate(csv.reader(StringIO(content)), 1)
    ]
    assert sorted_tuples(grids_df, "row_no", "cells") == expected


def test_filename_unsafe_tab_names_are_resolved_by_file_stem(spark, tmp_path):
    registry_df = registry(spark, "", ".hidden", "_x", "a/b:c", "plain name")
    for name, stem in registry_df.select("sheet_name", file_stem()).collect():
        (tmp_path / f"{stem}.csv").write_text(f"{name}\n")
    grids_df = read_downloaded_grids(
        spark, str(tmp_path), registry_df, FETCHED_AT, ScratchSpace(spark)
    )
    assert sorted_tuples(grids_df, "sheet_name", "cells") == [
        (name, [name]) for (name,) in sorted_tuples(registry_df, "sheet_name")
    ]
