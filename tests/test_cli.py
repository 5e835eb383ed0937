"""End-to-end CLI tests, from ingesting downloaded tabs to lake maintenance. All files are synthetic."""

import csv
import json

import pytest

from sheetlake import cli
from sheetlake.plans.journal import RunJournal
from sheetlake.plans.lake import BY_TAB_AND_ROW, Lake
from sheetlake.schemas import SHEET_GRIDS, TAB_COUNT_COLUMNS
from tests.comparing import sorted_tuples
from tests.samples import SAMPLE_REPORT, make_df, grid, sheet_row, sheet_rows

RULES_HEADER = "toko,start_date,end_date,scale_factor\n"


@pytest.fixture
def sheetlake(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def registry_file(tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text(
        "sheet_name,source_id,sheet_no\ntab,source,1\nnot downloaded,source,2\n"
    )
    return path


def test_lake_lifecycle_end_to_end(
    spark, tmp_path, sheetlake, registry_file, capsys, caplog
):
    tabs_dir, rules_file, state_file, sheet_rows_dir = (
        tmp_path / name for name in ("tabs", "rules.csv", "state.json", "stacked")
    )
    tabs_dir.mkdir()
    reports = [
        SAMPLE_REPORT,
        SAMPLE_REPORT | {"tanggal": "1/3/25"},
        SAMPLE_REPORT | {"biaya": "#REF!"},
    ]
    with open(tabs_dir / "tab.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ["A title"],
                [],
                [*SAMPLE_REPORT, "Note"],
                *(row.values() for row in reports),
            ]
        )
    rules_file.write_text(RULES_HEADER + "shop,2025-01-01,,10\n")
    state_file.write_text(
        json.dumps(
            {"sheets": [{"sheet_name": "tab", "last_processed_date": "2025-03-02"}]}
        )
    )
    lake = Lake(spark, str(tmp_path / "lake"), BY_TAB_AND_ROW)
    lake_args = ("--lake", lake.root)

    assert sheetlake("adopt", *lake_args, "--watermarks", state_file) == 0
    sheetlake(
        "run",
        *lake_args,
        "--tabs",
        tabs_dir,
        "--registry",
        registry_file,
        "--rules",
        rules_file,
        "--silver-grain",
        "month",
    )
    assert (
        sorted_tuples(lake.silver.read(), "spend") == [(120,)]
        and lake.silver.grain == "month"
    )
    assert sorted_tuples(lake.quarantine.read(), "sheet_name", "row_no") == [("tab", 6)]
    assert "such as 'not downloaded', gave no rows" in caplog.text
    report = sorted_tuples(
        lake.tab_reports.read(),
        "sheet_name",
        "state",
        "n_rows",
        "extra_columns",
        *TAB_COUNT_COLUMNS,
    )
    assert report == [
        ("not downloaded", "never_fetched", 0, [], 0, None, 0, 0),
        ("tab", "read", 3, ["note"], 1, 6, 1, 1),
    ]
    sheetlake("export", *lake_args, "quarantine", "--out", tmp_path / "faults")
    quarantine_df = spark.read.parquet(str(tmp_path / "faults"))
    assert sorted_tuples(quarantine_df, "row_no", "biaya", "still_there") == [
        (6, "#REF!", True)
    ]

    rules_file.write_text(RULES_HEADER + "shop,2025-01-01,,0\n")
    assert sheetlake("merge", *lake_args, "--rules", rules_file, "--strict") == 1
    assert "zero_factor" in capsys.readouterr().out

    rules_file.write_text(RULES_HEADER + "shop,2025-01-01,,100\n")
    sheetlake("restate", *lake_args, "--rules", rules_file)
    sheet_rows(spark, [sheet_row(**report) for report in reports]).write.parquet(
        str(sheet_rows_dir)
    )
    sheetlake(
        "backfill",
        *lake_args,
        "--sheet-rows",
        sheet_rows_dir,
        "--first-day",
        "2025-03-01",
        "--last-day",
        "2025-03-31",
    )
    sheetlake("compact", *lake_args, "--cutoff", "2025-01-01")
    sheetlake("merge", *lake_args, "--rules", rules_file, "--incremental")
    assert sorted_tuples(lake.silver.read(), "spend") == [(12,), (12,)]

    sheetlake("query", "missing_days", lake.root, "--out", tmp_path / "gaps")
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "gaps")), "toko", "n_days"
    ) == [("SHOP", 2)]

    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path / 'warehouse'}'")
    for mode_args in ([], ["--append"]):
        sheetlake("export", *lake_args, "silver", "--table", "reports.ads", *mode_args)
    assert spark.table("reports.ads").count() == 4
    for _ in range(2):
        sheetlake(
            "publish",
            *lake_args,
            "--run-key",
            RunJournal(lake).last().run.key,
            "--table",
            "reports.loads",
        )
    assert spark.table("reports.loads").count() == 1

    capsys.readouterr()
    sheetlake("unused", *lake_args)
    *old_silver_dirs, old_watermarks_dir = capsys.readouterr().out.splitlines()
    assert [path.rpartition("-")[0] for path in old_silver_dirs] == [
        f"{lake.silver.path}/data/{n:08}" for n in (1, 2, 3)
    ]
    assert not any(
        folder in path
        for folder in old_silver_dirs
        for path in lake.silver.read().inputFiles()
    )
    assert old_watermarks_dir.startswith(f"{lake.watermarks.path}/data/00000001-")


def test_replay(spark, tmp_path, sheetlake, registry_file, lake):
    make_df(
        spark, SHEET_GRIDS, grid([list(SAMPLE_REPORT), list(SAMPLE_REPORT.values())])
    ).write.parquet(str(tmp_path / "grids"))
    sheetlake(
        "replay",
        "--lake",
        lake.root,
        "--grids",
        tmp_path / "grids",
        "--registry",
        registry_file,
    )
    assert lake.bronze.read().count() == 1 and not lake.silver.exists()


def test_query_writes_to_output_path(spark, tmp_path, sheetlake, ordinary_folder):
    assert (
        sheetlake("query", "missing_days", ordinary_folder, "--out", tmp_path / "gaps")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).columns == [
        "toko",
        "gap_start",
        "gap_end",
        "n_days",
    ]
