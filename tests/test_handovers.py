"""Tests for run publishing, quarantine export and legacy archive import. All hand-written rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetlake.plans.daily import run_daily
from sheetlake.plans.exports import (
    UnfinishedLoadError,
    publish_run,
    summarize_quarantine,
)
from sheetlake.plans.silver import merge_into_silver
from sheetlake.plans.upkeep import import_archive
from sheetlake.queries import bronze, validation
from sheetlake.runs import Run
from sheetlake.schemas import BRONZE, REPORT_COLUMNS
from sheetlake.sources.bronze_archive import ArchiveError
from tests.comparing import (
    assert_equals_sql,
    connect,
    store_results,
    sorted_tuples,
    connect_with_results,
)
from tests.samples import (
    make_bronze_df,
    registry,
    make_rules_df,
    sheet_row,
    sheet_rows,
    snapshot,
)


def run(lake, day: int, *rows: dict) -> Run:
    inputs = sheet_rows(lake.spark, rows), registry(lake.spark)
    return run_daily(lake, Run.at(datetime(2025, 4, day)), *inputs, None).run


def test_publish_run_is_idempotent_after_partial_write(spark, lake, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path / 'warehouse'}'")
    later_rows = [sheet_row(tanggal="5/3/25", biaya=cost) for cost in "23"]
    first_run = run(lake, 1, sheet_row(biaya="1"))
    second_run = run(lake, 2, *later_rows)
    assert [
        publish_run(lake, key, "published.ads")
        for key in ("2025040300", first_run.key, first_run.key)
    ] == [0, 1, 0]

    lake.loads.read(second_run).filter("biaya = 2").to(BRONZE).write.insertInto(
        "published.ads"
    )
    assert publish_run(lake, second_run.key, "published.ads") == 1
    assert sorted_tuples(spark.table("published.ads")) == sorted_tuples(
        lake.bronze.read()
    )

    unfinished_run = Run.at(datetime(2025, 4, 4))
    lake.loads.write(unfinished_run, lake.bronze.read())
    with pytest.raises(UnfinishedLoadError):
        publish_run(lake, unfinished_run.key, "published.ads")


def test_quarantine_summary_distinguishes_unresolved_from_resolved_errors(lake):
    unresolved, resolved = sheet_row(
        tanggal="soon", pesanan_sku="x", biaya="x"
    ), sheet_row(biaya="#REF!", toko=None)
    run(lake, 1, resolved, unresolved)
    run(lake, 2, sheet_row(), sheet_row(), unresolved, unresolved)
    columns = (
        "bad_columns",
        "first_seen",
        "n_runs",
        "row_no",
        "n_copies",
        "still_there",
    )
    assert sorted_tuples(summarize_quarantine(lake), *columns) == [
        ("biaya", datetime(2025, 4, 1), 1, 1, 1, False),
        ("tanggal|biaya|pesanan_sku", datetime(2025, 4, 1), 2, 3, 2, True),
    ]


def test_quarantine_export(spark, folder):
    db = connect_with_results(folder, "sheet_ingest")
    report_columns_sql = ", ".join(REPORT_COLUMNS)
    db.execute(
        "CREATE TABLE numbered AS SELECT row_number() OVER () AS row_id, * FROM sheet_ingest"
    )
    db.execute(
        f"CREATE OR REPLACE TABLE sheet_rows AS SELECT row_id, source_id, sheet_name, {report_columns_sql} FROM numbered"
    )
    store_results(db, "row_triage", "corrupt_cells")
    expected_sql = f"""
        SELECT sheet_name, source_id, min(fetched_at) OVER copies AS first_seen, fetched_at AS last_seen,
            count(DISTINCT fetched_at) OVER copies AS n_runs, row_no,
            count(*) OVER (PARTITION BY sheet_name, fetched_at, {report_columns_sql}) AS n_copies,
            fetched_at = (SELECT max(fetched_at) FROM sheet_grids g WHERE g.sheet_name = n.sheet_name) AS still_there,
            error_reason,
            concat_ws('|', if('date' IN error_reason, 'tanggal', NULL),
                (SELECT string_agg(column_name, '|' ORDER BY list_position({list(REPORT_COLUMNS)}, column_name))
                 FROM corrupt_cells c WHERE c.row_id = n.row_id)) AS bad_columns,
            {report_columns_sql}
        FROM numbered n JOIN row_triage USING (row_id, sheet_name, source_id) WHERE outcome = 'error'
        WINDOW copies AS (PARTITION BY sheet_name, {report_columns_sql})
        QUALIFY row_number() OVER (PARTITION BY sheet_name, {report_columns_sql} ORDER BY fetched_at DESC, row_no) = 1"""
    assert_equals_sql(validation.quarantine_export(spark, folder), db, expected_sql)


def test_import_archive_handles_both_revenue_types_and_is_idempotent(
    spark, lake, tmp_path
):
    archive_dir = tmp_path / "archive"
    (archive_dir / "date=20250305").mkdir(parents=True)

    def write_archive_file(run_id: str, revenues: list) -> None:
        df = make_bronze_df(
            spark,
            *(
                snapshot(run_id=run_id, id_video=f"{run_id}{n}")
                for n in range(len(revenues))
            ),
        )
        legacy_table = (
            df.drop("pendapatan_kotor")
            .withColumnRenamed("source_id", "creds")
            .toArrow()
        )
        pq.write_table(
            legacy_table.append_column("pendapatan_kotor", pa.array(revenues)),
            archive_dir / "date=20250305" / run_id,
        )

    write_archive_file("a", [2**63 - 1, None])
    write_archive_file("b", [0.1, 1.0000000005, 2e23, 1e29, None])
    for _ in range(2):
        import_archive(lake, str(archive_dir))
    expected_revenues = [
        2**63 - 1,
        None,
        Decimal("0.1"),
        Decimal("1.000000001"),
        2 * 10**23,
        None,
        None,
    ]
    imported = sorted_tuples(
        lake.bronze.read(), "id_video", "source_id", "pendapatan_kotor"
    )
    assert [row[1:] for row in imported] == [
        ("source", revenue) for revenue in expected_revenues
    ] and lake.bronze.version == 1
    assert (
        merge_into_silver(lake, lake.bronze.read(), make_rules_df(spark)).inserted == 7
    )

    write_archive_file("c", ["neither type"])
    with pytest.raises(ArchiveError, match="7 of the 8 rows"):
        import_archive(lake, str(archive_dir))
