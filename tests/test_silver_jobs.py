"""Tests for merging, restating, backfilling and compacting stored tables. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from sheetlake.operators import merge
from sheetlake.operators.bronze import latest_snapshot
from sheetlake.operators.scaling import scaling_periods
from sheetlake.operators.silver import silver_source
from sheetlake.plans import upkeep
from sheetlake.plans.silver import (
    MergeRefusedError,
    MergeReport,
    preview_rows,
    merge_into_silver,
    restate_silver,
    verify_merge,
)
from sheetlake.queries.silver import silver_as_of
from sheetlake.schemas import SILVER_COLUMNS
from tests.comparing import sorted_tuples
from tests.samples import (
    make_bronze_df,
    rule,
    make_rules_df,
    sheet_row,
    sheet_rows,
    snapshot,
)

JANUARY = datetime(2025, 1, 10)


def build_silver_df(bronze_df, rules):
    return silver_source(bronze_df, scaling_periods(rules)).select(*SILVER_COLUMNS)


def test_silver_row_matches_hand_computed_values(spark):
    bronze_df = make_bronze_df(
        spark,
        snapshot(toko=" shop", id_video=None, biaya=1000, rasio_konversi_iklan="5,0%"),
    )
    [row] = build_silver_df(bronze_df, make_rules_df(spark, rule(3))).collect()
    hash_input = (
        "2025-03-04||SHOP||1800000000000001||||SPRING||1730000000000000001||VIDEO||A TITLE||SOME.ACCOUNT||TAYANG"
        "||AKUN TOKO||IDR||333.333333333||2||200||1600.166666667||4||1000||40||0.04"
        "||0.425||0.32||0.26||0.18||0.13||0.08"
    )
    assert (row.id_video, row.spend, row.cvr) == (None, Decimal("333.333333333"), None)
    assert row.row_hash_clean == sha256(hash_input.encode()).hexdigest()


def test_merge_updates_only_changed_rows_and_rewrites_only_their_partitions(
    spark, lake
):
    rules_df = make_rules_df(spark)
    initial_rows = [
        snapshot(tanggal=JANUARY),
        snapshot(id_video=None),
        snapshot(id_video="expired"),
    ]
    assert merge_into_silver(
        lake, make_bronze_df(spark, *initial_rows), rules_df
    ) == MergeReport(inserted=3)
    [january_folder] = [
        folder for folder in lake.silver.folders if folder.endswith("day=2025-01-10")
    ]

    reloaded = snapshot("2025-03-09", tanggal=JANUARY)
    revised = snapshot("2025-03-09", id_video="", biaya=7)
    added = snapshot("2025-03-09", id_video="new")
    report = merge_into_silver(
        lake, make_bronze_df(spark, reloaded, revised, added), rules_df
    )
    assert report == MergeReport(inserted=1, updated=1)
    assert sorted_tuples(lake.silver.read(), "id_video", "spend", "run_id") == [
        (None, 7, "run-2025-03-09"),
        ("7450000000000000001", 1200, "run-2025-03-05"),
        ("EXPIRED", 1200, "run-2025-03-05"),
        ("NEW", 1200, "run-2025-03-09"),
    ]
    assert january_folder in lake.silver.folders


def test_repeated_merges_leave_one_folder_per_day(spark, lake):
    for i in range(10):
        snapshots = (
            snapshot(biaya=i),
            snapshot(toko=None),
            snapshot(tanggal=JANUARY, id_video=str(i)),
        )
        merge_into_silver(lake, make_bronze_df(spark, *snapshots), make_rules_df(spark))
    assert len(lake.silver.folders) == 2 and lake.silver.read().count() == 21
    assert lake.silver.read_between(date(2025, 1, 10), date(2025, 3, 3)).count() == 10


def test_null_safe_merge_deduplicates_partitions_absent_from_source(spark, lake):
    rules_df = make_rules_df(spark)
    null_key_df = build_silver_df(
        make_bronze_df(spark, snapshot(tanggal=JANUARY, toko=None)), rules_df
    )
    lake.adopt(silver=null_key_df.union(null_key_df))
    merge_into_silver(lake, make_bronze_df(spark, snapshot()), rules_df, null_safe=True)
    assert sorted_tuples(lake.silver.read(), "toko") == [(None,), ("SHOP",)]


def test_incremental_merge_preserves_rejected_keys_it_does_not_reprocess(spark, lake):
    rules_df = make_rules_df(spark, rule(0, toko="zero"))
    initial_rows = [snapshot(), snapshot(toko="zero", id_video=None)]
    merge_into_silver(lake, make_bronze_df(spark, *initial_rows), rules_df)
    versions = lake.silver.version, lake.set_aside.version
    assert (
        merge_into_silver(
            lake, make_bronze_df(spark, *initial_rows), rules_df, incremental=True
        )
        == MergeReport()
    )
    assert (lake.silver.version, lake.set_aside.version) == versions

    new_row = snapshot("2025-03-09", toko="zero", id_video="new")
    for _ in range(2):
        merge_into_silver(
            lake,
            make_bronze_df(spark, *initial_rows, new_row),
            rules_df,
            incremental=True,
        )
        assert sorted_tuples(lake.set_aside.read(), "id_video") == [(None,), ("NEW",)]


def test_preview_rows_sorts_by_key_with_nulls_last(spark):
    snapshots = (
        snapshot(toko=None),
        snapshot(toko="b"),
        snapshot(toko="a"),
        snapshot(toko="z", tanggal=JANUARY),
    )
    silver_df = build_silver_df(make_bronze_df(spark, *snapshots), make_rules_df(spark))
    assert [row.toko for row in preview_rows(silver_df).collect()] == [
        "Z",
        "A",
        "B",
        None,
    ]
    assert [row.toko for row in preview_rows(silver_df, 2).collect()] == ["Z", "A"]


def test_merge_compares_duplicate_target_rows_independently(spark, lake):
    rules_df = make_rules_df(spark)
    current_df, stale_df = (
        build_silver_df(make_bronze_df(spark, snapshot(biaya=cost)), rules_df)
        for cost in (5, 4)
    )
    lake.adopt(silver=current_df.union(stale_df).union(stale_df))
    merge_into_silver(
        lake, make_bronze_df(spark, snapshot("2025-03-09", biaya=5)), rules_df
    )
    assert sorted_tuples(lake.silver.read(), "spend", "run_id") == [
        (5, "run-2025-03-05"),
        *[(5, "run-2025-03-09")] * 2,
    ]


def test_null_key_duplicates_accumulate_until_null_safe_merge(spark, lake):
    bronze_df = make_bronze_df(spark, snapshot(), snapshot(toko=None))
    rules_df = make_rules_df(spark)
    steps = [
        ({}, 2),
        ({}, 3),
        ({"incremental": True}, 3),
        ({"null_safe": True}, 2),
        ({"null_safe": True}, 2),
    ]
    for options, expected_count in steps:
        merge_into_silver(lake, bronze_df, rules_df, **options)
        assert lake.silver.read().count() == expected_count


def test_invalid_rules_fail_strict_merge_and_reject_keys_otherwise(spark, lake):
    bronze_df = make_bronze_df(
        spark, snapshot(), snapshot(toko="zero"), snapshot(toko="fine")
    )
    benign_rules = [
        rule(10, toko="fine"),
        rule(10, "2025-03-04", toko="FINE "),
        rule(0, toko="unknown"),
        rule(0, None),
    ]
    rules_df = make_rules_df(
        spark,
        rule(10),
        rule(None, end="2025-03-04"),
        rule(0, toko="zero"),
        *benign_rules
    )
    expected_problems = [("SHOP", "conflict"), ("ZERO", "zero_factor")]

    with pytest.raises(MergeRefusedError) as exc_info:
        merge_into_silver(lake, bronze_df, rules_df, strict=True)
    assert sorted_tuples(exc_info.value.reasons, "toko", "problem") == expected_problems
    assert not Path(lake.root).exists()

    assert merge_into_silver(lake, bronze_df, rules_df) == MergeReport(
        inserted=1, set_aside=2
    )
    assert sorted_tuples(lake.set_aside.read(), "toko", "problem") == expected_problems

    assert merge_into_silver(
        lake, bronze_df, make_rules_df(spark, *benign_rules), strict=True
    ) == MergeReport(inserted=2)
    assert lake.set_aside.read().isEmpty()


def test_failed_merge_leaves_table_unchanged(spark, lake, monkeypatch):
    rules_df = make_rules_df(spark)
    lake.adopt(silver=build_silver_df(make_bronze_df(spark, snapshot()), rules_df))
    rows_before = sorted_tuples(lake.silver.read())
    error_expr = raise_error("lost executor").cast("string")
    monkeypatch.setattr(
        merge,
        "apply_updates",
        lambda target, _: target.withColumn("status", error_expr),
    )
    with pytest.raises(Exception, match="lost executor"):
        merge_into_silver(
            lake,
            make_bronze_df(
                spark, snapshot("2025-03-09", biaya=7), snapshot(toko="new")
            ),
            rules_df,
        )
    assert sorted_tuples(lake.silver.read()) == rows_before


def test_verify_merge_detects_missing_row(spark):
    bronze_df = make_bronze_df(
        spark, snapshot(), snapshot(toko="SHOP "), snapshot(toko="other")
    )
    rules_df = make_rules_df(spark)
    silver_df = build_silver_df(bronze_df, rules_df)
    assert sorted_tuples(verify_merge(silver_df, bronze_df, rules_df)) == [
        (2, 3, 3, 2, 0, False, True)
    ]
    assert sorted_tuples(
        verify_merge(silver_df.limit(1), bronze_df, rules_df), "ok"
    ) == [(False,)]


def test_restate_applies_new_rules_to_previously_merged_snapshot(spark, lake):
    merged = snapshot()
    expired = snapshot(id_video="expired")
    lake.adopt(
        silver=build_silver_df(
            make_bronze_df(spark, merged, expired), make_rules_df(spark)
        )
    )
    bronze_df = make_bronze_df(spark, merged, merged, snapshot("2025-03-09", biaya=7))
    rules_df = make_rules_df(spark, rule(100))

    summary_df = restate_silver(lake, bronze_df, rules_df)
    assert sorted_tuples(summary_df) == [
        ("SHOP", date(2025, 3, 1), 1, 1200, 12, Decimal("4800.5"), Decimal("48.005"))
    ]
    expected_df = build_silver_df(make_bronze_df(spark, merged), rules_df).union(
        build_silver_df(make_bronze_df(spark, expired), make_rules_df(spark))
    )
    assert sorted_tuples(lake.silver.read()) == sorted_tuples(expected_df)

    version = lake.silver.version
    assert (
        restate_silver(lake, bronze_df, rules_df).isEmpty()
        and lake.silver.version == version
    )


def test_backfill_is_idempotent(spark, lake):
    days = ["2025-01-31", "2025-02-01", "1/2/25", "2025-02-28 23:59", "2025-03-01"]
    sheet_df = sheet_rows(spark, [sheet_row(tanggal=day) for day in days])
    for expected in ([(2,), (4,)], []):
        run = upkeep.backfill(
            lake, sheet_df, date(2025, 2, 1), date(2025, 2, 28), datetime(2025, 5, 1)
        )
        assert sorted_tuples(lake.loads.read(run), "row_id") == expected
        assert lake.bronze.read().count() == 2
    assert not lake.watermarks.exists() and not lake.manifest.exists()


def test_compaction_keeps_latest_snapshots_and_is_idempotent(spark, lake):
    snapshot_dates = [
        "2025-01-01",
        "2025-02-01",
        "2025-02-01",
        "2025-03-01",
        "2025-03-01",
        "2025-04-01",
    ]
    lake.adopt(bronze=make_bronze_df(spark, *map(snapshot, snapshot_dates)))
    uncompacted_df = lake.bronze.read()
    for _ in range(2):
        upkeep.compact_bronze(lake, datetime(2025, 3, 1))
        assert sorted_tuples(lake.bronze.read(), "snapshot_date") == [
            (date(2025, month, 1),) for month in (2, 3, 4)
        ]
    assert sorted_tuples(latest_snapshot(lake.bronze.read())) == sorted_tuples(
        latest_snapshot(uncompacted_df)
    )
    assert uncompacted_df.count() == 6
    assert all("/snapshot_date=" in path for path in lake.bronze.read().inputFiles())
    assert len(lake.unused_folders()) == 2

    upkeep.backfill(
        lake,
        sheet_rows(spark, [sheet_row()]),
        date(2025, 3, 1),
        date(2025, 3, 31),
        datetime(2025, 5, 1),
    )
    assert lake.bronze.read().count() == 4
