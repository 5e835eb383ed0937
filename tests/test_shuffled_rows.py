"""Tests that full rows are shuffled by key only if they may be duplicated or changed. All rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from sheetlake.operators import bronze, merge
from sheetlake.plans.daily import Step, run_daily
from sheetlake.plans.exports import publish_run
from sheetlake.plans.silver import MergeReport, merge_into_silver
from sheetlake.runs import Run
from tests.comparing import sorted_tuples
from tests.samples import (
    make_bronze_df,
    registry,
    rule,
    make_rules_df,
    sheet_row,
    sheet_rows,
    snapshot,
)
from tests.test_silver_jobs import build_silver_df

ADS = [snapshot(id_video=str(i)) for i in range(400)]
RUN = Run.at(datetime(2025, 5, 1))


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a function, appending the row count of its first argument to the returned list on each call."""

    def spy(module, name: str) -> list[int]:
        counts, original = [], getattr(module, name)

        def wrapper(df, *args):
            counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return counts

    return spy


def test_merge_does_not_shuffle_snapshots_already_in_silver(spark, lake, rows_given_to):
    existing = [*ADS, snapshot(toko="zero")]
    lake.adopt(
        silver=build_silver_df(
            make_bronze_df(spark, *existing), make_rules_df(spark)
        ).withColumn("run_id", lit("old"))
    )
    shuffled_counts = rows_given_to(bronze, "first_per_key")
    source_df = make_bronze_df(
        spark, *existing, snapshot("2025-03-09", id_video="7", biaya=7)
    )
    assert merge_into_silver(
        lake, source_df, make_rules_df(spark, rule(0, toko="zero"))
    ) == MergeReport(0, 1, 1)
    assert sorted_tuples(
        lake.silver.read().filter("run_id != 'old'"), "id_video", "spend"
    ) == [("7", 7)]
    assert 3 <= sum(shuffled_counts) < 20


def test_merge_distinguishes_keys_differing_only_in_null_position(spark, lake):
    existing = snapshot(toko=None, id_campaign="A")
    incoming = snapshot(toko="A", id_campaign=None)
    lake.adopt(
        silver=build_silver_df(make_bronze_df(spark, existing), make_rules_df(spark))
    )
    assert merge_into_silver(
        lake, make_bronze_df(spark, incoming), make_rules_df(spark), null_safe=True
    ) == MergeReport(1)


def test_republishing_joins_only_hashes(spark, lake, tmp_path, monkeypatch):
    load_df = make_bronze_df(spark, *ADS)
    lake.loads.write(RUN, load_df)
    lake.append_load(RUN)
    spark.sql(f"CREATE DATABASE twice LOCATION '{tmp_path / 'warehouse'}'")
    df_class, column_counts = type(load_df), []
    original_write = df_class.write.fget

    def write_spy(df):
        if len({path.rpartition("/")[0] for path in df.inputFiles()}) > 1:
            column_counts.append(len(df.columns))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    assert [publish_run(lake, RUN.key, "twice.ads") for _ in range(2)] == [400, 0]
    assert sorted_tuples(spark.table("twice.ads")) == sorted_tuples(load_df)
    assert column_counts == [1]


def test_merge_skips_key_shuffle_for_new_keys_with_single_snapshot(
    spark, lake, rows_given_to
):
    source_df = make_bronze_df(
        spark,
        *ADS,
        ADS[0],
        snapshot("2025-03-09", id_video=" 7", biaya=7),
        snapshot(toko="zero"),
    )
    rules_df = make_rules_df(spark, rule(3), rule(0, toko="zero"))
    expected = sorted_tuples(build_silver_df(source_df, rules_df))
    shuffled_counts = rows_given_to(bronze, "first_per_key")
    assert merge_into_silver(lake, source_df, rules_df) == MergeReport(
        inserted=400, set_aside=1
    )
    assert sorted_tuples(lake.silver.read()) == expected
    assert 4 <= sum(shuffled_counts) < 20


def test_restarted_run_shuffles_only_potential_duplicates_by_key(
    spark, lake, rows_given_to
):
    ads = [sheet_row(id_video=str(i)) for i in range(400)]
    duplicate = sheet_row(id_video=" 7", toko="SHOP", tanggal="4/3/25")
    revised = sheet_row(id_video="8", biaya="5")
    inputs = (
        sheet_rows(spark, [*ads, duplicate, revised]),
        registry(spark),
        make_rules_df(spark),
    )
    shuffled_counts = rows_given_to(bronze, "first_per_key")
    for stop_after in (Step.BRONZE, Step.SILVER, None):
        run_daily(lake, RUN, *inputs, stop_after=stop_after)
    assert sorted_tuples(lake.loads.read(RUN), "row_id") == [
        (row_id,) for row_id in (*range(1, 401), 402)
    ]
    assert lake.silver.read().count() == 400
    assert 6 <= sum(shuffled_counts) < 20


def test_null_safe_merge_shuffles_only_changed_target_rows_by_key(
    spark, lake, rows_given_to
):
    rules_df = make_rules_df(spark)
    null_shop = snapshot(toko=None)
    revised = snapshot("2025-03-09", id_video="7", biaya=7)
    target_df = build_silver_df(make_bronze_df(spark, *ADS, null_shop), rules_df)
    lake.adopt(silver=target_df.union(target_df.filter("toko IS NULL")))
    shuffled_counts = rows_given_to(merge, "without_repeated_keys")
    assert merge_into_silver(
        lake, make_bronze_df(spark, revised), rules_df, null_safe=True
    ) == MergeReport(updated=1)
    assert sorted_tuples(lake.silver.read()) == sorted_tuples(
        build_silver_df(make_bronze_df(spark, *ADS, null_shop, revised), rules_df)
    )
    assert 3 <= sum(shuffled_counts) < 20
