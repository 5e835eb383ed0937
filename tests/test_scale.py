"""Tests of the optimizations for large, skewed data, using query plans and lowered thresholds."""

import re
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from sheetlake.analytics.history import snapshot_history
from sheetlake.operators.bronze import select_loadable_rows
from sheetlake.operators.relational import lookup_join, running_totals
from sheetlake.operators.silver import silver_changes
from sheetlake.operators.validation import (
    error_rows,
    filter_error_day_rows,
    validate_rows,
)
from sheetlake.queries import discover_queries, sql
from sheetlake.queries.inputs import Inputs
from sheetlake.schemas import AMOUNT_TYPE
from sheetlake.sources.scratch import materialize
from tests.comparing import assert_equals_sql, connect, sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_lookup_join_splits_skewed_key_when_table_is_too_large_to_broadcast(
    spark, configure
):
    skew_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(NO_BROADCAST | NO_PARTITION_COALESCING | skew_config)
    skewed_df = spark.range(90_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(90_000).groupBy(F.abs("id").alias("key")).count()
    partition_stats_df = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .agg(F.sum("count"), F.max("text"))
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(NO_PARTITION_COALESCING)
    df = spark.range(1000).selectExpr("id", "if(id % 10 = 0, null, 'hot') AS key")
    totals_df = running_totals(df, [], [desc("id")], total=col("id"))
    assert [total for _, total in sorted_tuples(totals_df, "id", "total")] == list(
        accumulate(range(999, -1, -1))
    )[::-1]
    numbered_df = running_totals(df, ["key"], ["id"], number=lit(1))
    assert [
        number for *_, number in sorted_tuples(numbered_df, "key", "id", "number")
    ] == [*range(1, 101), *range(1, 901)]


def test_running_totals_preserve_decimal_precision(spark, configure):
    configure(NO_PARTITION_COALESCING)
    amount = lit(Decimal(f"{10**25}.000000001")).cast(AMOUNT_TYPE)
    totals_df = running_totals(spark.range(40), [], ["id"], total=amount)
    assert sorted_tuples(totals_df, "total") == [
        (Decimal(f"{n * 10**25}.{n:09d}"),) for n in range(1, 41)
    ]


@pytest.mark.parametrize("name", ["tab_quality", "account_leaderboard"])
def test_global_ranks_are_correct_without_single_partition_window(
    spark, ordinary_folder, configure, plan_of, name
):
    configure(NO_PARTITION_COALESCING)
    ranked_df = discover_queries()[name](spark, ordinary_folder)
    assert not re.search(r"Sort .*\n.*SinglePartition", plan_of(ranked_df))
    assert_equals_sql(ranked_df, connect(ordinary_folder), sql.build_statement(name))


def test_snapshot_history_matches_sql_for_skewed_keys(spark, awkward_folder, configure):
    configure(NO_PARTITION_COALESCING)
    history_df = snapshot_history(
        Inputs(spark, awkward_folder)["bronze_ads"], snapshots_per_task=3
    )
    assert_equals_sql(
        history_df, connect(awkward_folder), sql.build_statement("snapshot_history")
    )


def test_superseded_snapshots_are_dropped_before_single_shuffle(
    spark, ordinary_folder, plan_of
):
    plan = plan_of(discover_queries()["latest_snapshot"](spark, ordinary_folder))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_merge_shuffles_each_side_by_key_once_and_never_by_shop_alone(
    spark, ordinary_folder, configure, plan_of
):
    configure(NO_BROADCAST)
    inputs = Inputs(spark, ordinary_folder)
    plan = plan_of(
        silver_changes(
            inputs["bronze_ads"],
            materialize(inputs.periods, "periods"),
            inputs["silver_ads"],
        )
    )
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert len(shuffles) == 4 and [
        sum(key in shuffle for shuffle in shuffles) for key in ("ad_key", "_month")
    ] == [2, 2]


def test_load_parses_only_date_column_of_skipped_rows(spark, ordinary_folder, plan_of):
    inputs = Inputs(spark, ordinary_folder)
    plan = plan_of(
        select_loadable_rows(
            inputs["sheet_rows"], inputs.stored_watermarks, inputs.repaired_days
        )
    )
    after_join, before_join = plan.split("Join", 1)
    assert re.search(r"\(biaya#", after_join) and not re.search(
        r"\(biaya#", before_join
    )


def test_run_audit_scans_bronze_once(spark, ordinary_folder, plan_of):
    plan = plan_of(discover_queries()["run_audit"](spark, ordinary_folder))
    assert plan.count("FileScan") == 1 and "Expand" not in plan


@pytest.mark.parametrize(
    "name",
    ["incremental_filter", "raw_row_hash", "shop_daily_kpis", "layer_reconciliation"],
)
def test_unused_title_column_is_pruned(spark, ordinary_folder, plan_of, name):
    scans = re.findall(
        "ReadSchema: .*", plan_of(discover_queries()[name](spark, ordinary_folder))
    )
    assert scans and not any("judul_video" in scan for scan in scans)


@pytest.mark.parametrize(
    "name",
    [
        "valid_rows",
        "raw_row_hash",
        "silver_source",
        "silent_misreads",
        "merge_change_log",
    ],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, ordinary_folder, plan_of, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = plan_of(
        discover_queries()[name](spark, ordinary_folder), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_load_and_merge_codegen_stays_below_jit_method_size_limit(
    spark, ordinary_folder, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    inputs = Inputs(spark, ordinary_folder)
    for df in (
        select_loadable_rows(
            inputs["sheet_rows"], inputs.stored_watermarks, inputs.repaired_days
        ),
        error_rows(
            validate_rows(
                filter_error_day_rows(
                    inputs["sheet_rows"], materialize(inputs.tab_days, "days")
                )
            )
        ),
        silver_changes(inputs["bronze_ads"], inputs.periods, inputs["silver_ads"]),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert method_sizes and all(
            0 < int(size) < 8000 for size in method_sizes
        ), method_sizes
