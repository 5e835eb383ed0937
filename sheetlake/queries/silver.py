"""Queries that scale monetary amounts, build silver rows and merge them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sheetlake.audits import money
from sheetlake.operators import merge, scaling, silver
from sheetlake.plans import silver as jobs
from sheetlake.queries.inputs import Inputs
from sheetlake.schemas import KEY_COLUMNS, MONEY_COLUMN_MAP, SILVER_COLUMNS


def _merge_into_silver_copy(inputs: Inputs, **options: bool) -> DataFrame:
    lake = inputs.new_lake("silver")
    jobs.merge_into_silver(
        lake, inputs["bronze_ads"], inputs["scaling_rules"], **options
    )
    return lake.silver.read()


def scaling_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective scaling periods per shop, each with a scale factor or a problem."""
    return Inputs(spark, folder).periods


def scaling_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each scaling rule's coverage and conflicts, so it can be fixed before a merge."""
    inputs = Inputs(spark, folder)
    return money.scaling_rule_audit(inputs["scaling_rules"], inputs["bronze_ads"])


def scaled_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return scaled spend, cost per order and revenue per ad and day, with the factor or why none applied."""
    inputs = Inputs(spark, folder)
    scaled_df = scaling.scale_money(inputs.latest, inputs.periods)
    return scaled_df.select(
        *KEY_COLUMNS, "scale_factor", *MONEY_COLUMN_MAP.values(), "problem"
    )


def silver_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merge source: silver rows derived from bronze, independent of the stored silver table."""
    return Inputs(spark, folder).silver_source.select(*SILVER_COLUMNS)


def clean_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return each silver row's content hash, which the merge uses to distinguish changes from reloads."""
    return Inputs(spark, folder).silver_source.select(*KEY_COLUMNS, "row_hash_clean")


def silver_as_of(
    spark: SparkSession, folder: str, known_before: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Return a point-in-time view of silver, for checking previously reported figures."""
    inputs = Inputs(spark, folder)
    return silver.silver_as_of(inputs["bronze_ads"], inputs.periods, known_before)


def merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actions a merge would take per shop and day, without modifying the table."""
    inputs = Inputs(spark, folder)
    return merge.merge_actions(inputs.silver_source, inputs["silver_ads"])


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new value of each amount or count a merge changes, with their originating runs."""
    inputs = Inputs(spark, folder)
    return merge.change_log(inputs.silver_source, inputs["silver_ads"])


def silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all of bronze into a copy of silver, and return the merged table."""
    return _merge_into_silver_copy(Inputs(spark, folder))


def silver_merge_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge only the rows loaded after silver's latest row, and return the merged table."""
    return _merge_into_silver_copy(Inputs(spark, folder), incremental=True)


def silver_merge_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Merge with null-safe key matching, deduplicating to one row per key, and return the merged table."""
    return _merge_into_silver_copy(Inputs(spark, folder), null_safe=True)


def silver_merge_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Merge in strict mode, aborting without changes on an invalid rule, and return the affected shops and days."""
    inputs = Inputs(spark, folder)
    try:
        _merge_into_silver_copy(inputs, strict=True)
    except jobs.MergeRefusedError as exc:
        return exc.reasons
    return jobs.find_scaling_problems(inputs["bronze_ads"], inputs.periods).limit(0)


def merge_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from scratch, print a preview, and return counts that check for missing or duplicate keys."""
    inputs = Inputs(spark, folder)
    lake = inputs.new_lake()
    bronze_df = inputs["bronze_ads"]
    rules_df = inputs["scaling_rules"]
    lake.silver.create()
    jobs.merge_into_silver(lake, bronze_df, rules_df)
    silver_df = lake.silver.read()
    jobs.preview_rows(silver_df).show()
    return jobs.verify_merge(silver_df, bronze_df, rules_df)


def restate_after_rule_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edited scaling rules to a copy of silver, and return their impact per shop and month."""
    inputs = Inputs(spark, folder)
    return jobs.restate_silver(
        inputs.new_lake("silver"), inputs["bronze_ads"], inputs["scaling_rules"]
    )


def metric_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often entered rates disagree with other metrics in the same row, to assess their reliability."""
    return money.metric_consistency(Inputs(spark, folder)["silver_ads"])


def suspect_scale_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a shop's ad costs are outliers and may need a scaling rule."""
    return money.suspect_scale_days(Inputs(spark, folder)["silver_ads"])
