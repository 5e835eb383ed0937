"""Data quality checks for scaling rules and for monetary amounts and rates in silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    median,
    struct,
    when,
)

from sheetlake.functions.numbers import ratio
from sheetlake.operators.bronze import keys_per_shop_day
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.scaling import normalise_rules
from sheetlake.sources.scratch import materialize

_RULE = ("toko", "start_date", "end_date", "scale_factor")

# Maps each reported rate to its (numerator, denominator, tolerance).
_METRICS = {
    "ctr": ("clicks", "impressions", 0.001),
    "cvr": ("orders_sku", "clicks", 0.001),
    "roi": ("revenue_gross", "spend", 0.01),
}


def scaling_rule_audit(rules: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the occurrences, conflicting rules and covered ad keys for each distinct rule.

    To avoid a pairwise self-join, overlapping rules are counted with running sums per shop. Overlapping
    rules with the same factor, including the rule itself, are counted the same way and subtracted.
    """
    distinct_rules = (
        normalise_rules(rules)
        .groupBy(*_RULE, "factor", "usable")
        .agg(count("*").alias("copies"))
    )
    distinct_rules = materialize(distinct_rules, "rules")
    usable_rules = distinct_rules.filter("usable").withColumn("weight", lit(1))
    shop_days = keys_per_shop_day(bronze).selectExpr(
        "toko", "tanggal AS start_date", "tanggal AS end_date", "n_keys AS weight"
    )
    audited = distinct_rules
    for counts in (
        _overlapping_weight(usable_rules, usable_rules, ["toko"], "overlapping"),
        _overlapping_weight(usable_rules, usable_rules, ["toko", "factor"], "agreeing"),
        _overlapping_weight(usable_rules, shop_days, ["toko"], "covered_keys"),
    ):
        audited = lookup_join(audited, counts, _RULE)
    return audited.selectExpr(
        *_RULE,
        "copies",
        "usable",
        "factor = 0 AS zero_factor",
        "ifnull(overlapping - agreeing, 0) AS n_conflicts",
        "ifnull(covered_keys, 0) AS covered_keys",
    )


def _overlapping_weight(
    rules: DataFrame, intervals: DataFrame, keys: Sequence[str], alias: str
) -> DataFrame:
    """For each rule, sum the `weight` of the intervals that match on `keys` and overlap its date range.

    This equals the weight of intervals starting on or before the rule's end date, minus the weight of those
    ending before its start date. Both are running sums over a timeline with one row per group and day.
    """
    endpoints = rules.selectExpr(
        *_RULE, "factor", "stack(2, end_date, true, start_date, false) AS (day, at_end)"
    )
    events = intervals.selectExpr(
        *keys,
        "stack(2, start_date, bigint(weight), 0L, end_date + 1, 0L, bigint(weight)) AS (day, begun, ended)",
    )
    by_day = events.union(endpoints.selectExpr(*keys, "day", "0", "0")).groupBy(
        *keys, "day"
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    timeline = by_day.agg(
        *(
            F.sum(F.sum(name)).over(running_window).alias(name)
            for name in ("begun", "ended")
        )
    )
    weight = when(col("at_end"), col("begun")).otherwise(-col("ended"))
    return (
        lookup_join(endpoints, timeline, [*keys, "day"], "inner")
        .groupBy(*_RULE)
        .agg(F.sum(weight).alias(alias))
    )


def metric_consistency(silver: DataFrame) -> DataFrame:
    """Count reported rates that are missing or differ from the recomputed value, per shop and metric."""

    def summarize_metric(
        metric: str, numerator: str, denominator: str, tolerance: float
    ) -> Column:
        is_computable = col(numerator).isNotNull() & (col(denominator) > 0)
        deviation = F.round(F.abs(col(metric) - ratio(numerator, denominator)), 9)
        return struct(
            lit(metric).alias("metric"),
            count_if(is_computable).alias("n_computable"),
            count_if(is_computable & col(metric).isNull()).alias("n_missing"),
            count_if(is_computable & (deviation > tolerance)).alias("n_wrong"),
        )

    summaries = array(
        *(
            summarize_metric(metric, *definition)
            for metric, definition in _METRICS.items()
        )
    )
    return (
        silver.groupBy("toko")
        .agg(summaries.alias("tallies"))
        .select("toko", inline("tallies"))
    )


def suspect_scale_days(silver: DataFrame, max_ratio: float = 5.0) -> DataFrame:
    """Return shop days whose cost per thousand impressions (CPM) is an outlier relative to the shop's median.

    The median is exact. It is computed over daily totals, so each window partition has at most one row per day.
    """
    daily_cpm = (
        silver.filter("toko != ''")
        .groupBy("toko", "tanggal")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum(col("impressions").cast("double")).alias("impressions"),
        )
        .filter("spend > 0 AND impressions > 0")
        .select("toko", "tanggal", (1000 * ratio("spend", "impressions")).alias("cpm"))
    )
    return (
        daily_cpm.withColumn(
            "shop_median_cpm", median("cpm").over(Window.partitionBy("toko"))
        )
        .withColumn("ratio", ratio("cpm", "shop_median_cpm"))
        .filter(~F.round("ratio", 9).between(1 / max_ratio, max_ratio))
    )
