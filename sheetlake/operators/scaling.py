"""Scaling rules: periods in which a shop reported inflated amounts that must be divided by a factor."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    ifnull,
    inline,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
)

from sheetlake.functions.numbers import divide_amount
from sheetlake.functions.text import canonical
from sheetlake.operators.relational import lookup_join
from sheetlake.schemas import FACTOR_TYPE, MONEY_COLUMN_MAP

OPEN_END = date(9999, 12, 31)


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise shop names, fill null end dates, and add a `usable` flag and the effective `factor`."""
    end_date = ifnull("end_date", lit(OPEN_END))
    is_usable = col("toko").isNotNull() & (col("start_date") <= end_date)
    return rules.select(
        canonical("toko").alias("toko"),
        "start_date",
        end_date.alias("end_date"),
        "scale_factor",
        ifnull("scale_factor", lit(1)).alias("factor"),
        ifnull(is_usable, lit(False)).alias("usable"),
    )


def scaling_periods(rules: DataFrame) -> DataFrame:
    """Split each shop's rules into non-overlapping periods from `first_day` to `last_day`.

    A period has `n_rules` active rules, and either one `scale_factor` or a `problem`: 'conflict' if their
    factors differ, 'zero_factor' if they are all 0. Joining ad rows to periods instead of rules prevents
    duplicate or overlapping rules from causing join fan-out, and bounds the work per row by the number of
    calendar days rather than the number of rules.
    """
    boundaries = array(
        struct(col("start_date").alias("day"), lit(1).alias("step")),
        struct(date_add("end_date", 1).alias("day"), lit(-1).alias("step")),
    )
    rule_deltas = (
        normalise_rules(rules)
        .filter("usable")
        .select("toko", "factor", inline(boundaries))
        .groupBy("toko", "factor", "day")
        .agg(F.sum("step").alias("step"))
    )

    # A factor becomes active (1) when its first rule starts and inactive (-1) after its last rule ends.
    active_rule_count = F.sum("step").over(
        Window.partitionBy("toko", "factor").orderBy("day")
    )
    factor_delta = (active_rule_count > 0).cast("byte") - (
        active_rule_count > col("step")
    ).cast("byte")
    daily_deltas = (
        rule_deltas.withColumn("switch", factor_delta)
        .groupBy("toko", "day")
        .agg(
            F.sum("step").alias("n_rules"),
            F.sum("switch").alias("n_factors"),
            F.sum(col("switch") * col("factor")).alias("factor_sum"),
        )
    )

    shop_window = Window.partitionBy("toko").orderBy("day")
    periods = daily_deltas.select(
        "toko",
        col("day").alias("first_day"),
        date_sub(lead("day").over(shop_window), 1).alias("last_day"),
        *(
            F.sum(name).over(shop_window).alias(name)
            for name in ("n_rules", "n_factors", "factor_sum")
        ),
    )
    problem = when(col("n_factors") > 1, "conflict").when(
        col("factor_sum") == 0, "zero_factor"
    )
    return periods.filter("n_rules > 0").select(
        "toko",
        "first_day",
        "last_day",
        "n_rules",
        when(problem.isNull(), col("factor_sum"))
        .cast(FACTOR_TYPE)
        .alias("scale_factor"),
        problem.alias("problem"),
    )


def with_scale_factor(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `scale_factor`, `problem` and `n_rules` to rows with a canonical `toko` and a date-typed `tanggal`.

    The factor is 1 where no rule applies and null where there is a problem. The month of the year is part
    of the join key to reduce skew from large shops. Each period is exploded into at most twelve months.
    """
    in_period = col("tanggal").between(col("first_day"), col("last_day"))
    capped_last_day = least("last_day", add_months("first_day", 11))
    months = sequence(
        trunc("first_day", "month"), capped_last_day, expr("INTERVAL 1 MONTH")
    )
    monthly_df = periods.withColumn("_month", explode(months)).withColumn(
        "_month", month("_month")
    )
    joined_df = lookup_join(
        rows.withColumn("_month", month("tanggal")),
        monthly_df,
        ["toko", "_month"],
        where=in_period,
    )
    factor = when(col("problem").isNull(), ifnull("scale_factor", lit(1)))
    return joined_df.withColumn("scale_factor", factor).drop(
        "first_day", "last_day", "_month"
    )


@cache
def _scaled_amounts() -> dict[str, Column]:
    return {
        scaled: divide_amount(col(raw), col("scale_factor"))
        for raw, scaled in MONEY_COLUMN_MAP.items()
    }


def scale_money(snapshots: DataFrame, periods: DataFrame) -> DataFrame:
    """Apply `with_scale_factor` and add `spend`, `cpo` and `revenue_gross`: bronze amounts divided by the factor."""
    return with_scale_factor(snapshots, periods).withColumns(_scaled_amounts())
