"""Ad performance by shop, campaign, product and posting account. Rates are ratios of sums, not row averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    trunc,
    unix_date,
    when,
)

from sheetlake.functions.numbers import ratio, totals_of
from sheetlake.functions.text import is_valid_id
from sheetlake.operators.relational import lookup_join, running_totals, top_per_key
from sheetlake.sources.scratch import materialize


def _month() -> Column:
    return trunc("tanggal", "month").alias("month")


def shop_daily_kpis(silver: DataFrame) -> DataFrame:
    """Return daily totals per shop with ROI, cost per order, click-through rate and conversion rate."""
    daily_totals = silver.groupBy("toko", "tanggal").agg(
        count("*").alias("n_ads"),
        *totals_of("spend", "revenue_gross", "orders_sku", "impressions", "clicks"),
    )
    return daily_totals.withColumns(
        {
            "roi": ratio("revenue_gross", "spend"),
            "cpo": ratio("spend", "orders_sku"),
            "ctr": ratio("clicks", "impressions"),
            "cvr": ratio("orders_sku", "clicks"),
        }
    )


def campaign_rollup(silver: DataFrame) -> DataFrame:
    """Roll up metrics to campaign-month, shop-month, month and grand total, with the grain given in `level`."""
    metrics = ("spend", "revenue_gross", "orders_sku")
    # Pre-aggregate by product so the rollup expands totals, rather than ad rows, into its four grouping sets.
    product_totals = silver.groupBy(_month(), "toko", "id_campaign", "id_produk").agg(
        count("*").alias("n_rows"), *totals_of(*metrics)
    )
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("toko") == 1, "month")
        .when(grouping("id_campaign") == 1, "shop")
        .otherwise("campaign")
    )
    group_keys = ("month", "toko", "id_campaign")
    rollup_totals = product_totals.rollup(*group_keys).agg(
        level.alias("level"),
        count_distinct("id_produk").alias("n_products"),
        *totals_of("n_rows", *metrics),
    )
    return rollup_totals.select(
        "level",
        *group_keys,
        "n_rows",
        "n_products",
        *metrics,
        ratio("revenue_gross", "spend").alias("roi"),
    )


def top_products(silver: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top products by revenue per shop and month, with their share of the shop's monthly revenue."""
    product_totals = (
        silver.filter("toko != '' AND id_produk != ''")
        .groupBy("toko", _month(), "id_produk")
        .agg(*totals_of("revenue_gross", "spend"))
    )
    group_keys = ["toko", "month"]
    top_ranked = top_per_key(
        product_totals,
        group_keys,
        [desc("revenue_gross"), "id_produk"],
        limit,
        "position",
    )
    monthly_revenue = product_totals.groupBy(*group_keys).agg(
        F.sum("revenue_gross").alias("all_revenue")
    )
    return top_ranked.join(monthly_revenue, group_keys).select(
        *group_keys,
        "position",
        "id_produk",
        "revenue_gross",
        "spend",
        ratio("revenue_gross", "all_revenue").alias("revenue_share"),
    )


def rolling_campaign_roi(silver: DataFrame) -> DataFrame:
    """Return ROI per campaign and date over the trailing seven calendar days and the preceding seven."""
    daily_totals = silver.groupBy("toko", "id_campaign", "tanggal").agg(
        *totals_of("spend", "revenue_gross")
    )
    campaign_window = Window.partitionBy("toko", "id_campaign").orderBy("day_number")

    def sum_7d(name: str, offset_days: int) -> Column:
        return F.sum(name).over(
            campaign_window.rangeBetween(-offset_days - 6, -offset_days)
        )

    return daily_totals.withColumn("day_number", unix_date("tanggal")).select(
        "toko",
        "id_campaign",
        "tanggal",
        sum_7d("spend", 0).alias("spend_7d"),
        sum_7d("revenue_gross", 0).alias("revenue_7d"),
        ratio(sum_7d("revenue_gross", 0), sum_7d("spend", 0)).alias("roi_7d"),
        ratio(sum_7d("revenue_gross", 7), sum_7d("spend", 7)).alias("roi_prior_7d"),
    )


def account_leaderboard(silver: DataFrame) -> DataFrame:
    """Rank posting accounts by revenue and compute the cumulative revenue share at each rank."""
    accounts = (
        silver.filter(is_valid_id("akun_tiktok"))
        .groupBy("akun_tiktok")
        .agg(
            count_distinct("toko").alias("n_shops"),
            count_distinct("id_video").alias("n_videos"),
            *totals_of("spend", "revenue_gross"),
        )
    )
    accounts = materialize(accounts, "accounts")
    tie_groups = accounts.groupBy("revenue_gross").agg(
        count("*").alias("tied"), F.sum("revenue_gross").alias("sum")
    )
    cumulative = running_totals(
        tie_groups,
        [],
        [desc("revenue_gross")],
        accounts=col("tied"),
        revenue=col("sum"),
    )
    ranks = cumulative.select(
        "revenue_gross",
        (col("accounts") - col("tied") + 1).alias("revenue_rank"),
        ratio("revenue", accounts.agg(F.sum("revenue_gross")).scalar()).alias(
            "cumulative_share"
        ),
    )
    return lookup_join(accounts, ranks, ["revenue_gross"])


def spend_response(silver: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log revenue on log spend per shop. The slope is the elasticity.

    A shop needs at least three ad days with positive spend and revenue, and two distinct spend values.
    """
    log_spend = ln("spend")
    log_revenue = ln("revenue_gross")
    is_constant_revenue = F.min("revenue_gross") == F.max("revenue_gross")
    fits = (
        silver.filter("spend > 0 AND revenue_gross > 0 AND toko != ''")
        .groupBy("toko")
        .agg(
            count("*").alias("n_rows"),
            when(is_constant_revenue, 0.0)
            .otherwise(regr_slope(log_revenue, log_spend))
            .alias("elasticity"),
            regr_intercept(log_revenue, log_spend).alias("intercept"),
            when(~is_constant_revenue, regr_r2(log_revenue, log_spend)).alias("r2"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
    )
    return fits.filter("n_rows >= 3 AND spend_varies").drop("spend_varies")
