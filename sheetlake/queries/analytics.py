"""Queries for ad performance reports, approximate aggregations and predictive models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetlake.analytics import (
    campaign_links,
    creatives,
    estimates,
    history,
    models,
    results,
)
from sheetlake.queries.inputs import Inputs
from sheetlake.sources.scratch import new_scratch_path


def shop_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily KPIs per shop directly from bronze, so they are up to date even before a merge."""
    return results.shop_daily_kpis(Inputs(spark, folder).silver_source)


def campaign_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up spend and performance from campaign level to the grand total."""
    return results.campaign_rollup(Inputs(spark, folder)["silver_ads"])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products by revenue per shop and month, with their revenue share."""
    return results.top_products(Inputs(spark, folder)["silver_ads"])


def rolling_campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling week-over-week ROI per campaign and day to detect trend changes."""
    return results.rolling_campaign_roi(Inputs(spark, folder)["silver_ads"])


def account_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank posting accounts by revenue and report revenue concentration."""
    return results.account_leaderboard(Inputs(spark, folder)["silver_ads"])


def spend_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each shop's elasticity of revenue with respect to spend, to guide budgets."""
    return results.spend_response(Inputs(spark, folder).silver_source)


def video_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute viewer retention per video at each playback milestone, to compare videos across their ads."""
    return creatives.video_retention(Inputs(spark, folder)["silver_ads"])


def retention_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster videos into four segments by retention curve, so similar videos can be managed together."""
    return creatives.retention_clusters(video_retention(spark, folder))


def creative_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through rate by video age to show how often a shop needs new creatives."""
    return creatives.creative_fatigue(Inputs(spark, folder).latest)


def status_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Split each ad's history into contiguous status intervals to measure time spent learning, active and paused."""
    return history.status_spells(Inputs(spark, folder).latest)


def linked_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group campaigns connected by shared videos so they can be evaluated together."""
    return campaign_links.linked_campaigns(Inputs(spark, folder)["bronze_ads"])


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct ad keys per source in bronze, to size a merge without running it."""
    return estimates.approx_key_counts(Inputs(spark, folder)["bronze_ads"])


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily spend per ad for each shop, without sorting."""
    return estimates.approx_spend_quantiles(Inputs(spark, folder)["silver_ads"])


def approx_active_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active videos per day and per four-week window from stored daily sketches."""
    silver = Inputs(spark, folder)["silver_ads"]
    path = new_scratch_path(spark, "daily-video-sketches")
    return estimates.approx_active_videos(
        estimates.store_daily_video_sketches(silver, path)
    )


def scale_fault_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Score each shop-day from the cutoff onward for the risk of inflated amounts, before a scaling rule exists."""
    inputs = Inputs(spark, folder)
    return models.score_scale_faults(inputs.latest, inputs.periods, cutoff)


def expected_orders_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict expected orders per ad and day from clicks, as a baseline for reported orders."""
    return models.predict_expected_orders(Inputs(spark, folder).latest, cutoff)


def shop_orders_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Forecast each shop's orders for the week starting at the cutoff from earlier data, alongside the actuals."""
    return models.forecast_orders(Inputs(spark, folder)["silver_ads"], cutoff)
