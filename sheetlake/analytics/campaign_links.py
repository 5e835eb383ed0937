"""Find groups of campaigns that share videos and therefore cannot be evaluated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, ifnull, lit

from sheetlake.functions.text import canonical, is_valid_id
from sheetlake.operators.components import connected_components
from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import ScratchSpace, materialize


def linked_campaigns(bronze: DataFrame) -> DataFrame:
    """Return each campaign with its connected component's id (lowest campaign id), size and video count."""
    pairs = bronze.select(
        *(canonical(name).alias(name) for name in ("id_campaign", "id_video"))
    ).distinct()
    pairs = materialize(pairs.filter("id_campaign != ''"), "campaign-videos")
    valid_pairs = pairs.filter(is_valid_id("id_video"))

    # Link each video's campaigns to the one with the lowest id to avoid generating all pairwise edges.
    min_campaigns = valid_pairs.groupBy("id_video").agg(
        F.min("id_campaign").alias("low")
    )
    edges = lookup_join(valid_pairs, min_campaigns, ["id_video"], "inner").selectExpr(
        "id_campaign AS high", "low"
    )
    with ScratchSpace(bronze.sparkSession) as scratch:
        components = connected_components(
            edges.filter("high != low").distinct(), scratch
        )
        components = materialize(
            components.toDF("id_campaign", "group_id"), "campaign-groups"
        )

    # Attribute each video to its lowest campaign id so it is counted only once in its component.
    video_counts = min_campaigns.groupBy(col("low").alias("id_campaign")).agg(
        count("*").alias("n_videos")
    )
    campaigns = (
        pairs.select("id_campaign")
        .distinct()
        .join(components, "id_campaign", "left")
        .withColumn("group_id", coalesce("group_id", "id_campaign"))
    )
    group_stats = (
        campaigns.join(video_counts, "id_campaign", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            F.sum(ifnull("n_videos", lit(0))).alias("group_videos"),
        )
    )
    return lookup_join(campaigns, group_stats, ["group_id"], "inner")
