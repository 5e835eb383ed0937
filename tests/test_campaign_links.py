"""Compare linked campaign groups with a pure-Python connected components search."""

import random

from sheetlake.analytics.campaign_links import linked_campaigns
from sheetlake.queries import analytics
from tests.comparing import sorted_tuples, connect_with_results
from tests.samples import make_bronze_df, snapshot


def expected_components(pairs: list[tuple[str | None, str]]) -> list[tuple]:
    edges = [
        (campaign, video)
        for campaign, video in pairs
        if campaign and video not in ("", "-", "N/A")
    ]
    unvisited = {campaign for campaign, _ in pairs if campaign}
    rows = []
    while unvisited:
        component, prev_size = {unvisited.pop()}, 0
        while len(component) > prev_size:
            prev_size = len(component)
            videos = {video for campaign, video in edges if campaign in component}
            component |= {campaign for campaign, video in edges if video in videos}
        unvisited -= component
        rows += [
            (campaign, min(component), len(component), len(videos))
            for campaign in component
        ]
    return sorted(rows)


def test_linked_campaigns_match_reference_components(spark, folder):
    pairs = connect_with_results(folder, "latest_snapshot").sql(
        "SELECT DISTINCT id_campaign, id_video FROM latest_snapshot"
    )
    assert sorted_tuples(
        analytics.linked_campaigns(spark, folder)
    ) == expected_components(pairs.fetchall())


def test_handles_long_shuffled_chain_and_high_degree_video(spark):
    chain = random.Random(0).sample([f"C{n}" for n in range(300)], 300)
    pairs = [
        (campaign, f"V{index + offset}")
        for index, campaign in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(f"FAN{n}", "VIRAL") for n in range(300)] + [
        ("ALONE", "-"),
        ("APART", "-"),
        ("", "V1"),
    ]
    bronze_df = make_bronze_df(
        spark,
        *(snapshot(id_campaign=campaign, id_video=video) for campaign, video in pairs),
    )
    assert sorted_tuples(linked_campaigns(bronze_df)) == expected_components(pairs)
