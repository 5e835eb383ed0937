"""Compare approximate aggregates and samples with exact results."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql.functions import explode, lit, sequence

from sheetlake.analytics import estimates
from sheetlake.audits.cells import review_sample
from sheetlake.functions.text import WHITE_SPACE
from sheetlake.operators.validation import validate_rows
from sheetlake.queries import analytics, validation
from sheetlake.schemas import SILVER
from tests.comparing import connect, sorted_tuples, connect_with_results
from tests.samples import make_bronze_df, make_df, sheet_row, sheet_rows, snapshot


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_key_counts_within_tolerance(spark, folder):
    counts_sql = "SELECT source_id, count(*), count(DISTINCT ad_key) FROM keyed_bronze GROUP BY ROLLUP (source_id)"
    exact = (
        connect_with_results(folder, "keyed_bronze")
        .sql(f"{counts_sql} ORDER BY 1 NULLS FIRST")
        .fetchall()
    )
    for actual, expected in zip(
        sorted_tuples(analytics.approx_key_counts(spark, folder)), exact, strict=True
    ):
        assert actual[:2] == expected[:2] and is_close(actual[2], expected[2])


def test_approx_key_counts_when_cardinality_far_exceeds_sketch_size(spark):
    video_ids = explode(sequence(lit(1), lit(300_000)).cast("array<string>"))
    counts_df = estimates.approx_key_counts(
        make_bronze_df(spark, snapshot()).withColumn("id_video", video_ids)
    )
    assert all(
        is_close(estimate, 300_000)
        for (estimate,) in sorted_tuples(counts_df, "est_keys")
    )


def assert_approx_quantiles(estimated: tuple, amounts: list) -> None:
    for estimate, probability in zip(estimated, (0.5, 0.9, 0.99), strict=True):
        ranks = [
            rank for rank, amount in enumerate(sorted(amounts), 1) if amount == estimate
        ]
        assert any(
            abs(rank - probability * len(amounts)) <= 0.01 * len(amounts) + 1
            for rank in ranks
        )


def test_approx_spend_quantiles_within_tolerance(spark, folder):
    spend_by_shop = dict(
        connect(folder)
        .sql("SELECT toko, list(spend) FROM silver_ads WHERE spend > 0 GROUP BY 1")
        .fetchall()
    )
    estimated = sorted_tuples(analytics.approx_spend_quantiles(spark, folder))
    assert {shop: n_rows for shop, n_rows, *_ in estimated} == {
        shop: len(amounts) for shop, amounts in spend_by_shop.items()
    }
    for shop, _, *quantiles in estimated:
        assert_approx_quantiles(quantiles, spend_by_shop[shop])


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amounts = [Decimal(f"{n}000000000.333333333") for n in range(1, 201)]
    [row] = sorted_tuples(
        estimates.approx_spend_quantiles(
            make_df(spark, SILVER, ({"spend": amount} for amount in amounts))
        )
    )
    assert_approx_quantiles(row[2:], amounts)


def test_approx_active_videos_within_tolerance(spark, folder):
    exact = connect(folder).sql("""
        WITH active AS (FROM silver_ads WHERE impressions > 0 AND id_video NOT IN ('', '-', 'N/A'))
        SELECT d.tanggal, count(DISTINCT id_video) FILTER (a.tanggal = d.tanggal), count(DISTINCT id_video)
        FROM (SELECT DISTINCT tanggal FROM active) d JOIN active a ON d.tanggal - a.tanggal BETWEEN 0 AND 27
        GROUP BY 1 ORDER BY 1""")
    for actual, expected in zip(
        sorted_tuples(analytics.approx_active_videos(spark, folder)),
        exact.fetchall(),
        strict=True,
    ):
        assert (
            actual[0] == expected[0]
            and is_close(actual[1], expected[1])
            and is_close(actual[2], expected[2])
        )


def test_frequent_bad_values_match_exact_counts(spark, folder):
    cells = (
        connect_with_results(folder, "corrupt_cells")
        .sql("SELECT cell FROM corrupt_cells")
        .fetchall()
    )
    texts = [cell.strip(WHITE_SPACE) for (cell,) in cells]
    frequent = {
        (text, texts.count(text), len(texts))
        for text in texts
        if texts.count(text) >= 0.01 * len(texts)
    }
    assert sorted_tuples(validation.frequent_bad_values(spark, folder)) == sorted(
        frequent
    )


def test_review_sample_is_stratified_without_replacement(spark, folder):
    columns = ("sheet_name", "error_reason", "row_id", "tanggal", "biaya")
    db = connect_with_results(folder, "validate_and_quarantine")
    groups = defaultdict(set)
    sampled = defaultdict(list)
    for row in db.sql(
        f"SELECT {', '.join(columns)} FROM validate_and_quarantine"
    ).fetchall():
        groups[row[:2]].add(row)
    for sample_rank, group_size, *row in sorted_tuples(
        validation.quarantine_review_sample(spark, folder),
        "draw",
        "group_rows",
        *columns,
    ):
        group_key = tuple(row[:2])
        assert group_size == len(groups[group_key]) and tuple(row) in groups[
            group_key
        ] - set(sampled[group_key])
        sampled[group_key].append(tuple(row))
        assert sample_rank == len(sampled[group_key])
    assert all(
        len(sampled[group_key]) == min(5, len(rows))
        for group_key, rows in groups.items()
    )


def test_review_sample_is_uniform_and_independent_of_row_order(spark):
    # The invalid value is synthetic. Each of the 200 tabs has ten invalid rows, half of which are sampled.
    rows = [
        sheet_row(row_id=row_id, sheet_name=f"tab {row_id // 10}", biaya="junk")
        for row_id in range(2000)
    ]
    forward_df, reversed_df = (
        review_sample(validate_rows(sheet_rows(spark, ordered_rows)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert sorted_tuples(forward_df) == sorted_tuples(reversed_df)
    positions = [row_id % 10 for (row_id,) in sorted_tuples(forward_df, "row_id")]
    assert all(70 <= positions.count(position) <= 130 for position in range(10))
