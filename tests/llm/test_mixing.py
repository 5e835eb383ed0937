import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from sheetlake.llm import queries
from sheetlake.llm.mixing import (
    mix_sources,
    poisson_quantile,
    poisson_table,
    repetition_rates,
)
from tests.llm.corpus import row_multiset, make_documents_df, edge_case_rows, table


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 3600 + ["books"] * 400 + [None] * 100
    return make_documents_df(
        spark, ((doc_id, "123456789", source) for doc_id, source in enumerate(sources))
    )


def quantile(mean: float, probability: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_naive_cdf_inversion(spark):
    cases = [
        (mean, p)
        for mean in (1e-9, 0.3, 1.0, 7.5, 119.0, 900.0, 5e4)
        for p in (1e-9, 0.01, 0.37, 0.5, 0.9999)
    ]
    quantiles_df = table(spark, "mean double, p double", cases).select(
        "*", poisson_quantile(poisson_table(col("mean")), col("p"))
    )
    assert row_multiset(quantiles_df) == row_multiset(
        (*case, quantile(*case)) for case in cases
    )


def test_rates_follow_weights_or_temperature(docs):
    def collect_rates(**options) -> dict:
        return dict(
            repetition_rates(docs, **options).select("source", "rate").collect()
        )

    assert collect_rates(temperature=1) == pytest.approx(
        {"web": 1, "books": 1, None: 1}
    )
    assert collect_rates() == pytest.approx(
        {"web": 4100 * 6 / 9 / 3600, "books": 4100 * 2 / 9 / 400, None: 4100 / 9 / 100}
    )
    assert collect_rates(
        weights={"books": 3, None: 1, "gone": 4}, epochs=2
    ) == pytest.approx({"web": 0, "books": 8200 * 0.75 / 400, None: 8200 * 0.25 / 100})
    with pytest.raises(ValueError):
        collect_rates(weights={"web": -1})


def test_mixture_is_weighted_poisson_sampled_and_shuffled(docs):
    mixed_rows = mix_sources(
        docs, {"web": 1, "books": 1}, epochs=2, numbered=True
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 4100, "books": 4100}, rel=0.05
    )

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy_no) for row in mixed_rows} == {
        (i, copy_no) for i, n in copy_counts.items() for copy_no in range(n)
    }
    assert all(row.n_copies == copy_counts[row.doc_id] for row in mixed_rows)
    assert np.var([copy_counts[doc_id] for doc_id in range(3600)]) == pytest.approx(
        4100 / 3600, rel=0.1
    )

    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.05
    )


def test_mixture_depends_on_seed_not_partitioning(docs):
    def collect_mixed_ids(df, seed: int) -> list:
        return mix_sources(df, seed=seed).select("doc_id").collect()

    assert (
        collect_mixed_ids(docs, 0)
        == collect_mixed_ids(docs.repartition(3), 0)
        != collect_mixed_ids(docs, 1)
    )


def test_high_rate_generates_copies_in_multiple_batches(spark):
    mixed_df = mix_sources(
        make_documents_df(spark, [(1, "x", "a")]), epochs=150_000, numbered=True
    )
    n_rows, n_distinct_copies, n_copies = mixed_df.agg(
        F.count("*"), count_distinct("copy_no"), F.max("n_copies")
    ).first()
    assert n_rows == n_distinct_copies == n_copies == pytest.approx(150_000, rel=0.02)


def test_edge_case_rows_are_sampled_unchanged(spark):
    edge_case_df = make_documents_df(spark, edge_case_rows())
    mixed_df = mix_sources(edge_case_df, temperature=1, epochs=12)
    copy_counts = row_multiset(mixed_df)
    assert mixed_df.columns == edge_case_df.columns and set(copy_counts) == set(
        row_multiset(edge_case_df)
    )
    assert all(n % 2 == 0 for row, n in copy_counts.items() if row[0] == 9004)
    assert (
        mix_sources(edge_case_df.limit(0)).isEmpty()
        and mix_sources(edge_case_df, {}).isEmpty()
    )


def test_source_mixture_query(spark, ordinary_folder):
    docs_df = queries.read_table(spark, ordinary_folder, "documents")
    copy_counts = row_multiset(
        queries.source_mixture(spark, ordinary_folder).select(*docs_df.columns)
    )
    assert set(copy_counts) <= set(
        row_multiset(docs_df)
    ) and copy_counts.total() == pytest.approx(docs_df.count(), rel=0.15)
