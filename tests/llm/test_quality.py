import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheetlake.llm.quality import (
    domain_of,
    drop_low_quality,
    fit_prior,
    evaluate_documents,
    evaluate_hosts,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    table,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_crawl_rows(**hosts: tuple[int, int]) -> list[tuple]:
    """Build document rows from a (valid count, too-short count) pair for each host."""
    texts = [
        (text, host)
        for host, (n_valid, n_short) in hosts.items()
        for text in [random_text(60, host)] * n_valid + ["no"] * n_short
    ]
    return [(doc_id, *text) for doc_id, text in enumerate(texts)]


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "A", "é😀", "#", "|", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    rows = (
        [(n, "".join(rng.choices(parts, k=n))) for n in range(250)]
        + edge_case_rows()
        + [(300, "a " * 50_000)]
    )
    evaluated_df = evaluate_documents(make_documents_df(spark, rows))
    assert row_multiset(evaluated_df.select("doc_id", *SIGNALS)) == row_multiset(
        (row[0], *expected_signals(row[1])) for row in rows
    )


def test_values_at_threshold_pass(spark):
    cases = {
        random_text(49, 1): ["too_short"],
        random_text(50, 1): [],
        f"{random_text(15, 2)} {random_text(30, 3)} {random_text(15, 2)}": [],
        f"{random_text(15, 2)} {random_text(29, 3)} {random_text(15, 2)}": [
            "repetitive"
        ],
        random_text(50, 1) + "#" * 5: [],
        random_text(50, 1) + "#" * 6: ["symbol_heavy"],
        random_text(50, 1) + "\nend" * 3: [],
        random_text(50, 1) + "\nend" * 4: ["repeated_lines"],
    }
    results = sorted(
        evaluate_documents(make_documents_df(spark, enumerate(cases))).collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_host_is_rejected_only_with_sufficient_sample_size(spark):
    normal_hosts = {f"site{n}": (20 - n % 4, n % 4) for n in range(40)}
    rows = make_crawl_rows(spam=(5, 45), tiny=(1, 2), **normal_hosts) + [
        (-1, random_text(60, 0), None),
        *[(-2, "no", None)] * 50,
    ]
    passing_df = evaluate_documents(make_documents_df(spark, rows)).filter(
        "size(failed_rules) = 0"
    )
    result_by_host = {row.host: row for row in passing_df.collect()}
    assert [host for host, row in result_by_host.items() if not row.kept] == ["spam"]
    assert (
        result_by_host["tiny"].host_rate < 0.5 < result_by_host["spam"].host_rate < 0.9
    )
    assert result_by_host[None].host_rate is None


def test_failures_are_counted_by_host_and_rule(spark):
    evaluated_df = table(
        spark,
        "host string, failed_rules array<string>",
        [("a", ["x", "y"]), ("a", ["x"]), ("a", [])],
    )
    (host,) = evaluate_hosts(evaluated_df, {"x": "true", "y": "true"}).collect()
    assert (host.n_docs, host.n_failed, host.failures.asDict()) == (
        3,
        2,
        {"x": 2, "y": 1},
    )


def test_keeps_valid_documents_when_all_hosts_are_low_quality(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, make_crawl_rows(a=(4, 16), b=(5, 15), c=(3, 17)))
        ).count()
        == 12
    )


def test_prior_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_prior(
        table(spark, "n_docs long, n_failed long", counts)
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5), (7, 7)]]
)
def test_prior_is_strong_without_evidence_of_between_host_variance(spark, counts):
    assert fit_prior(table(spark, "n_docs long, n_failed long", counts)).strength > 1e5


def test_extracts_normalized_domain(spark):
    cases = {
        "HTTPS://me@WWW.Example.com:8080/a?b=c@d": "example.com",
        "http://m.news.example.org./#top": "news.example.org",
        "m.test": "m.test",
        "http://[::1]:80/": "[::1]",
        " src0 ": "src0",
        "": None,
        None: None,
    }
    assert (
        dict(
            make_documents_df(spark, enumerate(cases))
            .select("text", domain_of(col("text")))
            .collect()
        )
        == cases
    )


def test_filter_returns_passing_edge_case_rows_unchanged(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df) == row_multiset(
        row for row in docs_df.collect() if expected_signals(row.text)[0] >= 50
    )
    assert drop_low_quality(docs_df.limit(0)).isEmpty()
