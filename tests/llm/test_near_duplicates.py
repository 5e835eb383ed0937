"""Test near-duplicate grouping against an all-pairs comparison. The duplicates and their edits are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from sheetlake.llm import bucket_links
from sheetlake.llm.minhash import CirculantMinHash, permutations
from sheetlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from sheetlake.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    LOWER_ASCII,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    table,
)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def expected_components(shingle_sets: dict[int, set]) -> dict[int, int]:
    component_ids = {node: node for node in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            merged_ids = component_ids[left], component_ids[right]
            component_ids = {
                node: min(merged_ids) if label in merged_ids else label
                for node, label in component_ids.items()
            }
    return component_ids


def test_signature_uses_initial_and_circularly_shifted_permutations():
    minhash = CirculantMinHash(bands=4, rows=3, universe_bits=6)
    first_perm, shifted_perms = permutations(minhash)
    second_perm = shifted_perms[:, 0]
    indices = np.array([3, 17, 40, 63])
    assert sorted(first_perm) == sorted(second_perm) == list(range(64))
    assert list(minhash.signature(indices - 640)) == [
        np.roll(second_perm, -shift)[first_perm[indices]].min() for shift in range(12)
    ]


@pytest.mark.parametrize("size", [10, 5000])
def test_signatures_estimate_jaccard_similarity(size):
    minhash = CirculantMinHash()
    rng = np.random.default_rng(size)
    unions = rng.integers(-(2**63), 2**63, (200, size))
    n_excluded = size // 10
    matches = np.array(
        [
            minhash.signature(union[n_excluded:])
            == minhash.signature(union[:-n_excluded])
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert (
        matches.reshape(200, minhash.bands, minhash.rows).all(axis=2).any(axis=1).all()
    )


@pytest.mark.parametrize("block_shingles", [150, 250_000])
def test_single_bucket_components_are_exact_for_any_block_size(spark, block_shingles):
    rng = random.Random(1)
    shingle_sets = {
        node: set(rng.sample(range(14), rng.randint(5, 9))) for node in range(150)
    }
    shingle_sets |= {
        node: {*range(8), *range(10 * node, 10 * node + node % 4)}
        for node in range(150, 190)
    }
    members_df = table(
        spark,
        "bucket long, node long, leader long",
        [(1, node, 0) for node in shingle_sets],
    )
    shingles_df = table(
        spark,
        "node long, n_shingles long, shingles array<long>",
        [(n, len(s), s) for n, s in shingle_sets.items()],
    )
    with ScratchSpace(spark) as scratch:
        component_ids = dict(
            bucket_links.find_similarity_components(
                members_df, shingles_df, 80, block_shingles, scratch
            ).collect()
        )
    assert component_ids == {
        node: label
        for node, label in expected_components(shingle_sets).items()
        if node != label
    }
    assert len(set(component_ids.values())) > 5


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs_comparison(spark, size):
    rng = random.Random(size)
    shared_prefix = random_text(60, "shared")
    chain_words = random_text(300, "chain").split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        f"{shared_prefix} {random_text(rng.randint(1, 40), n)}" for n in range(80)
    ]
    for cluster in range(4):
        words = random_text(120, cluster).split()
        texts += [
            " ".join("x" if rng.random() < 0.1 / size else word for word in words)
            for _ in range(30)
        ]
    texts += [random_text(n + size - 1, "limit") for n in (8, 10)] + [
        random_text(n + size - 1, "under") for n in (79, 100)
    ]
    texts += [
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "",
        "",
        None,
        *[random_text(9, "copy")] * 40,
    ]
    rng.shuffle(texts)

    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in enumerate(texts)}
    component_ids = expected_components(shingle_sets)
    expected = [
        (
            i,
            len(shingle_sets[i]),
            component_ids[i],
            i == component_ids[i],
            list(component_ids.values()).count(component_ids[i]),
        )
        for i in shingle_sets
    ]
    assert row_multiset(
        group_near_duplicates(
            make_documents_df(spark, enumerate(texts)), SimilarityConfig(size)
        )
    ) == row_multiset(expected)


def test_skips_tiling_when_duplicates_match_only_the_original(spark, monkeypatch):
    monkeypatch.delattr(bucket_links, "_tiles")
    original = random_text(100, "original")
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*(f"{original} {random_text(20, n)}" for n in range(500)), original]
        ),
    )
    assert row_multiset(group_near_duplicates(docs_df).select("component_id")) == {
        (0,): 501
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            (None, random_text(64, "other")),
            (9002, "", "a"),
            (9009, random_text(54, "one")),
        ],
    )
    assert row_multiset(
        group_near_duplicates(docs_df).drop("component_size")
    ) == row_multiset(
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (9001, 9002, 9002, 9003, None)],
            *[(None, 56, None, True), (9004, 66, 9004, True), (9004, 66, 9004, True)],
            *[
                (9005, 51, 9005, True),
                (9009, 50, 9005, False),
                (9005, 61, 9005, True),
                (None, 60, 9005, False),
            ],
            *[(9006, 1, 9006, True), (9007, 59_996, 9007, True)],
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and row_multiset(
        deduplicated_df
    ) == row_multiset(set(row_multiset(make_documents_df(spark, edge_case_rows()))))


def test_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
