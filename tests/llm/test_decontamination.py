"""Test decontamination against a brute-force alignment search. Benchmark items and their edits are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from sheetlake.llm import queries
from sheetlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(table(spark, "item_id long, text string", items))


def expected_overlaps(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Return the (doc_id, item_id) pairs that align with at least 11 matching words in a 13-word window."""

    def tokenize(text: str) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())

    inverted_index = defaultdict(list)
    overlaps = set()
    for item_id, text in items:
        for item_pos, word in enumerate(tokenize(text)):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in docs:
        hits_by_alignment = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index[word]:
                hits_by_alignment[item_id, doc_pos - item_pos].append(doc_pos)
        overlaps |= {
            (doc_id, item)
            for (item, _), hits in hits_by_alignment.items()
            if any(b - a < 13 for a, b in zip(hits, hits[10:]))
        }
    return overlaps


def test_flags_up_to_two_substitutions_but_not_three(spark):
    item_words = random_text(13, "item").split()
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    quotes = (
        " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )
        for positions in substitutions
    )
    rows = [
        (n, f"{random_text(n % 9, n)} {quote} {random_text(n % 4, -n)}")
        for n, quote in enumerate(quotes)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(item_words))]),
    )
    assert row_multiset(flagged_df.select("doc_id", "contaminated")) == row_multiset(
        (n, len(positions) <= 2) for n, positions in enumerate(substitutions)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError):
        OverlapConfig(masks=("1111111",))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_small_vocabulary_overlaps_match_brute_force(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(1)
    docs, items = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(11, 40)))) for n in range(60)]
        for _ in "ab"
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    ).select("doc_id", "item_id")
    assert set(row_multiset(overlaps_df)) == expected_overlaps(docs, items) != set()


def test_overlap_offsets_with_case_punctuation_and_short_items(spark):
    long = random_text(30, 1)
    short = random_text(7, 2)
    tiny = random_text(6, 3)
    excerpt = ",\n".join(long.upper().split()[5:25])
    rows = [
        (1, f"{random_text(4, 4)} {excerpt}!"),
        (2, f"so {short}"),
        (3, short.rpartition(" ")[0] + " x"),
        (4, tiny),
    ]
    items = [
        (1, long),
        (2, short),
        (3, short),
        (3, short),
        (4, tiny),
        (5, None),
        (6, ""),
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("row_hash")
    assert row_multiset(overlaps_df) == row_multiset(
        [(1, 1, 4, 24, 5), (2, 2, 1, 8, 0), (2, 3, 1, 8, 0)]
    )


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    item_texts = [random_text(20, seed) for seed in ("no id", "twice", "one", 599)]
    docs_df = make_documents_df(spark, edge_case_rows())
    benchmark_df = make_benchmark_df(spark, [(None, text) for text in item_texts])
    expected_flags = [
        (row, any(text in (row.text or "") for text in item_texts))
        for row in docs_df.collect()
    ]
    flagged_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert row_multiset(flagged_df) == row_multiset(
        (row.doc_id, contaminated) for row, contaminated in expected_flags
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and row_multiset(
        clean_df
    ) == row_multiset(row for row, contaminated in expected_flags if not contaminated)


def test_handles_shared_prefixes_and_repetitive_items(spark):
    prefix = random_text(10, "instruction")
    items = [(n, f"{prefix} {random_text(8, n)}") for n in range(300)] + [
        (300, "0 " * 100)
    ]
    rows = [
        (1, f"{prefix} {random_text(8, 'own')}"),
        (2, f"{prefix} {random_text(1, 7)}"),
        (3, "0 " * 2000),
        (4, "0 " * 10),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    assert set(
        row_multiset(find_overlaps(docs_df, benchmark_df).select("doc_id", "item_id"))
    ) == {(2, 7), (3, 300)}
    assert row_multiset(
        drop_contaminated(docs_df, benchmark_df).select("doc_id")
    ) == row_multiset([(1,), (4,)])


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, random_text(20, 1))])
    benchmark_df = make_benchmark_df(spark, [(1, random_text(20, 1))])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_contamination_query(spark, ordinary_folder):
    docs = read_parquet_rows(ordinary_folder, "documents", "doc_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, _ in expected_overlaps(
            docs, read_parquet_rows(ordinary_folder, "benchmark", "item_id", "text")
        )
    }
    flagged_df = queries.benchmark_contamination(spark, ordinary_folder)
    assert contaminated_ids and row_multiset(
        flagged_df.select("doc_id", "contaminated")
    ) == row_multiset((i, i in contaminated_ids) for i, _ in docs)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(flagged_df)
    )
