import base64
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from sheetlake.llm import queries
from sheetlake.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from sheetlake.llm.vocabulary import RankFile, Vocabulary
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)


def unpack_sequences(sequences: pa.Table, vocabulary: Vocabulary) -> list[tuple]:
    """Validate the layout of packed sequences and decode them into (doc_id, text) tuples."""
    chunks_by_doc = defaultdict(dict)
    for row, ids, positions in zip(
        sequences.to_pylist(),
        as_matrix(sequences),
        as_matrix(sequences, "position_ids"),
    ):
        bounds = row["cu_seqlens"]
        assert (
            bounds[0] == 0
            and bounds[-1] == row["n_tokens"]
            and (ids[bounds[-1] :] == vocabulary.end_of_text).all()
        )
        assert list(positions) == [
            pos
            for start, end in pairwise([*bounds, len(ids)])
            for pos in range(end - start)
        ]
        chunk_metadata = zip(
            row["doc_ids"], row["doc_numbers"], row["doc_offsets"], strict=True
        )
        for (start, end), (doc_id, doc_number, offset) in zip(
            pairwise(bounds), chunk_metadata, strict=True
        ):
            assert offset % len(ids) == 0
            chunks_by_doc[row["shard"], row["pool"], doc_number, doc_id][offset] = ids[
                start:end
            ]
    tokens_by_doc = {
        key: np.concatenate([chunks[offset] for offset in sorted(chunks)])
        for key, chunks in chunks_by_doc.items()
    }
    assert all(ids[-1] == vocabulary.end_of_text for ids in tokens_by_doc.values())
    return [
        (key[-1], vocabulary.decode(ids[:-1])) for key, ids in tokens_by_doc.items()
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(lengths[i] for i in indices) for indices in bins) == sorted(loads)
    assert sorted(i for indices in bins for i in indices) == list(range(len(lengths)))


def test_best_fit_picks_tightest_bin_with_stable_tie_breaking():
    assert best_fit_decreasing([1, 4, 7, 4], 10) == [[2], [1, 3, 0]]


def test_packed_documents_round_trip_through_parquet(spark, vocabulary, tmp_path):
    boundary_rows = [(-n, " a" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *((n, random_text(n % 40, n)) for n in range(300)),
        *boundary_rows,
        *edge_case_rows(),
    ]
    write_packed(
        pack_documents(
            make_documents_df(spark, rows), vocabulary, 64, pool_tokens=1000
        ),
        f"{tmp_path}/packed",
    )
    packed = pq.read_table(tmp_path / "packed")
    assert row_multiset(unpack_sequences(packed, vocabulary)) == row_multiset(
        (row[0], row[1] or "") for row in rows
    )
    assert max(packed["pool"].to_pylist()) > 0 and as_matrix(packed).dtype == np.uint16


def test_large_vocabulary_uses_wider_token_dtype(spark):
    large_vocabulary = RankFile(
        b"\n".join(
            base64.b64encode(bytes([byte])) + b" %d" % (70_000 + byte)
            for byte in range(256)
        )
    )
    packed = pack_documents(
        make_documents_df(spark, [(1, "ab")]), large_vocabulary, 4
    ).toArrow()
    assert as_matrix(packed).tolist() == [[70_097, 70_098, 70_256, 70_256]]


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert unpack_sequences(
        pack_documents(invalid_utf8_df, vocabulary).toArrow(), vocabulary
    ) == [(1, "a\ufffd")]


def test_empty_input(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_packed_sequences_query(spark, vocabulary, ordinary_folder):
    packed = queries.packed_sequences(spark, ordinary_folder).toArrow()
    assert row_multiset(unpack_sequences(packed, vocabulary)) == row_multiset(
        read_parquet_rows(ordinary_folder, "documents", "doc_id", "text")
    )
    assert sum(packed["n_tokens"].to_pylist()) > 0.99 * as_matrix(packed).size
