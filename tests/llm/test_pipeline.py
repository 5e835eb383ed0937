"""Test the corpus pipeline end to end. The low-quality documents, duplicates and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from sheetlake.sources.scratch import materialize
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    table,
)
from tests.llm.test_packing import unpack_sequences

QUESTION = random_text(20, "question")
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        (101, "too short", "a"),
        (102, "again " * 120, "a"),
        (103, random_text(60, 0) + "#" * 30, "b"),
    ],
    "near_dedup": [
        (104, random_text(80, 1), "b"),
        (105, random_text(78, 2).upper(), "a"),
    ],
    "decontamination": [(106, f"{random_text(70, 106)} {QUESTION}", "a")],
}


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(rows: list[tuple]) -> str:
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, vocabulary, folder_with
):
    clean_rows = [(n, random_text(80, n), "ab"[n % 2]) for n in range(1, 60)]
    folder = folder_with(
        [
            *clean_rows,
            *edge_case_rows(),
            *(row for rows in BAD_DOCS_BY_STAGE.values() for row in rows),
        ]
    )
    dropped_edge_case_ids = {
        "quality_rules": [9001, 9002, 9003, 9006, None],
        "near_dedup": [9004],
        "decontamination": [],
    }

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder), name)
        before, after = row_multiset(docs_df), row_multiset(result_df)
        assert result_df.schema == docs_df.schema and set(after) <= set(before)
        if name in BAD_DOCS_BY_STAGE:
            dropped_ids = [row[:1] for row in (before - after).elements()]
            assert row_multiset(dropped_ids) == row_multiset(
                [
                    *(row[:1] for row in BAD_DOCS_BY_STAGE[name]),
                    *zip(dropped_edge_case_ids[name]),
                ]
            )
        docs_df = result_df
    assert row_multiset(
        unpack_sequences(corpus_pipeline.run(spark, folder).toArrow(), vocabulary)
    ) == row_multiset(docs_df.select("doc_id", "text"))


def test_empty_input(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).isEmpty()
