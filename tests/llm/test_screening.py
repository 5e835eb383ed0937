from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from sheetlake.llm import screening
from sheetlake.llm.arrays import running_sums
from sheetlake.operators import relational
from tests.llm.corpus import row_multiset, table


@pytest.mark.parametrize("slot_bits", [1, 21], ids=["saturated", "roomy"])
def test_prefilter_saturation_does_not_affect_results(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(relational, "_SLOT_BITS", slot_bits)
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    keys_df = screening.select_with_key(docs_df.filter("doc_id < 1000"))
    assert row_multiset(
        screening.join_document_columns(docs_df, keys_df).select("doc_id")
    ) == row_multiset((n,) for n in range(1000))
    assert row_multiset(screening.exclude_documents(docs_df, keys_df)) == row_multiset(
        (n, str(n)) for n in range(1000, 3000)
    )
    assert relational.prefilter_by_hash(
        screening.select_with_key(docs_df), keys_df, "row_hash"
    ).count() == (3000 if slot_bits == 1 else 1000)


def test_running_sums(spark):
    arrays_df = table(
        spark, "values array<int>", [(list(range(3, 3 + size)),) for size in range(35)]
    )
    for values, sums in arrays_df.select(
        "values", running_sums(col("values"))
    ).collect():
        assert sums == list(accumulate(values))
