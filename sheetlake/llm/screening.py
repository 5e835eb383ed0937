"""Join a corpus to a much smaller set of keys without shuffling the corpus.

Rows are prefiltered with a Bloom filter on the keys, so only candidate matches reach the exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from sheetlake.operators.relational import lookup_join, prefilter_by_hash

# Composite join key that handles null or duplicate ids. Only rows with the same id and text share a key.
KEY = ("doc_id", "row_hash")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's `KEY` along with the given columns."""
    return docs.select("doc_id", xxhash64("doc_id", "text").alias("row_hash"), *columns)


def join_document_columns(
    docs: DataFrame, lookup: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join the given document columns to `lookup`, a materialized DataFrame with one row per `KEY`."""
    return lookup_join(
        prefilter_by_hash(select_with_key(docs, *columns), lookup, "row_hash"),
        lookup,
        KEY,
        "inner",
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents to the materialized DataFrame `excluded` on `KEY`, preserving their columns.

    Scans `docs` twice to minimize the shuffle.
    """
    keyed = select_with_key(docs, struct("*").alias("row"))
    unmatched = prefilter_by_hash(keyed, excluded, "row_hash", "left_anti")
    false_positives = lookup_join(
        prefilter_by_hash(keyed, excluded, "row_hash"),
        excluded.select(*KEY),
        KEY,
        "left_anti",
    )
    return unmatched.unionByName(false_positives).select("row.*")
