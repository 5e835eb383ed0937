"""Cluster near-duplicate documents using circulant MinHash for candidates and exact Jaccard for verification.

The corpus is scanned once to compute signatures. Exact duplicates are then collapsed, and only texts that
share an LSH bucket with another text are read again and have their shingles shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from sheetlake.llm.bucket_links import find_similarity_components
from sheetlake.llm.minhash import CirculantMinHash, shingle_hashes
from sheetlake.llm.screening import (
    KEY,
    join_document_columns,
    select_with_key,
    exclude_documents,
)
from sheetlake.operators.relational import first_per_key, lookup_join, prefilter_by_hash
from sheetlake.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least `percent` over shingles of `shingle_words` words.

    A lower threshold requires a `minhash` with more bands or fewer rows. `block_shingles` is half the number
    of shingles that one task compares at a time. It bounds memory usage and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    minhash: CirculantMinHash = CirculantMinHash()
    block_shingles: int = 250_000


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `component_size` for each document.

    A component contains all transitively linked documents. Its id is their minimum `doc_id`, and the document
    with that id is marked `kept`. Text is ASCII-lowercased and tokenized on ASCII whitespace.

    Returns one row per input row. A text that is null or has no words has no shingles and forms a singleton
    component. Long texts are not truncated. Rows with the same id are linked only by text similarity, and all
    rows whose id equals their component's id are marked `kept`. A component with only null ids has a null
    `component_id` and is marked `kept`. An empty input returns no rows. Other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        min_doc_id = col("best.doc_id")
        result_cols = (
            min_doc_id.alias("component_id"),
            col("doc_id").eqNullSafe(min_doc_id).alias("kept"),
        )
        groups = _components(docs, config, scratch).select(
            "doc_id", "n_shingles", *result_cols, "component_size"
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, preserving all input columns regardless of their names.

    The row with the smallest id is kept, with nulls last. Ties are broken by hash, and rows with the same id
    and text are deduplicated to one, even if the text has no words. See `group_near_duplicates` for details.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        is_canonical = col("doc_id").eqNullSafe(col("best.doc_id")) & (
            col("row_hash") == col("best.row_hash")
        )
        key_counts = (
            _components(docs, config, scratch)
            .groupBy(*KEY, is_canonical.alias("is_best"))
            .count()
        )
        duplicate_keys = materialize(
            key_counts.filter("NOT is_best OR count > 1"), "near-duplicates"
        )
    canonical_copies = join_document_columns(
        docs, duplicate_keys.filter("is_best"), struct("*").alias("row")
    )
    deduplicated = first_per_key(
        canonical_copies, KEY, [xxhash64(to_json("row"))]
    ).select("row.*")
    return exclude_documents(docs, duplicate_keys).union(deduplicated)


def _components(
    docs: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's `KEY`, `n_shingles`, `component_size` and the key of its component's canonical row (`best`)."""
    shingles = shingle_hashes(col("text"), config.shingle_words).alias("shingles")
    sketches = config.minhash.sketch(
        select_with_key(docs, unhex(sha2("text", 256)).alias("digest"), shingles)
    )
    # The generated ids depend on row order, so they must be materialized before use.
    sketches = scratch.keep(
        sketches.withColumn("row_no", monotonically_increasing_id())
    )
    unique_texts = first_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], ["row_no"]
    )
    unique_texts = scratch.keep(unique_texts.withColumnRenamed("row_no", "node"))

    members = _shared_buckets(unique_texts, scratch)
    candidates = scratch.keep(
        unique_texts.select(*KEY, "node", "n_shingles").join(
            members.select("node").distinct(), "node"
        )
    )
    shingle_sets = first_per_key(
        join_document_columns(docs, candidates, "text"), ["node"], ["node"]
    ).select("node", "n_shingles", shingles)
    node_components = find_similarity_components(
        members,
        scratch.keep(shingle_sets),
        config.percent,
        config.block_shingles,
        scratch,
    )

    digest_components = unique_texts.select("digest", "node").join(
        node_components, "node", "left"
    )
    rows = lookup_join(sketches, digest_components, ["digest"])
    rows = scratch.keep(
        rows.select(
            *KEY,
            "n_shingles",
            coalesce("component", "node", "row_no").alias("component"),
        )
    )
    canonical_key = F.min(struct(col("doc_id").isNull(), *KEY))
    components = rows.groupBy("component").agg(
        canonical_key.alias("best"), count("*").alias("component_size")
    )
    return lookup_join(rows, components, ["component"], "inner")


def _shared_buckets(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (`bucket`, `node`, `leader`) for buckets that contain more than one text.

    The leader is the member whose shared buckets have the largest total size. Among edited copies this selects
    the original, which may be the only text similar to all of them.
    """
    entries = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(entries.groupBy("bucket").count().filter("count > 1"))
    members = scratch.keep(
        prefilter_by_hash(entries, shared_buckets, "bucket").join(
            shared_buckets, "bucket"
        )
    )
    scored_members = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    leaders = scored_members.groupBy("bucket").agg(
        max_by("node", struct("company", -col("node"))).alias("leader")
    )
    return scratch.keep(
        lookup_join(members.drop("count"), leaders, ["bucket"], "inner")
    )
