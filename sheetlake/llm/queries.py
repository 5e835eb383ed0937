"""Query entry points that take `(spark, folder)` and run the corpus operators on the folder's Parquet tables.

The tables are `documents` (doc_id, text, source), `benchmark` (item_id, text) and `pages` (page_id, url,
html). Any output files are written to a new directory under `spark.checkpoint.dir`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat_ws,
    ifnull,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from sheetlake.llm.decontamination import flag_contaminated
from sheetlake.llm.license_templates import BASE_PHRASES
from sheetlake.llm.licenses import find_licenses
from sheetlake.llm.mixing import mix_sources
from sheetlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from sheetlake.llm.packing import pack_documents, write_packed
from sheetlake.llm.quality import evaluate_documents
from sheetlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from sheetlake.llm.token_counts import attribute_tokens, line_sections
from sheetlake.llm.warc import read_archives, write_archives
from sheetlake.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per known pattern, a digest of those spans, and all spans as a string."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.entropy").alias("peak_entropy"),
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, broken down by title and paragraphs."""
    return attribute_tokens(
        read_table(spark, folder, "documents"), line_sections(col("text"))
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"), numbered=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, write them to Parquet and read them back."""
    return write_packed(
        pack_documents(read_table(spark, folder, "documents")),
        new_scratch_path(spark, "packed"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and overlap length."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, whether it is too short or repetitive, and its rule and host results."""
    return evaluate_documents(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_rate", "host_rejected"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (80% Jaccard similarity on word bigrams) and whether it is kept."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_path = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    records = read_archives(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the three most common licenses, all its labels and its top score."""
    all_matches = col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template_no"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start_word"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start_word"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        ifnull(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )
