"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the input
table directory. All stages but the last return rows of `docs` and preserve its schema. Every stage treats null
text as empty, processes text of any length without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from sheetlake.llm.decontamination import drop_contaminated
from sheetlake.llm.mixing import mix_sources
from sheetlake.llm.near_duplicates import drop_near_duplicates
from sheetlake.llm.packing import pack_documents
from sheetlake.llm.quality import drop_low_quality
from sheetlake.llm.queries import read_table
from sheetlake.sources.scratch import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including empty ones) and sources where most documents fail.

    Duplicate rows and null ids get no special handling. Rows with a null source are checked by the rules only.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, defined by 80% overlap in five-word shingles.

    Keeps the lowest id (nulls last), and a single row among ties or duplicates. Empty texts are never clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 11 of 13 consecutive words match an item in the `benchmark` table.

    Each row is checked independently, even if its id is null or duplicated. Empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Documents may be repeated or omitted. Null counts as its own source, and duplicate rows are sampled separately.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates and null ids, and pack them into sequences of 2,048 token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet, and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
