"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.samples import make_df

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "row_hash",
        "row_no",
        "words",
        "position",
        "seed",
        "host",
        "signals",
        "n_words",
        "kept",
        "shingles",
    ),
    *(
        "digest",
        "node",
        "count",
        "rate",
        "size",
        "law",
        "identity",
        "step",
        "n_copies",
        "copy_no",
        "shuffle_key",
    ),
    *(
        "spans",
        "secrets",
        "sections",
        "content",
        "page",
        "part",
        "message",
        "item_id",
        "_slot",
        "_bits",
        "a.b c",
    ),
)


def random_text(n_words: int, seed: object) -> str:
    """Generate random words from a vocabulary so large that texts with different seeds rarely share any."""
    choices = random.Random(str(seed)).choices
    return " ".join(
        "".join(choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    )


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples and add the `CLASHING_NAMES` columns."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("own").alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, duplicate rows and IDs, and non-ASCII text."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n\x0b\x0c", None),
        (None, random_text(60, "no id"), "a"),
        (None, None, None),
        *[(9004, random_text(70, "twice"), "b")] * 2,
        (9005, random_text(55, "one"), "b"),
        (9005, random_text(65, "other"), "b"),
        (9006, "É😀 İK\xa0x y\x00z <|endoftext|> 中文\n\n😀", "c"),
        (9007, "\n".join(random_text(100, line) for line in range(600)), "c"),
    ]


def read_parquet_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
