"""Read legacy state stored as single JSON documents, for migration into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, every, inline
from pyspark.sql.types import ArrayType, StringType, StructType

from sheetlake.schemas import MANIFEST, WATERMARKS
from sheetlake.sources import files
from sheetlake.sources.tables import StateSchemaError

# Alias for source_id in the legacy documents.
_SOURCE_FIELD = "creds"


def read_watermark_document(spark: SparkSession, path: str) -> DataFrame:
    """Read watermarks from a `{"sheets": [...]}` document. Return an empty DataFrame if the file is missing."""
    return _read_records(spark, path, "sheets", WATERMARKS)


def read_manifest_document(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries from an `{"errors": [...]}` document. Return an empty DataFrame if the file is missing."""
    return _read_records(spark, path, "errors", MANIFEST)


def _read_records(
    spark: SparkSession, path: str, field: str, schema: StructType
) -> DataFrame:
    if not files.exists(spark, path):
        return files.no_rows(spark, schema)
    record_schema = StructType(list(schema)).add(_SOURCE_FIELD, StringType())
    document_schema = StructType().add(field, ArrayType(record_schema))
    document_df = spark.read.schema(document_schema).json(
        path, multiLine=True, mode="FAILFAST"
    )
    if not document_df.agg(every(col(field).isNotNull())).first()[0]:
        raise StateSchemaError(
            f'{path} is not a JSON document with a list under "{field}".'
        )
    records_df = document_df.select(inline(field))
    return records_df.withColumn(
        "source_id", coalesce("source_id", _SOURCE_FIELD)
    ).select(*schema.names)
