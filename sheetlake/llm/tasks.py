"""Shared helpers for operators that run Python on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetlake.sources import files
from sheetlake.sources.scratch import new_scratch_path

_ROW_BATCH_SIZE = 128


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors. No-op if loaded from an archive, as it is already importable."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting only a small slice to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                )
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROW_BATCH_SIZE)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch), schema)
            ],
            schema,
        )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through `func`, which yields tuples matching `schema_ddl`. Input and output use Arrow."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(_iter_rows(batches)), arrow_schema),
        schema,
    )
