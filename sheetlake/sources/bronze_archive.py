"""Read the per-run Parquet files of a legacy deployment as bronze rows.

That deployment inferred the revenue type per run: integer if all values were whole numbers, otherwise
double. It also named the source ID column `creds`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, when
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from sheetlake.schemas import AMOUNT_TYPE, BRONZE, BRONZE_COLUMNS
from sheetlake.sources.scratch import ScratchSpace

REVENUE_COLUMN = "pendapatan_kotor"
SOURCE_COLUMN = "creds"


class ArchiveError(ValueError):
    """Raised when some archive files cannot be read as bronze rows."""


def read_archive(spark: SparkSession, folder: str, scratch: ScratchSpace) -> DataFrame:
    """Read all files under a folder into the bronze schema, and materialize the rows in scratch space.

    Spark applies one schema to all files in a scan, so each revenue type gets its own scan that skips
    files of the other type. This also skips corrupt files, so the row count is checked against a
    strict scan, and `ArchiveError` is raised on a mismatch.
    """
    common_fields = [
        field for field in BRONZE if field.name not in (REVENUE_COLUMN, "source_id")
    ]

    def scan(revenue_type: DataType, **options: bool) -> DataFrame:
        schema = (
            StructType(list(common_fields))
            .add(SOURCE_COLUMN, StringType())
            .add(REVENUE_COLUMN, revenue_type)
        )
        return (
            spark.read.schema(schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(folder)
        )

    long_df = scan(LongType(), ignoreCorruptFiles=True).withColumn(
        REVENUE_COLUMN, col(REVENUE_COLUMN).cast(AMOUNT_TYPE)
    )
    double_df = scan(DoubleType(), ignoreCorruptFiles=True).withColumn(
        REVENUE_COLUMN, _shortest_decimal(col(REVENUE_COLUMN))
    )
    bronze_df = scratch.keep(
        long_df.union(double_df)
        .withColumnRenamed(SOURCE_COLUMN, "source_id")
        .select(*BRONZE_COLUMNS)
    )
    n_read = bronze_df.count()
    n_archived = scan(LongType(), ignoreCorruptFiles=False).count()
    if n_read != n_archived:
        raise ArchiveError(
            f"{n_read} of the {n_archived} rows under {folder} have the expected types."
        )
    return bronze_df


def _shortest_decimal(value: Column) -> Column:
    """Cast a double's shortest round-trip representation to `AMOUNT_TYPE`, rounding half up; null on overflow.

    A plain cast uses Java's string conversion, which before Java 19 can emit extra digits for very large values.
    """
    candidates = (format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16))
    shortest = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    return when(F.abs(value) < 2**53, value.try_cast(AMOUNT_TYPE)).otherwise(
        shortest.try_cast(AMOUNT_TYPE)
    )
