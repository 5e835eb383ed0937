"""Streaming jobs that ingest sheet grids, validate rows and append them to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from sheetlake import schemas
from sheetlake.functions.dates import parse_timestamp
from sheetlake.operators import bronze, grids, validation
from sheetlake.operators.relational import lookup_join
from sheetlake.operators.watermarks import filter_new_rows
from sheetlake.runs import Run
from sheetlake.sources.tables import Batch, DatePartitionedTable
from sheetlake.streaming.arrivals import StreamConfig

_HEADER_LAYOUT_SCHEMA = StructType(
    [*schemas.REGISTRY, schemas.SHEET_GRIDS["fetched_at"]]
).add("names", ArrayType(StringType()))
_BRONZE_WITH_ROW_ID_SCHEMA = StructType([schemas.SHEET_ROWS["row_id"], *schemas.BRONZE])


def stacked_rows_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{folder}/rows", schemas.STACKED_ROWS, "fetched_at"
    )


def start_grid_ingest(
    arrivals: DataFrame, schedule: StreamConfig, registry: DataFrame, folder: str
) -> StreamingQuery:
    """Append incoming data rows to `stacked_rows_table`, mapping cells to columns by each grid's header.

    Header layouts are persisted, and rows that arrive before their header are buffered in a table with no timeout.
    All three tables are partitioned by fetch date, and a micro-batch touches only the partitions for its dates.
    """
    spark = arrivals.sparkSession

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        layouts_table = DatePartitionedTable(
            spark, f"{folder}/layouts", _HEADER_LAYOUT_SCHEMA, "fetched_at"
        )
        pending_table = DatePartitionedTable(
            spark, f"{folder}/waiting", schemas.SHEET_GRIDS, "fetched_at"
        )
        fetch_dates = pending_table.periods_of(batch_df)
        layouts_table.append(grids.layouts(batch_df, registry), batch)
        layouts_df = layouts_table.read_periods(fetch_dates)
        registered_df = lookup_join(
            grids.data_rows(batch_df),
            registry.select("sheet_name"),
            ["sheet_name"],
            "left_semi",
        )
        rows_df = pending_table.read_periods(fetch_dates).unionByName(registered_df)
        # Update the pending table last so that a retried batch sees the same pending rows.
        stacked_rows_table(spark, folder).append(
            grids.align_columns(rows_df, layouts_df), batch
        )
        pending_table.replace_periods(
            fetch_dates,
            lookup_join(
                rows_df, layouts_df.select(*grids.GRID_KEY), grids.GRID_KEY, "left_anti"
            ),
            batch,
        )

    return schedule.for_each_batch(arrivals, "grid_ingest", ingest_batch)


def start_validation(
    arrivals: DataFrame, schedule: StreamConfig, valid_path: str, quarantine_path: str
) -> list[StreamingQuery]:
    """Append cleaned valid rows to one Parquet table, and quarantine invalid rows with their raw values in another.

    Validation is stateless, so Spark's built-in file sink is enough for exactly-once output.
    """
    validated_df = validation.validate_rows(arrivals)
    return [
        schedule.writer(validation.valid_rows(validated_df), "valid").start(
            valid_path, "parquet"
        ),
        schedule.writer(validation.error_rows(validated_df), "quarantine").start(
            quarantine_path, "parquet"
        ),
    ]


def streamed_bronze_table(
    spark: SparkSession, path: str, grain: str = "day"
) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, _BRONZE_WITH_ROW_ID_SCHEMA, grain=grain)


def start_bronze_append(
    arrivals: DataFrame,
    schedule: StreamConfig,
    state: DataFrame,
    path: str,
    grain: str = "day",
) -> StreamingQuery:
    """Append valid rows past the static watermarks to `streamed_bronze_table`, deduplicated by row hash.

    Each micro-batch is recorded as a separate run. The hash includes the report date, so duplicates always
    fall in the same partition and no other partitions are scanned.
    """
    spark = arrivals.sparkSession

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = streamed_bronze_table(spark, path, grain)
        incremental_df = filter_new_rows(
            validation.valid_rows(validation.validate_rows(batch_df)), state
        )
        dates_df = batch_df.select(parse_timestamp(col("tanggal")).alias("tanggal"))
        existing_df = table.read_periods(table.periods_of(dates_df))
        new_df = bronze.exclude_stored_rows(
            bronze.deduplicate_rows(incremental_df, ["row_id"]), existing_df
        )
        table.append(bronze.to_snapshots(new_df, Run.now(), ["row_id"]), batch)

    return schedule.for_each_batch(arrivals, "bronze_append", append_batch)
