"""Streaming jobs that read bronze to maintain the silver table, shop totals and load metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from sheetlake.functions.dates import day_of
from sheetlake.functions.numbers import totals_of
from sheetlake.operators import merge
from sheetlake.operators.bronze import latest_snapshot
from sheetlake.operators.scaling import scale_money, scaling_periods
from sheetlake.operators.silver import silver_source
from sheetlake.schemas import (
    AMOUNT_TYPE,
    KEY_COLUMNS,
    MONEY_COLUMN_MAP,
    SILVER,
    SNAPSHOT_ORDER,
    build_schema,
)
from sheetlake.sources.tables import Batch, DatePartitionedTable
from sheetlake.streaming.arrivals import StreamConfig

_SUM_COLUMNS = ("spend", "revenue_gross", "orders_sku")
_CONTRIBUTIONS_SCHEMA = StructType(
    [SILVER[name] for name in (*KEY_COLUMNS, *SNAPSHOT_ORDER, *_SUM_COLUMNS)]
)
_SHOP_TOTALS_SCHEMA = build_schema(
    ("toko", "tanggal", "n_ads", *_SUM_COLUMNS),
    tanggal=DateType(),
    n_ads=LongType(),
    spend=AMOUNT_TYPE,
    revenue_gross=AMOUNT_TYPE,
    orders_sku=LongType(),
)
_HOURLY_LOADS_SCHEMA = build_schema(
    (
        "source_id",
        "window_start",
        "n_rows",
        "newest_date",
        "max_delay_days",
        "n_delayed",
    ),
    window_start=TimestampNTZType(),
    n_rows=LongType(),
    newest_date=DateType(),
    max_delay_days=IntegerType(),
    n_delayed=LongType(),
)


def _upsert_latest(
    table: DatePartitionedTable, periods: set[str], source_df: DataFrame, batch: Batch
) -> None:
    """Upsert `source_df` into the partitions for `periods`, rewriting only those that change."""
    if table.has_applied(batch):
        return
    changes_df = merge.select_upserts(source_df, table.read_periods(periods))
    inserts, updates = table.write_apart(changes_df, "action", ("insert", "update"))
    unchanged_df = (
        merge.exclude_replaced_keys(table.read_periods(updates.periods), updates.rows)
        if updates.periods
        else None
    )
    table.replace_periods(
        updates.periods, unchanged_df, batch, adding=inserts.folders + updates.folders
    )


def silver_table(
    spark: SparkSession, path: str, grain: str = "day"
) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, SILVER, grain=grain)


def start_silver_upsert(
    arrivals: DataFrame,
    schedule: StreamConfig,
    rules: DataFrame,
    path: str,
    grain: str = "day",
) -> StreamingQuery:
    """Upsert the latest snapshot for each ad key into `silver_table`, using null-safe key matching."""
    spark = arrivals.sparkSession

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = silver_table(spark, path, grain)
        _upsert_latest(
            table,
            table.periods_of(batch_df),
            silver_source(batch_df, scaling_periods(rules)),
            batch,
        )

    return schedule.for_each_batch(arrivals, "silver_upsert", upsert_batch)


def shop_totals_table(
    spark: SparkSession, folder: str, grain: str = "day"
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{folder}/totals", _SHOP_TOTALS_SCHEMA, grain=grain
    )


def start_shop_totals(
    arrivals: DataFrame,
    schedule: StreamConfig,
    rules: DataFrame,
    folder: str,
    grain: str = "day",
) -> StreamingQuery:
    """Maintain daily totals per shop in `shop_totals_table`.

    A revised snapshot must replace the earlier one to avoid double counting. Each ad key's current
    contribution is therefore stored, and the partitions affected by a micro-batch are re-aggregated.
    """
    spark = arrivals.sparkSession

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        contributions_table = DatePartitionedTable(
            spark, f"{folder}/contributions", _CONTRIBUTIONS_SCHEMA, grain=grain
        )
        periods = contributions_table.periods_of(batch_df)
        scaled_df = scale_money(latest_snapshot(batch_df), scaling_periods(rules))
        _upsert_latest(
            contributions_table,
            periods,
            scaled_df.filter(col("problem").isNull()),
            batch,
        )
        by_shop_and_day = contributions_table.read_periods(periods).groupBy(
            "toko", "tanggal"
        )
        totals_df = by_shop_and_day.agg(
            count("*").alias("n_ads"), *totals_of(*_SUM_COLUMNS)
        )
        shop_totals_table(spark, folder, contributions_table.grain).replace_periods(
            periods, totals_df, batch
        )

    # Select columns on the stream, because column pruning does not cross the foreachBatch boundary.
    metrics_df = arrivals.select(
        *KEY_COLUMNS,
        *SNAPSHOT_ORDER,
        *MONEY_COLUMN_MAP,
        col("pesanan_sku").alias("orders_sku"),
    )
    return schedule.for_each_batch(metrics_df, "shop_totals", update_totals)


def hourly_loads_table(
    spark: SparkSession, path: str, grain: str = "day"
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, path, _HOURLY_LOADS_SCHEMA, date_column="window_start", grain=grain
    )


def start_load_monitor(
    arrivals: DataFrame, schedule: StreamConfig, path: str, grain: str = "day"
) -> StreamingQuery:
    """Track row counts and reporting delay per source and load hour in `hourly_loads_table`.

    A row is delayed if it was loaded more than one day after its report date.
    """
    spark = arrivals.sparkSession
    delay_days = datediff(day_of("snapshot_ts"), day_of("tanggal"))
    row_metrics_df = arrivals.select(
        "source_id",
        window("snapshot_ts", "1 hour").start.alias("window_start"),
        lit(1).alias("n_rows"),
        day_of("tanggal").alias("newest_date"),
        delay_days.alias("max_delay_days"),
        (delay_days > 1).cast("int").alias("n_delayed"),
    )

    def update_metrics(batch_df: DataFrame, batch: Batch) -> None:
        table = hourly_loads_table(spark, path, grain)
        periods = table.periods_of(batch_df)
        by_source_and_hour = (
            table.read_periods(periods)
            .unionByName(batch_df)
            .groupBy("source_id", "window_start")
        )
        hourly_metrics_df = by_source_and_hour.agg(
            *totals_of("n_rows", "n_delayed"),
            *(F.max(name).alias(name) for name in ("newest_date", "max_delay_days")),
        )
        table.replace_periods(periods, hourly_metrics_df, batch)

    return schedule.for_each_batch(row_metrics_df, "load_monitor", update_metrics)
