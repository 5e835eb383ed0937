"""File stream sources and helpers for exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sheetlake.sources import files
from sheetlake.sources.tables import Batch


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval`, such as '1 minute', the job processes all available files and stops. Restarting
    it with the same checkpoint resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Start a query that calls `handler` on each micro-batch.

        Spark may replay a micro-batch. Tables use the supplied `Batch` to skip duplicate writes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, Batch(f"{self.checkpoint}/{name}", str(batch_id)))

        return self.writer(stream_df, name).foreachBatch(process_batch).start()


def replay_table(
    df: DataFrame,
    folder: str,
    start_job: Callable[
        [DataFrame, StreamConfig], StreamingQuery | Sequence[StreamingQuery]
    ],
    hash_columns: Sequence[str],
    n_chunks: int = 2,
) -> None:
    """Replay a full table through a streaming job to rebuild its output from history.

    Rows are hash-partitioned into chunks, so they arrive out of order. The job stops after each
    chunk and resumes from its checkpoint under `folder`, which must be a new directory.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/outbox"
    input_dir = f"{folder}/inbox"
    chunk_id = pmod(xxhash64(*hash_columns), lit(n_chunks))
    df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    for name in files.list_names(spark, staging_dir):
        files.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        queries = start_job(
            read_file_stream(spark, input_dir, df.schema),
            StreamConfig(f"{folder}/checkpoint"),
        )
        for query in [queries] if isinstance(queries, StreamingQuery) else queries:
            query.awaitTermination()
