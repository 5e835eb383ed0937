"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sheetlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetlake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/sheetlake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates lineage like `checkpoint`. Parquet also enables column pruning downstream and gives
    Spark accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class ScratchSpace:
    """Context manager that materializes DataFrames in a scratch directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def keep(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Materialize the DataFrame, optionally partitioned so that later reads can prune partitions."""
        return _write_and_read(
            df, f"{self._own_folder}/{uuid.uuid4().hex}", *partition_columns
        )

    def __exit__(self, *_exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._own_folder)
        fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
