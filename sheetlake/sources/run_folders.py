"""Outputs partitioned by run, as `load_date=<yyyyMMdd>/run_key=<key>`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sheetlake.runs import Run
from sheetlake.sources import files


class RunPartitionedTable:
    """An output table, such as the quarantine, with one partition per run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType(list(schema))
            .add("load_date", StringType())
            .add("run_key", StringType())
        )
        self.file_format = file_format

    def path_of(self, run: Run | str) -> str:
        """Return the partition path for a run or run key. The key is enough because it starts with the load date."""
        run_key = run if isinstance(run, str) else run.key
        return f"{self.path}/load_date={run_key[:8]}/run_key={run_key}"

    def write(self, run: Run, df: DataFrame, *, any_rows: bool | None = None) -> None:
        """Write the run's partition, overwriting the output of any earlier attempt.

        No partition is created for an empty run. Pass `any_rows`, if known, to skip the `isEmpty` check.
        """
        if any_rows is None:
            any_rows = not df.isEmpty()
        if any_rows or files.exists(self.spark, self.path_of(run)):
            options = (
                {"compression": files.PARQUET_CODEC}
                if self.file_format == "parquet"
                else {}
            )
            df.write.mode("overwrite").format(self.file_format).save(
                self.path_of(run), **options
            )

    def read(self, run: Run | str | None = None) -> DataFrame:
        """Read one run, or all runs by default, including the load_date and run_key partition columns."""
        path = self.path if run is None else self.path_of(run)
        if not files.exists(self.spark, path):
            return files.no_rows(self.spark, self.schema)
        return self.spark.read.load(
            path, self.file_format, self.schema, basePath=self.path
        )
