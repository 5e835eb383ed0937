"""Storage layout of the lake's tables, state and run outputs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from sheetlake import schemas
from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.runs import Run
from sheetlake.session import run_concurrently
from sheetlake.sources.run_folders import RunPartitionedTable
from sheetlake.sources.tables import (
    Batch,
    BronzeTable,
    DatePartitionedTable,
    StateTable,
    VersionedTable,
)

# Position columns for raw rows: either a global row ID, or a tab number and row number.
BY_ROW_ID = ("row_id",)
BY_TAB_AND_ROW = ("sheet_no", "row_no")


@dataclass(frozen=True)
class Lake:
    """All tables and run outputs under one root folder. Each property access returns a new table handle.

    `position` names the bigint columns that order the raw rows; they are stored with quarantined and
    loaded rows. `silver_grain` is the partition granularity of a new silver table, 'day' or 'month'.
    """

    spark: SparkSession
    root: str
    position: tuple[str, ...] = BY_ROW_ID
    silver_grain: str = "day"

    @property
    def bronze(self) -> BronzeTable:
        return BronzeTable(self.spark, f"{self.root}/bronze")

    @property
    def loads(self) -> RunPartitionedTable:
        """The bronze files staged by each run. They become visible in `bronze` once appended."""
        fields = [*self._positioned("load_path"), *schemas.BRONZE]
        return RunPartitionedTable(
            self.spark, f"{self.root}/bronze/loads", StructType(fields)
        )

    @property
    def quarantine(self) -> RunPartitionedTable:
        schema = self._positioned(
            "source_id", "sheet_name", *schemas.REPORT_COLUMNS, "error_reason"
        )
        return RunPartitionedTable(
            self.spark,
            f"{self.root}/quarantine",
            schema.add("seen_at", TimestampNTZType()),
        )

    @property
    def tab_reports(self) -> RunPartitionedTable:
        """Ingestion metrics (read, unreadable, extra, quarantined, loaded) per grid-based run and registered tab."""
        return RunPartitionedTable(
            self.spark, f"{self.root}/tab_reports", schemas.TAB_REPORTS
        )

    @property
    def silver(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/silver", schemas.SILVER, grain=self.silver_grain
        )

    @property
    def set_aside(self) -> VersionedTable:
        """Ad keys rejected by merges because of a conflicting or zero scale factor."""
        return VersionedTable(
            self.spark, f"{self.root}/set_aside", schemas.REJECTED_KEYS
        )

    @property
    def watermarks(self) -> StateTable:
        required_columns = ("sheet_name", "last_processed_date")
        return StateTable(
            self.spark,
            f"{self.root}/state/watermarks",
            schemas.WATERMARKS,
            required_columns,
        )

    @property
    def manifest(self) -> StateTable:
        required_columns = ("sheet_name", "source_id", "error_date")
        return StateTable(
            self.spark,
            f"{self.root}/state/error_manifest",
            schemas.MANIFEST,
            required_columns,
        )

    @property
    def fixes(self) -> RunPartitionedTable:
        return RunPartitionedTable(
            self.spark, f"{self.root}/state/fixes", schemas.FIX_RECORDS, "json"
        )

    def put_in_quarantine(
        self, run: Run, invalid_rows: DataFrame, *, any_rows: bool | None = None
    ) -> None:
        self.quarantine.write(
            run,
            invalid_rows.withColumn("seen_at", timestamp_ntz_literal(run.time)),
            any_rows=any_rows,
        )

    def append_load(self, run: Run, batch: Batch | None = None) -> None:
        """Append a run's staged files in `loads` to the bronze table."""
        self.bronze.append_folder(self.loads.path_of(run), batch)

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references anymore. Deleting them is left to the lake's owner."""
        tables = (
            self.bronze,
            self.silver,
            self.set_aside,
            self.watermarks,
            self.manifest,
        )
        return [folder for table in tables for folder in table.unused_folders()]

    def _positioned(self, *string_columns: str) -> StructType:
        return schemas.build_schema(
            (*self.position, *string_columns),
            **dict.fromkeys(self.position, LongType()),
        )

    def adopt(
        self,
        *,
        bronze: DataFrame | None = None,
        silver: DataFrame | None = None,
        watermarks: DataFrame | None = None,
        manifest: DataFrame | None = None,
    ) -> None:
        """Bootstrap the lake with copies of external tables. The target tables must not exist yet."""
        sources = {
            "bronze": bronze,
            "silver": silver,
            "watermarks": watermarks,
            "manifest": manifest,
        }
        pending_writes = [
            (getattr(self, name), df) for name, df in sources.items() if df is not None
        ]
        for table, _ in pending_writes:
            if table.exists():
                raise FileExistsError(table.path)
        run_concurrently(
            self.spark, *(partial(table.overwrite, df) for table, df in pending_writes)
        )
