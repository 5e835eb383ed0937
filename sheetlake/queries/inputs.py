"""Input tables read from a folder, and the intermediate DataFrames shared by multiple queries."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetlake import schemas
from sheetlake.operators import (
    bronze,
    recovery,
    scaling,
    silver,
    validation,
    watermarks,
)
from sheetlake.plans.lake import BY_ROW_ID, Lake
from sheetlake.session import run_concurrently
from sheetlake.sources.scratch import materialize, new_scratch_path
from sheetlake.sources.tables import VersionedTable

# Default run timestamp for queries, in UTC.
RUN_TIME = datetime(2025, 5, 1)

TABLES: dict[str, StructType] = {
    "sheet_rows": schemas.SHEET_ROWS,
    "sheet_grids": schemas.SHEET_GRIDS,
    "sheet_registry": schemas.REGISTRY,
    "sheet_watermarks": schemas.WATERMARKS,
    "error_manifest": schemas.MANIFEST,
    "scaling_rules": schemas.SCALING_RULES,
    "bronze_ads": schemas.BRONZE,
    "silver_ads": schemas.SILVER,
}
# Maps each lake table to its corresponding input table.
LAKE_TABLES = {
    "bronze": "bronze_ads",
    "silver": "silver_ads",
    "watermarks": "sheet_watermarks",
    "manifest": "error_manifest",
}


class Inputs:
    """Reads `TABLES` by name, e.g. `inputs["bronze_ads"]`, and exposes derived DataFrames as properties.

    Lookup tables joined to sheet rows are materialized first, so Spark can decide whether to broadcast them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        if lake_table := self._in_lake(table):
            return lake_table.read()
        return self.spark.read.schema(TABLES[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def _in_lake(self, table: str) -> VersionedTable | None:
        """Return the matching lake table if the folder is a lake root that contains it, otherwise None."""
        lake = Lake(self.spark, self.folder)
        candidates = (
            getattr(lake, name)
            for name, input_table in LAKE_TABLES.items()
            if input_table == table
        )
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def new_lake(
        self, *table_names: str, position: tuple[str, ...] = BY_ROW_ID
    ) -> Lake:
        """Create a lake in a new scratch folder, seeded with copies of the given `LAKE_TABLES`."""
        lake = Lake(self.spark, new_scratch_path(self.spark, "lake"), position)
        lake.adopt(**{name: self[LAKE_TABLES[name]] for name in table_names})
        return lake

    @cached_property
    def triaged(self) -> DataFrame:
        return validation.validate_rows(self["sheet_rows"])

    @cached_property
    def valid(self) -> DataFrame:
        return validation.valid_rows(self.triaged)

    @cached_property
    def tab_days(self) -> DataFrame:
        return validation.tab_days(self.triaged)

    @cached_property
    def watermarks(self) -> DataFrame:
        return watermarks.watermark_state(
            self["sheet_watermarks"], self["sheet_registry"]
        )

    @cached_property
    def stored_watermarks(self) -> DataFrame:
        return materialize(
            self.watermarks.select("source_id", "last_processed_date"), "watermarks"
        )

    @cached_property
    def reviewed_entries(self) -> DataFrame:
        return recovery.review_entries(self["error_manifest"], self.tab_days)

    @cached_property
    def repaired_days(self) -> DataFrame:
        return materialize(
            recovery.resolved_entries(self.reviewed_entries), "repaired-days"
        )

    @cached_property
    def routed(self) -> DataFrame:
        watermarks_df, repaired_df = run_concurrently(
            self.spark, lambda: self.stored_watermarks, lambda: self.repaired_days
        )
        return bronze.route_rows(self.valid, watermarks_df, repaired_df)

    @cached_property
    def latest(self) -> DataFrame:
        return bronze.latest_snapshot(self["bronze_ads"])

    @cached_property
    def periods(self) -> DataFrame:
        return scaling.scaling_periods(self["scaling_rules"])

    @cached_property
    def silver_source(self) -> DataFrame:
        return silver.silver_source(self["bronze_ads"], self.periods)
