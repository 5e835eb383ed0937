"""Versioned file-based tables with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and a partial overwrite would corrupt the table.
Each write therefore goes to a new folder and is committed by a numbered file in `_versions` that lists the
table's folders. Files are immutable: readers keep seeing the version they opened, and a failed write leaves
only an unreferenced folder.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from sheetlake.functions.dates import day_of, timestamp_ntz_literal
from sheetlake.schemas import BRONZE
from sheetlake.sources import files

# A rewrite compacts a partition whose file count exceeds one per _FILE_BYTES of data plus _SPARE_FILES.
_FILE_BYTES = 4 * 2**20
_SPARE_FILES = 4


class Batch(NamedTuple):
    """Idempotency key for a unit of work, such as a daily run, so that a retry can detect an earlier commit."""

    writer: str
    id: str


class StagedVersion(NamedTuple):
    """Folders staged for commit as the given table version."""

    version: int
    folders: list[str]


class StagedPartitions(NamedTuple):
    """Partition folders that are written but not yet committed, and the rows they contain."""

    folders: list[str]
    rows: DataFrame

    @property
    def periods(self) -> set[str]:
        return set(map(_parse_period, self.folders))


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one opened it."""


class StateSchemaError(ValueError):
    """A state file does not match the expected schema."""


class VersionedTable:
    """A table pinned to the version it was opened at, plus any commits made through this instance.

    A commit may record a `mark`, the high-water mark of the table's snapshot times, to avoid scanning for it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        version_file = self._newest_version_file()
        metadata = files.read_json(spark, version_file) if version_file else {}
        self.version: int = metadata.get("version", 0)
        self.folders: list[str] = metadata.get("folders", [])
        self.mark: datetime | None = (
            datetime.fromisoformat(metadata["mark"]) if metadata.get("mark") else None
        )
        self._last_batches: dict[str, str] = metadata.get("last_batches", {})

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this is the last batch that its writer committed to the table."""
        return batch is not None and self._last_batches.get(batch.writer) == batch.id

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._read_folders(self.folders)

    def create(self) -> None:
        """Create an empty table with the configured schema if it does not exist."""
        if not self.exists():
            self._publish([], None)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_applied(batch):
            self._publish(self._write_folders(df), batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_applied(batch):
            self._publish(self.folders + self._write_folders(df), batch)

    def draft(self, df: DataFrame) -> StagedVersion:
        """Stage the table's next version without committing it."""
        return StagedVersion(self.version + 1, self._write_folders(df))

    def publish(self, staged: StagedVersion) -> None:
        """Commit a staged version. This is a no-op if it is already the current version."""
        if staged == (self.version, self.folders):
            return
        if staged.version != self.version + 1:
            raise ConcurrentWriteError(
                f"{self.path} changed after its next content was drafted."
            )
        self._publish(staged.folders, None)

    def unused_folders(self) -> list[str]:
        """List unreferenced paths from old versions and failed writes, excluding those staged for a later version."""

        def find_unreferenced(folder: str) -> list[str]:
            if folder in self.folders:
                return []
            if not any(
                referenced.startswith(f"{folder}/") for referenced in self.folders
            ):
                return [f"{self.path}/{folder}"]
            return [
                path
                for child in self._folders_under(folder)
                for path in find_unreferenced(child)
            ]

        candidates = [
            folder
            for kind in ("compacted", "data")
            for folder in self._folders_under(kind)
        ]
        return [
            path
            for folder in candidates
            if _parse_version(folder) <= self.version
            for path in find_unreferenced(folder)
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _newest_version_file(self) -> str | None:
        """Find the latest version file by binary search, since version numbers are contiguous.

        Fall back to listing the directory only if version 1 is missing.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        if is_missing(1):
            return files.last_glob_match(self.spark, f"{self.path}/_versions/*.json")
        upper_bound = next(filter(is_missing, (2**power for power in count(1))))
        return self._version_file(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders_under(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
        ]

    def _read_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        if not folders:
            return files.no_rows(self.spark, schema or self.schema)
        return self._load(
            [f"{self.path}/{folder}" for folder in folders], schema or self.schema
        )

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_folders(self, df: DataFrame) -> list[str]:
        folder = self._new_folder()
        df.to(self.schema).write.parquet(
            f"{self.path}/{folder}", compression=files.PARQUET_CODEC
        )
        return [folder]

    def _new_folder(self, kind: str = "data") -> str:
        return f"{kind}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _publish(
        self, folders: list[str], batch: Batch | None, mark: datetime | None = None
    ) -> None:
        version = self.version + 1
        last_batches = self._last_batches | ({batch.writer: batch.id} if batch else {})
        metadata = {
            "version": version,
            "schema": self.schema.simpleString(),
            "last_batches": last_batches,
            "mark": mark,
            "folders": folders,
        }
        try:
            files.create_json(self.spark, self._version_file(version), metadata)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was running."
            ) from error
        self.version, self.folders, self.mark, self._last_batches = (
            version,
            folders,
            mark,
            last_batches,
        )


class StateTable(VersionedTable):
    """Run state stored as JSON Lines, which is both human-readable and splittable."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        required: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.required = required

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        """Load the state, failing on invalid records. Treating them as empty state would fully reload every source."""
        records_df = self.spark.read.schema(schema).json(paths, mode="FAILFAST")
        if not records_df.filter(
            " OR ".join(f"{name} IS NULL" for name in self.required)
        ).isEmpty():
            raise StateSchemaError(
                f"Every record in {self.path} must have {', '.join(self.required)}."
            )
        return records_df

    def _write_folders(self, df: DataFrame) -> list[str]:
        folder = self._new_folder()
        df.to(self.schema).write.json(f"{self.path}/{folder}", ignoreNullFields=False)
        return [folder]


class BronzeTable(VersionedTable):
    """Append-only snapshot table made up of per-run load folders plus any migrated or compacted folders.

    Load folder paths include their date, so the high-water mark (`mark`) covers only the other folders.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BRONZE)

    def read_after(self, cutoff: datetime | None) -> DataFrame:
        """Read snapshots taken after `cutoff`, or all of them if it is None. Folders known to be older are pruned."""
        if cutoff is None:
            return self.read()

        def may_be_newer(folder: str) -> bool:
            if folder.startswith("loads/"):
                return folder >= f"loads/load_date={cutoff:%Y%m%d}"
            return self.mark is None or self.mark > cutoff

        return self._read_folders(list(filter(may_be_newer, self.folders))).filter(
            col("snapshot_ts") > timestamp_ntz_literal(cutoff)
        )

    def append_folder(self, path: str, batch: Batch | None = None) -> None:
        """Idempotently register a folder that a run wrote under the table path, without copying data.

        Compaction drops the folder reference but retains the batch ID, so resumable jobs must pass `batch`.
        """
        if not self.has_folder(path) and not self.has_applied(batch):
            self._publish(
                [*self.folders, path.removeprefix(f"{self.path}/")],
                batch,
                self.mark or self._find_mark(),
            )

    def has_folder(self, path: str) -> bool:
        return path.removeprefix(f"{self.path}/") in self.folders

    def replace_with_compacted(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, partitioned by snapshot_date."""
        folder = self._new_folder("compacted")
        rebalanced_df = df.to(self.schema).hint("rebalance", "snapshot_date")
        rebalanced_df.write.partitionBy("snapshot_date").parquet(
            f"{self.path}/{folder}"
        )
        self._publish([folder], None)

    def _find_mark(self) -> datetime | None:
        undated_folders = [
            folder for folder in self.folders if not folder.startswith("loads/")
        ]
        return (
            self._read_folders(undated_folders).agg(F.max("snapshot_ts")).first()[0]
            if undated_folders
            else None
        )

    def _read_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        compacted_folders = [
            folder for folder in folders if folder.startswith("compacted/")
        ]
        df = super()._read_folders(
            [folder for folder in folders if folder not in compacted_folders], schema
        )
        return (
            df.unionByName(super()._read_folders(compacted_folders, schema))
            if compacted_folders
            else df
        )


class DatePartitionedTable(VersionedTable):
    """A table partitioned by day or month, so that a write reads and rewrites only the affected partitions.

    There is one folder per period, so the date range bounds the folder count. Use the monthly grain when daily
    partitions would produce small files. An existing table keeps the grain it was written with.
    """

    GRAINS = ("day", "month")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "tanggal",
        grain: str = "day",
    ):
        super().__init__(spark, path, schema)
        if grain not in self.GRAINS:
            raise ValueError(f"The grain must be one of {self.GRAINS}, not {grain!r}.")
        self.date_column = date_column
        self.grain = _parse_partition(self.folders[0])[0] if self.folders else grain

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the start dates of the distinct periods in `df`. The date range bounds the result size."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        return self._read_folders(
            [folder for folder in self.folders if _parse_period(folder) in periods]
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, pruning partitions outside it."""
        first_period = start_date if self.grain == "day" else start_date.replace(day=1)
        folders = [
            folder
            for folder in self.folders
            if str(first_period) <= _parse_period(folder) <= str(end_date)
        ]
        return self._read_folders(folders).filter(
            day_of(self.date_column).between(start_date, end_date)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_applied(batch):
            self.replace_periods((), None, batch, adding=self._write_folders(df))

    def replace_periods(
        self,
        periods: Collection[str],
        df: DataFrame | None,
        batch: Batch | None = None,
        adding: Sequence[str] = (),
        mark: datetime | None = None,
        keeping: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions for `periods` with `df`, and add the staged folders in `adding`.

        A staged folder is committed in place if it is its partition's only data. Otherwise the partition is rewritten.
        `keeping` selects the existing rows of `periods` to retain. Rows read from folders are already partitioned
        by period, so they are copied without a shuffle, unless their folder has too many small files.
        """
        if self.has_applied(batch):
            return
        folders = [
            *(
                folder
                for folder in self.folders
                if _parse_period(folder) not in periods
            ),
            *adding,
        ]
        inputs_per_period = Counter([*map(_parse_period, folders), *periods])
        folders_to_merge = [
            folder for folder in folders if inputs_per_period[_parse_period(folder)] > 1
        ]
        folders_to_filter = [
            folder
            for folder in self.folders
            if keeping and _parse_period(folder) in periods
        ]

        dfs = [] if df is None else [self._balanced(df.to(self.schema))]
        for source_folders, filter_rows in (
            (folders_to_merge, lambda x: x),
            (folders_to_filter, keeping),
        ):
            if folders_to_compact := set(filter(self._is_crowded, source_folders)):
                dfs.append(
                    self._balanced(
                        filter_rows(self._read_folders(sorted(folders_to_compact)))
                    )
                )
            if folders_to_copy := [
                folder for folder in source_folders if folder not in folders_to_compact
            ]:
                dfs.append(filter_rows(self._read_folders(folders_to_copy)))
        new_folders = (
            self._folders_under(
                self._write_partitioned(reduce(DataFrame.unionByName, dfs))
            )
            if dfs
            else []
        )
        unchanged_folders = [
            folder
            for folder in folders
            if inputs_per_period[_parse_period(folder)] == 1
        ]
        self._publish(unchanged_folders + new_folders, batch, mark)

    def write_apart(
        self, df: DataFrame, split_column: str, values: Sequence[str], **derived: Column
    ) -> list[StagedPartitions]:
        """Stage `df` in one pass, partitioned by `split_column` and period, and return one result per value.

        Nothing is committed. Pass the staged folders to `replace_periods` to add them in place. `derived` defines
        columns computed from the others; they are evaluated after the shuffle to reduce shuffle size.
        """
        folder = self._write_partitioned(
            self._balanced(df.drop(*derived)).withColumns(derived), split_column
        )
        schema = df.drop(split_column).schema
        folder_groups = (
            self._folders_under(f"{folder}/{split_column}={value}") for value in values
        )
        return [
            StagedPartitions(folders, self._read_folders(folders, schema))
            for folders in folder_groups
        ]

    def _write_folders(self, df: DataFrame) -> list[str]:
        return self._folders_under(
            self._write_partitioned(self._balanced(df.to(self.schema)))
        )

    def _is_crowded(self, folder: str) -> bool:
        n_files, n_bytes = files.get_content_summary(
            self.spark, f"{self.path}/{folder}"
        )
        return n_files > n_bytes // _FILE_BYTES + _SPARE_FILES

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by day, coalescing small partitions and splitting skewed ones across tasks."""
        return (
            df.withColumn("_day", day_of(self.date_column))
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def _write_partitioned(self, df: DataFrame, *outer_columns: str) -> str:
        folder = self._new_folder()
        writer = df.withColumn(self.grain, self._period()).write.partitionBy(
            *outer_columns, self.grain
        )
        writer.parquet(f"{self.path}/{folder}", compression=files.PARQUET_CODEC)
        return folder

    def _period(self) -> Column:
        day = day_of(self.date_column)
        return (day if self.grain == "day" else trunc(day, self.grain)).cast("string")


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])


def _parse_partition(folder: str) -> tuple[str, str]:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return name, value


def _parse_period(folder: str) -> str:
    return _parse_partition(folder)[1]
