"""Write-ahead journal of daily runs, used to resume interrupted runs."""

from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from sheetlake.plans.lake import Lake
from sheetlake.runs import Run
from sheetlake.schemas import FIX_RECORDS, TAB_COUNT_COLUMNS, TAB_REPORTS
from sheetlake.sources import files
from sheetlake.sources.tables import StagedVersion


@dataclass(frozen=True)
class PreparedRun:
    """A run's metrics and staged state, ready to commit. A staged version of None leaves that state unchanged."""

    run: Run
    validation: dict[str, Any]
    recovery: dict[str, int]
    loaded_rows: int
    manifest: StagedVersion | None
    watermarks: StagedVersion | None


class RunJournal:
    """Tracks each run with a file under `runs/prepared`, and another under `runs/finished` once fully committed."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._path = f"{lake.root}/runs"

    def hold_fixes(self, run: Run, fixes: DataFrame) -> None:
        """Stage a run's fix records until the corresponding recovered rows are committed."""
        fixes.write.parquet(f"{self._path}/held_fixes/{run.id}", mode="overwrite")

    def held_fixes(self, run: Run) -> DataFrame:
        return self._spark.read.schema(FIX_RECORDS).parquet(
            f"{self._path}/held_fixes/{run.id}"
        )

    def hold_tabs(self, run: Run, tab_reports: DataFrame) -> None:
        """Stage a run's per-tab ingestion reports until the final row counts are known."""
        tab_reports.write.parquet(f"{self._path}/held_tabs/{run.id}", mode="overwrite")

    def held_tabs(self, run: Run) -> DataFrame | None:
        path = f"{self._path}/held_tabs/{run.id}"
        if not files.exists(self._spark, path):
            return None
        return (
            self._spark.read.schema(TAB_REPORTS).parquet(path).drop(*TAB_COUNT_COLUMNS)
        )

    def record(self, prepared: PreparedRun) -> None:
        files.create_json(
            self._spark,
            f"{self._path}/prepared/{prepared.run.key}.json",
            asdict(prepared),
        )

    def find(self, run_key: str) -> PreparedRun | None:
        path = f"{self._path}/prepared/{run_key}.json"
        if not files.exists(self._spark, path):
            return None
        entry = files.read_json(self._spark, path)
        run = Run(
            **entry["run"] | {"time": datetime.fromisoformat(entry["run"]["time"])}
        )
        staged_versions = {
            name: entry[name] and StagedVersion(*entry[name])
            for name in ("manifest", "watermarks")
        }
        return PreparedRun(**entry | staged_versions | {"run": run})

    def last(self) -> PreparedRun | None:
        filenames = files.list_names(self._spark, f"{self._path}/prepared")
        return (
            self.find(max(name.removesuffix(".json") for name in filenames))
            if filenames
            else None
        )

    def finish(self, run: Run) -> None:
        files.create_json(
            self._spark, f"{self._path}/finished/{run.key}.json", {"run_id": run.id}
        )

    def unfinished(self) -> list[str]:
        """Return the keys of runs that were prepared but not fully committed, oldest first."""
        finished = set(files.list_names(self._spark, f"{self._path}/finished"))
        prepared = files.list_names(self._spark, f"{self._path}/prepared")
        return [name.removesuffix(".json") for name in prepared if name not in finished]
