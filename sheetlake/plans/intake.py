"""Validate one fetch of the sheets and stage the run's output files.

Nothing here modifies a table or the pipeline state. The daily run executes all steps and commits their
results in a safe order; each step can also run independently.
"""

import logging
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame

from sheetlake.operators import recovery, validation, watermarks
from sheetlake.operators.bronze import (
    select_loadable_rows,
    load_rows,
    split_duplicate_candidates,
)
from sheetlake.plans.lake import Lake
from sheetlake.runs import Run
from sheetlake.session import run_concurrently
from sheetlake.sources.scratch import ScratchSpace
from sheetlake.sources.tables import StagedVersion

log = logging.getLogger(__name__)


class ValidatedBatch:
    """A run's rows, validated and reconciled with the lake's error manifest. Use as a context manager."""

    def __init__(self, lake: Lake, run: Run, sheet_rows: DataFrame):
        self.lake = lake
        self.run = run
        self.sheet_rows = sheet_rows
        self.scratch = ScratchSpace(lake.spark)
        self._triaged = validation.validate_rows(sheet_rows)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.scratch.close()

    @cached_property
    def valid_rows(self) -> DataFrame:
        return validation.valid_rows(self._triaged)

    @cached_property
    def tab_days(self) -> DataFrame:
        return self.scratch.keep(validation.tab_days(self._triaged))

    @cached_property
    def report(self) -> dict[str, Any]:
        """The validation report as a dict, logged on first access."""
        report = validation.validation_report(self.tab_days).first().asDict()
        log.info("Validated run %s: %s", self.run.key, report)
        return report

    @cached_property
    def _reviewed_entries(self) -> DataFrame:
        return self.scratch.keep(
            recovery.review_entries(self.lake.manifest.read(), self.tab_days)
        )

    @cached_property
    def recovery_counts(self) -> dict[str, int]:
        """Counts of open errors by recovery outcome, logged on first access."""
        counts = (
            recovery.recovery_report(self._reviewed_entries, by=()).first().asDict()
        )
        log.info("Open errors in run %s: %s", self.run.key, counts)
        return counts

    @cached_property
    def fixes(self) -> DataFrame:
        """One fix record for each open error resolved by this batch."""
        return recovery.fix_records(self._reviewed_entries, self.run.time)

    def write_quarantine(self) -> None:
        error_day_rows = validation.filter_error_day_rows(
            self.sheet_rows, self.tab_days
        )
        invalid_rows = validation.error_rows(validation.validate_rows(error_day_rows))
        self.lake.put_in_quarantine(
            self.run, invalid_rows, any_rows=self.report["has_errors"]
        )

    def draft_manifest(self) -> StagedVersion | None:
        """Stage the next manifest version. Return None if no manifest exists and there are no errors to record."""
        manifest = self.lake.manifest
        if not (manifest.exists() or self.report["has_errors"]):
            return None
        columns = self.report["affected_columns"]
        quarantine_path = self.lake.quarantine.path_of(self.run).removeprefix(
            f"{self.lake.root}/"
        )
        entries = recovery.next_manifest(
            self._reviewed_entries,
            self.tab_days,
            columns,
            self.run.time,
            quarantine_path,
        )
        return manifest.draft(entries)


def validate_only(
    lake: Lake, run: Run, sheet_rows: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Quarantine invalid rows and return the cleaned valid rows and the report, without loading bronze."""
    with ValidatedBatch(lake, run, sheet_rows) as batch:
        batch.write_quarantine()
        return batch.valid_rows, batch.report


class Load:
    """An incremental load of a validated batch: rows newer than the lake's watermarks, plus recovered rows."""

    def __init__(self, batch: ValidatedBatch, registry: DataFrame):
        self._intake = batch
        self._lake = batch.lake
        self._run = batch.run
        self._registry = registry
        self._fixes, self._state = run_concurrently(
            self._lake.spark, lambda: batch.fixes, self._read_state
        )
        non_recovered_days = recovery.non_recovered_days(batch.tab_days, self._fixes)
        self._newest_dates = watermarks.latest_loaded_dates(
            non_recovered_days, self._state
        )
        self.has_recovered_rows = batch.recovery_counts["resolved"] > 0
        self.has_rows = self.has_recovered_rows or not self._newest_dates.isEmpty()

    def _read_state(self) -> DataFrame:
        return self._intake.scratch.keep(
            watermarks.watermark_state(self._lake.watermarks.read(), self._registry)
        )

    def write_files(self) -> int:
        """Stage the run's bronze rows in `lake.loads` for `lake.append_load` and return the row count."""
        loads = self._lake.loads
        sheet_rows = self._intake.sheet_rows
        splits = (
            split_duplicate_candidates(sheet_rows, self._intake.scratch)
            if self.has_rows
            else [sheet_rows.limit(0)] * 2
        )
        unique_rows, duplicate_candidates = (
            select_loadable_rows(df, self._state, self._fixes) for df in splits
        )
        loads.write(
            self._run,
            load_rows(
                duplicate_candidates, self._run, self._lake.position, unique_rows
            ),
            any_rows=self.has_rows,
        )
        return loads.read(self._run).count() if self.has_rows else 0

    def draft_watermarks(self) -> StagedVersion:
        records = watermarks.advance_watermarks(
            self._state, self._newest_dates, self._registry, self._run.time
        )
        return self._lake.watermarks.draft(records)
