"""The daily run: load today's sheet rows into quarantine, bronze and silver, and update the pipeline state.

A run has two phases. The prepare phase reads the sheets and stages all derived output without modifying
the tables or the state. The publish phase then commits in a fixed order: bronze, silver, fix records,
manifest, watermarks. State is therefore never committed before the rows it covers. Publishing reads only
persisted data and each step is idempotent, so a run interrupted at any point can be resumed by rerunning
it, even if the sheets have changed in the meantime.
"""

import logging
from collections.abc import Callable
from enum import Enum, auto

from pyspark.sql import DataFrame

from sheetlake.audits.fetches import ingest_report
from sheetlake.audits.outputs import tab_report
from sheetlake.operators.grids import stack_rows
from sheetlake.plans.intake import ValidatedBatch, Load
from sheetlake.plans.journal import RunJournal, PreparedRun
from sheetlake.plans.lake import Lake
from sheetlake.plans.silver import merge_into_silver, read_unmerged_bronze
from sheetlake.runs import Run
from sheetlake.session import run_concurrently
from sheetlake.sources.grid_files import read_downloaded_grids
from sheetlake.sources.scratch import ScratchSpace
from sheetlake.sources.tables import Batch

log = logging.getLogger(__name__)

_WRITER = "daily run"


class Step(Enum):
    """The steps after which a run can be stopped with `stop_after`."""

    PREPARE = auto()
    BRONZE = auto()
    SILVER = auto()


def run_daily(
    lake: Lake,
    run: Run,
    sheet_rows: DataFrame,
    registry: DataFrame,
    rules: DataFrame | None,
    *,
    incremental: bool = False,
    tabs: DataFrame | None = None,
    stop_after: Step | None = None,
) -> PreparedRun:
    """Execute a run, or resume an existing run with the same key. Silver is skipped if `rules` is None.

    If there are no new rows, the quarantine and the manifest are written, but bronze, silver and the
    watermarks are unchanged. Any earlier unfinished run is completed first.

    By default all of bronze is merged, so that scaling rule changes also apply to historical dates. With
    `incremental`, only new snapshots are merged, and only the affected dates are read from silver.

    If `tabs`, the `ingest_report` of the fetch, is given, a per-tab report is written to `lake.tab_reports`.
    """

    def merge_silver(run_key: str) -> None:
        if rules is not None:
            bronze = read_unmerged_bronze(lake) if incremental else lake.bronze.read()
            merge_into_silver(
                lake,
                bronze,
                rules,
                incremental=incremental,
                batch=Batch(_WRITER, run_key),
            )

    journal = RunJournal(lake)
    for unfinished_key in journal.unfinished():
        if unfinished_key != run.key:
            _publish(lake, journal, journal.find(unfinished_key), merge_silver, None)

    if journal.find(run.key) is None:
        journal.record(_prepare_run(lake, journal, run, sheet_rows, registry, tabs))
    prepared_run = journal.find(run.key)
    if run.key not in journal.unfinished():
        log.info("Run %s has already finished.", run.key)
    elif stop_after is not Step.PREPARE:
        _publish(lake, journal, prepared_run, merge_silver, stop_after)
    return prepared_run


def run_daily_on_grids(
    lake: Lake,
    run: Run,
    grids: DataFrame,
    registry: DataFrame,
    rules: DataFrame | None,
    *,
    incremental: bool = False,
) -> PreparedRun:
    """Call `run_daily` on one grid per tab, for a lake that tracks row position by tab and row number.

    The grids and stacked rows are materialized first, so that later passes do not parse the files again.
    """
    with ScratchSpace(lake.spark) as scratch:
        grids = scratch.keep(grids)
        sheet_rows = scratch.keep(stack_rows(grids, registry))
        tabs = ingest_report(grids, registry)
        return run_daily(
            lake, run, sheet_rows, registry, rules, incremental=incremental, tabs=tabs
        )


def run_daily_on_downloads(
    lake: Lake,
    run: Run,
    folder: str,
    registry: DataFrame,
    rules: DataFrame | None,
    *,
    incremental: bool = False,
) -> PreparedRun:
    """Call `run_daily_on_grids` on a folder of spreadsheet exports, with one `<tab>.csv` per tab."""
    with ScratchSpace(lake.spark) as scratch:
        grids = read_downloaded_grids(lake.spark, folder, registry, run.time, scratch)
        return run_daily_on_grids(
            lake, run, grids, registry, rules, incremental=incremental
        )


def _prepare_run(
    lake: Lake,
    journal: RunJournal,
    run: Run,
    sheet_rows: DataFrame,
    registry: DataFrame,
    tabs: DataFrame | None,
) -> PreparedRun:
    with ValidatedBatch(lake, run, sheet_rows) as batch:
        load, report = Load(batch, registry), batch.report
        manifest, watermarks, loaded_rows, *_ = run_concurrently(
            lake.spark,
            batch.draft_manifest,
            lambda: load.draft_watermarks() if load.has_rows else None,
            load.write_files,
            batch.write_quarantine,
            lambda: (
                journal.hold_fixes(run, batch.fixes)
                if load.has_recovered_rows
                else None
            ),
            lambda: journal.hold_tabs(run, tabs) if tabs is not None else None,
        )
    return PreparedRun(
        run, report, batch.recovery_counts, loaded_rows, manifest, watermarks
    )


def _publish(
    lake: Lake,
    journal: RunJournal,
    prepared_run: PreparedRun,
    merge_silver: Callable[[str], None],
    stop_after: Step | None,
) -> None:
    run = prepared_run.run
    log.info("Run %s has %d rows for bronze.", run.key, prepared_run.loaded_rows)
    if prepared_run.loaded_rows:
        lake.append_load(run, Batch(_WRITER, run.key))
    if stop_after is Step.BRONZE:
        return

    if prepared_run.loaded_rows:
        merge_silver(run.key)
    if stop_after is Step.SILVER:
        return

    if prepared_run.recovery["resolved"]:
        lake.fixes.write(run, journal.held_fixes(run), any_rows=True)
    if prepared_run.manifest:
        lake.manifest.publish(prepared_run.manifest)
    if prepared_run.watermarks:
        lake.watermarks.publish(prepared_run.watermarks)
    if (tabs := journal.held_tabs(run)) is not None:
        lake.tab_reports.write(run, tab_report(lake, run, tabs), any_rows=True)
        _warn_on_empty_tabs(lake, run)
    journal.finish(run)


def _warn_on_empty_tabs(lake: Lake, run: Run) -> None:
    """Log a warning if any tab has no rows or no campaign id column.

    A missing file or a misplaced header produces no error rows, so it only shows up in the tab report.
    """
    empty_tabs = lake.tab_reports.read(run).filter(
        "n_rows = 0 OR array_contains(missing_columns, 'id_campaign')"
    )
    empty_tab_count, example_tab = empty_tabs.selectExpr(
        "count(*)", "min(sheet_name)"
    ).first()
    if empty_tab_count:
        message = "%d registered tabs, such as %r, gave no rows under a campaign id column. See %s."
        log.warning(
            message, empty_tab_count, example_tab, lake.tab_reports.path_of(run)
        )
