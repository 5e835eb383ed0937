"""Bronze maintenance jobs: backfill, compaction, archive import and fetch replay."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetlake.functions.dates import timestamp_ntz_literal
from sheetlake.operators import bronze, validation
from sheetlake.operators.grids import stack_rows
from sheetlake.plans.daily import run_daily
from sheetlake.plans.journal import PreparedRun
from sheetlake.plans.lake import Lake
from sheetlake.runs import Run
from sheetlake.sources.bronze_archive import read_archive
from sheetlake.sources.scratch import ScratchSpace


def backfill(
    lake: Lake,
    sheet_rows: DataFrame,
    first_day: date,
    last_day: date,
    run_time: datetime,
) -> Run:
    """Append the valid rows in a report date range that are missing from bronze. Pipeline state is not modified.

    Returns the run that identifies the rows in `lake.loads`. Its key is always unique, because a rerun
    finds no missing rows and must not overwrite the earlier backfill's files with an empty result.
    """
    run = Run.unique_at(run_time, "backfill")
    valid_rows = validation.valid_rows(validation.validate_rows(sheet_rows))
    missing_rows = bronze.backfill_rows(
        valid_rows, lake.bronze.read(), first_day, last_day, run, lake.position
    )
    with ScratchSpace(lake.spark) as scratch:
        rows = scratch.keep(missing_rows)
        if not rows.isEmpty():
            lake.loads.write(run, rows, any_rows=True)
            lake.append_load(run)
    return run


def compact_bronze(lake: Lake, cutoff: datetime) -> None:
    """Compact bronze by dropping rows that are no longer needed, since every full merge scans the whole table.

    Readers see the previous version until the new one is fully written.
    """
    table = lake.bronze
    table.replace_with_compacted(bronze.compact(table.read(), cutoff))


def import_archive(lake: Lake, folder: str) -> None:
    """Append a legacy deployment's per-run files to bronze. The import is idempotent and only reads the archive."""
    table = lake.bronze
    join_keys = ["run_id", "row_hash_raw"]
    with ScratchSpace(lake.spark) as scratch:
        missing_rows = read_archive(lake.spark, folder, scratch).join(
            table.read().select(*join_keys), join_keys, "left_anti"
        )
        if not missing_rows.isEmpty():
            table.append(missing_rows)


def replay_fetches(
    lake: Lake, grids: DataFrame, registry: DataFrame, rules: DataFrame | None = None
) -> list[PreparedRun]:
    """Run the daily pipeline once per archived fetch, oldest first, carrying state forward between runs.

    The lake must use `BY_TAB_AND_ROW` positions. Already processed runs are skipped, and additional
    fetches within the same hour get a suffix on their run key.
    """
    with ScratchSpace(lake.spark) as scratch:
        return [
            run_daily(lake, run, rows, registry, rules)
            for run, rows in _iter_fetches(grids, registry, scratch)
        ]


def quarantine_fetches(lake: Lake, grids: DataFrame, registry: DataFrame) -> None:
    """Quarantine the invalid rows of each archived fetch as `replay_fetches` would, without loading anything."""
    with ScratchSpace(lake.spark) as scratch:
        for run, rows in _iter_fetches(grids, registry, scratch):
            lake.put_in_quarantine(
                run, validation.error_rows(validation.validate_rows(rows))
            )


def _iter_fetches(
    grids: DataFrame, registry: DataFrame, scratch: ScratchSpace
) -> Iterator[tuple[Run, DataFrame]]:
    rows = scratch.keep(stack_rows(grids, registry), "fetched_at")
    previous_hour_key = None
    for (fetched_at,) in sorted(grids.select("fetched_at").distinct().collect()):
        hour_key = Run.at(fetched_at).key
        run = Run.at(
            fetched_at,
            key_suffix=f"{fetched_at:-%M%S%f}" if hour_key == previous_hour_key else "",
        )
        yield run, rows.filter(col("fetched_at") == timestamp_ntz_literal(fetched_at))
        previous_hour_key = hour_key
