"""Command-line interface: `python -m sheetlake COMMAND` or `spark-submit sheetlake/__main__.py COMMAND`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetlake import queries, schemas
from sheetlake.plans import daily, exports, silver, upkeep
from sheetlake.plans.lake import BY_ROW_ID, BY_TAB_AND_ROW, Lake
from sheetlake.runs import Run, as_utc
from sheetlake.session import get_session
from sheetlake.sources.state_documents import (
    read_manifest_document,
    read_watermark_document,
)
from sheetlake.sources.tables import DatePartitionedTable

Command = Callable[[SparkSession, argparse.Namespace], None]

_EXPORTS = (
    "bronze",
    "silver",
    "set_aside",
    "watermarks",
    "manifest",
    "fixes",
    "quarantine",
    "tab_reports",
)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sheetlake").setLevel(logging.INFO)
    try:
        options.command(get_session(), options)
    except silver.MergeRefusedError as error:
        print(error)
        error.reasons.orderBy("toko", "tanggal").show(100, truncate=False)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily pipeline, or resume it if it was interrupted."""
    run = Run.at(options.at)
    registry = _read(spark, options.registry, schemas.REGISTRY)
    rules = _read(spark, options.rules, schemas.SCALING_RULES)
    if options.tabs:
        lake = _lake(spark, options, BY_TAB_AND_ROW)
        daily.run_daily_on_downloads(
            lake, run, options.tabs, registry, rules, incremental=options.incremental
        )
    else:
        lake = _lake(spark, options)
        sheet_rows = _read(spark, options.sheet_rows, schemas.SHEET_ROWS)
        daily.run_daily(
            lake, run, sheet_rows, registry, rules, incremental=options.incremental
        )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge bronze into silver without loading new data."""
    lake = _lake(spark, options)
    rules = _read(spark, options.rules, schemas.SCALING_RULES)
    merge_options = {
        "incremental": options.incremental,
        "null_safe": options.null_safe,
        "strict": options.strict,
    }
    bronze = (
        silver.read_unmerged_bronze(lake) if options.incremental else lake.bronze.read()
    )
    silver.merge_into_silver(lake, bronze, rules, **merge_options)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescale monetary amounts in silver after a change to the scaling rules."""
    lake = _lake(spark, options)
    rules = _read(spark, options.rules, schemas.SCALING_RULES)
    _write_or_show(silver.restate_silver(lake, lake.bronze.read(), rules), options.out)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill rows missing from bronze for a range of report dates, ignoring watermarks."""
    sheet_rows = _read(spark, options.sheet_rows, schemas.SHEET_ROWS)
    upkeep.backfill(
        _lake(spark, options),
        sheet_rows,
        options.first_day,
        options.last_day,
        options.at,
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact bronze by dropping duplicates from retried appends and snapshots superseded before the cutoff."""
    upkeep.compact_bronze(_lake(spark, options), options.cutoff)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay each archived fetch as a separate run, oldest first, without merging into silver."""
    grids = _read(spark, options.grids, schemas.SHEET_GRIDS)
    registry = _read(spark, options.registry, schemas.REGISTRY)
    upkeep.replay_fetches(_lake(spark, options, BY_TAB_AND_ROW), grids, registry)


def _bootstrap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bootstrap a lake from existing tables and state documents."""
    _lake(spark, options).adopt(
        bronze=options.bronze and _read(spark, options.bronze, schemas.BRONZE),
        silver=options.silver and _read(spark, options.silver, schemas.SILVER),
        watermarks=options.watermarks
        and read_watermark_document(spark, options.watermarks),
        manifest=options.manifest and read_manifest_document(spark, options.manifest),
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a legacy deployment's per-run Parquet files to bronze."""
    upkeep.import_archive(_lake(spark, options), options.archive)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a run's loaded rows to a Spark catalog table exactly once."""
    print(
        f"{exports.publish_run(_lake(spark, options), options.run_key, options.table)} rows added."
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a lake table as plain Parquet or as a Spark catalog table."""
    lake = _lake(spark, options)
    df = (
        exports.summarize_quarantine(lake)
        if options.name == "quarantine"
        else getattr(lake, options.name).read()
    )
    if options.table:
        df.write.saveAsTable(
            options.table, mode="append" if options.append else "error"
        )
    else:
        _write_or_show(df, options.out)


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of superseded table versions."""
    for folder in _lake(spark, options).unused_folders():
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named report or job on a folder of input tables."""
    _write_or_show(
        queries.discover_queries()[options.name](spark, options.folder), options.out
    )


def _lake(
    spark: SparkSession,
    options: argparse.Namespace,
    position: tuple[str, ...] = BY_ROW_ID,
) -> Lake:
    return Lake(spark, options.lake.rstrip("/"), position, options.silver_grain)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table or a manually maintained CSV file. CSV headers must list the columns in schema order."""
    if path.endswith(".csv"):
        return spark.read.csv(
            path, schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return spark.read.parquet(path).to(schema)


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=40)


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sheetlake", description="Load hand-kept ad reports into a lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--lake": {"required": True, "help": "root folder of the tables and the state"},
        "--registry": {
            "required": True,
            "help": "the tabs to read: sheet_name, source_id, sheet_no",
        },
        "--rules": {
            "required": True,
            "help": "scaling rules: toko, start_date, end_date, scale_factor",
        },
        "--at": {
            "type": _parse_utc_time,
            "default": datetime.now(UTC),
            "help": "run time, ISO, in UTC (default: now)",
        },
        "--incremental": {
            "action": "store_true",
            "help": "merge only snapshots newer than any in silver",
        },
        "--out": {
            "help": "write the result here as Parquet instead of showing its first rows"
        },
    }

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, silver_grain="day")
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    run = add_command(
        "run", _run, "--lake", "--registry", "--rules", "--at", "--incremental"
    )
    input_group = run.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--tabs", help="folder with one <tab>.csv per tab, the header in row 3"
    )
    input_group.add_argument(
        "--sheet-rows", help="table of rows that are already stacked"
    )

    merge = add_command("merge", _merge, "--lake", "--rules", "--incremental")
    merge.add_argument(
        "--null-safe",
        action="store_true",
        help="match null keys and drop repeated keys",
    )
    merge.add_argument(
        "--strict",
        action="store_true",
        help="refuse the merge if a rule is ambiguous or zero",
    )

    add_command("restate", _restate, "--lake", "--rules", "--out")

    backfill = add_command("backfill", _backfill, "--lake", "--at")
    backfill.add_argument("--sheet-rows", required=True, help="table of stacked rows")
    backfill.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill.add_argument("--last-day", required=True, type=date.fromisoformat)

    add_command("compact", _compact, "--lake").add_argument(
        "--cutoff", required=True, type=_parse_utc_time
    )
    add_command("replay", _replay, "--lake", "--registry").add_argument(
        "--grids", required=True, help="table of grids"
    )

    adopt = add_command("adopt", _bootstrap, "--lake")
    adopt.add_argument("--bronze", help="Parquet table")
    adopt.add_argument("--silver", help="Parquet table")
    adopt.add_argument("--watermarks", help='JSON document with a list under "sheets"')
    adopt.add_argument("--manifest", help='JSON document with a list under "errors"')

    for command_parser in (run, merge, adopt):
        command_parser.add_argument(
            "--silver-grain",
            choices=DatePartitionedTable.GRAINS,
            help="folders of a new silver table (default: day)",
        )

    add_command("import", _import, "--lake").add_argument(
        "--archive", required=True, help="folder of the old files"
    )

    publish = add_command("publish", _publish, "--lake")
    publish.add_argument(
        "--run-key", required=True, help="the run's hour in UTC, as yyyyMMddHH"
    )
    publish.add_argument(
        "--table", required=True, help="catalog table, created if it is missing"
    )

    export = add_command("export", _export, "--lake", "--out")
    export.add_argument("name", choices=_EXPORTS)
    export.add_argument("--table", help="create this catalog table instead")
    export.add_argument(
        "--append", action="store_true", help="add to the catalog table if it exists"
    )

    add_command("unused", _list_unused, "--lake")

    query = add_command("query", _query, "--out")
    query.add_argument(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "folder", help="folder of <table>.parquet, or the root of a lake"
    )
    return parser
