"""Tests for stored tables, run partitions, state files and scratch space."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import DateType

from sheetlake.runs import Run
from sheetlake.schemas import WATERMARKS, build_schema
from sheetlake.sources.run_folders import RunPartitionedTable
from sheetlake.sources.scratch import ScratchSpace, new_scratch_path
from sheetlake.sources.state_documents import (
    read_manifest_document,
    read_watermark_document,
)
from sheetlake.sources.tables import (
    Batch,
    ConcurrentWriteError,
    DatePartitionedTable,
    StateSchemaError,
    VersionedTable,
)
from tests.comparing import sorted_tuples
from tests.samples import make_df

NOTES_SCHEMA = build_schema(["tanggal", "note"], tanggal=DateType())


@pytest.fixture
def notes(spark):
    def make_notes_df(**month_by_note: int):
        return make_df(
            spark,
            NOTES_SCHEMA,
            (
                {"tanggal": date(2025, m, 15), "note": note}
                for note, m in month_by_note.items()
            ),
        )

    return make_notes_df


def collect_notes(df) -> str:
    return "".join(note for (note,) in sorted_tuples(df, "note"))


def test_missing_table_reads_as_empty_without_creating_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), NOTES_SCHEMA)
    assert (
        not table.exists()
        and table.read().isEmpty()
        and table.read().schema == NOTES_SCHEMA
    )
    assert not list(tmp_path.iterdir())


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, tmp_path, notes):
    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.overwrite(notes(a=1))
    first_version_df = table.read()
    table.overwrite(table.read().withColumn("note", lit("b")))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            table.read().withColumn("note", raise_error("disk full").cast("string"))
        )
    assert collect_notes(first_version_df) == "a"
    assert (
        collect_notes(VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).read()) == "b"
    )


def test_batch_append_is_idempotent(spark, tmp_path, notes):
    for batch in (
        Batch("stream", "0"),
        Batch("other", "0"),
        Batch("stream", "0"),
        Batch("stream", "1"),
    ):
        VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).append(notes(a=1), batch)
    assert (
        collect_notes(VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).read())
        == "aaa"
    )


def test_concurrent_write_from_stale_version_fails(spark, tmp_path, notes):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), NOTES_SCHEMA) for _ in range(2)
    )
    stale_draft = second_writer.draft(notes(c=1))
    first_writer.append(notes(a=1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(notes(b=1))
    with pytest.raises(ConcurrentWriteError):
        first_writer.publish(stale_draft)
    assert (
        collect_notes(VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).read()) == "a"
    )


def test_replace_periods_leaves_other_partitions_unchanged(spark, tmp_path, notes):
    table = DatePartitionedTable(spark, str(tmp_path), NOTES_SCHEMA, grain="month")
    table.overwrite(notes(a=1, b=2))
    january_folder, february_folder = table.folders
    table.replace_periods(table.periods_of(notes(c=2)), notes(c=2, d=3))
    assert collect_notes(table.read()) == "acd"
    assert collect_notes(table.read_periods({"2025-03-01"})) == "d"
    assert january_folder in table.folders
    table.draft(notes(e=1))
    assert table.unused_folders() == [f"{tmp_path}/{february_folder}"]


def test_reopened_table_keeps_original_partition_grain(spark, tmp_path, notes):
    DatePartitionedTable(spark, str(tmp_path), NOTES_SCHEMA, grain="day").overwrite(
        notes(a=1, b=2)
    )
    reopened = DatePartitionedTable(spark, str(tmp_path), NOTES_SCHEMA, grain="month")
    assert reopened.periods_of(notes(c=2)) == {"2025-02-15"}
    reopened.replace_periods({"2025-02-15"}, notes(c=2))
    assert collect_notes(reopened.read()) == "ac"


def test_run_overwrites_only_its_own_partition(spark, tmp_path, notes):
    table = RunPartitionedTable(spark, str(tmp_path / "output"), NOTES_SCHEMA)
    midnight_run = Run.at(datetime(2025, 5, 1))
    morning_run = Run.at(datetime(2025, 5, 1, 9))
    table.write(midnight_run, notes())
    assert not (tmp_path / "output").exists()

    for run, df in [
        (midnight_run, notes(a=1)),
        (morning_run, notes(b=1)),
        (midnight_run, notes(c=1)),
    ]:
        table.write(run, df)
    stored_rows = sorted_tuples(table.read(), "note", "load_date", "run_key")
    assert stored_rows == [
        ("b", "20250501", "2025050109"),
        ("c", "20250501", "2025050100"),
    ]
    assert collect_notes(table.read(midnight_run)) == "c"

    table.write(midnight_run, notes())
    assert collect_notes(table.read()) == "b"


def test_run_keys_are_in_utc():
    run = Run.at(datetime(2025, 5, 1, 3, 30, tzinfo=timezone(timedelta(hours=7))))
    assert (run.time, run.load_date, run.key) == (
        datetime(2025, 4, 30, 20, 30),
        "20250430",
        "2025043020",
    )


@pytest.mark.parametrize(
    "content", ['{"last_run": "2025-01-01"}', '{"sheet_name": "tab"}', "not JSON"]
)
def test_malformed_state_raises_instead_of_reading_as_empty(spark, lake, content):
    lake.adopt(watermarks=make_df(spark, WATERMARKS, []))
    Path(lake.watermarks.path, lake.watermarks.folders[0], "edited.json").write_text(
        content
    )
    with pytest.raises(Exception, match="must have sheet_name|MALFORMED_RECORD"):
        lake.watermarks.read()


def test_adopt_raises_if_table_already_exists(spark, lake):
    lake.adopt(watermarks=make_df(spark, WATERMARKS, []))
    with pytest.raises(FileExistsError):
        lake.adopt(watermarks=make_df(spark, WATERMARKS, []))


def test_reads_state_from_single_json_document(spark, tmp_path):
    path = tmp_path / "state.json"
    assert read_watermark_document(spark, str(path)).isEmpty()

    # The source IDs are synthetic.
    sheets = [
        {"creds": "s1", "sheet_name": "a", "last_processed_date": "2025-01-02"},
        {"sheet_name": "b"},
    ]
    path.write_text(json.dumps({"sheets": sheets}, indent=2))
    watermarks_df = read_watermark_document(spark, str(path))
    assert sorted_tuples(watermarks_df) == [
        (None, "b", None, None),
        ("s1", "a", "2025-01-02", None),
    ]
    with pytest.raises(StateSchemaError):
        read_manifest_document(spark, str(path))


def test_scratch_removes_only_its_own_folder(spark, notes):
    with ScratchSpace(spark) as outer:
        outer_df = outer.keep(notes(a=1))
        with ScratchSpace(spark) as inner:
            inner_file = Path(urlparse(inner.keep(notes(b=1)).inputFiles()[0]).path)
            assert inner_file.exists()
        assert not inner_file.exists() and collect_notes(outer_df) == "a"


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    first_path = new_scratch_path(session, "x")
    second_path = new_scratch_path(session, "x")
    assert (
        len(checkpoint_dirs) == 1
        and first_path != second_path
        and first_path.startswith(checkpoint_dirs[0])
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_frequent_appends_to_partition_do_not_accumulate_small_files(
    spark, tmp_path, notes, configure
):
    configure({"spark.sql.files.minPartitionNum": "64"})
    table = DatePartitionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    for note in "abcdefgh":
        table.append(notes(**{note: 1}))
        assert len(table.folders) == 1 and len(table.read().inputFiles()) <= 5
    table.replace_periods(
        table.periods_of(notes(i=1)),
        notes(i=1),
        keeping=lambda df: df.filter("note > 'b'"),
    )
    assert collect_notes(table.read()) == "cdefghi"
