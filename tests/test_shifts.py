"""Round-trip tests for column realignment, using synthetic rows with deliberately shifted cells."""

from sheetlake.audits.shifts import propose_realignments
from sheetlake.operators.validation import validate_rows
from sheetlake.queries import validation
from sheetlake.schemas import REPORT_COLUMNS
from tests.comparing import sorted_tuples
from tests.samples import SAMPLE_REPORT, sheet_row, sheet_rows

CELLS = [SAMPLE_REPORT[name] for name in REPORT_COLUMNS]


def as_row(cells: list) -> dict:
    return sheet_row(**dict(zip(REPORT_COLUMNS, [*cells, *[""] * len(CELLS)])))


def test_realignment_reverses_column_shifts(spark):
    index_of = REPORT_COLUMNS.index
    num_columns = len(CELLS)
    deletions = [
        (index_of("jenis_otorisasi"), 1),
        (index_of("status"), 2),
        (index_of("waktu_posting"), 1),
        (index_of("tanggal"), 1),
    ]
    deletions += [
        (index_of("biaya"), 1),
        (index_of("pesanan_sku"), 1),
        (index_of("pendapatan_kotor"), 1),
        (index_of("id_video"), 5),
    ]
    insertions = [
        (index_of("jenis_otorisasi"), 1),
        (index_of("status"), 3),
        (index_of("id_video"), 2),
        (index_of("status"), 5),
    ]
    shifted_rows = [CELLS[:start] + CELLS[start + size :] for start, size in deletions]
    shifted_rows += [
        CELLS[:start] + [""] * size + CELLS[start:] for start, size in insertions
    ]

    expected = [
        (-size, *CELLS[:start], *[None] * size, *CELLS[start + size :])
        for start, size in deletions
    ]
    expected += [
        (size, *CELLS[: num_columns - size], *[None] * size) for _, size in insertions
    ]
    proposals_df = propose_realignments(
        validate_rows(sheet_rows(spark, map(as_row, shifted_rows)))
    )
    assert [
        row[1:]
        for row in sorted_tuples(proposals_df, "row_id", "shift", *REPORT_COLUMNS)
    ] == expected
    assert set(sorted_tuples(proposals_df, "checks_failed")) == {(0,)}
    assert sorted_tuples(
        proposals_df.filter("remaining_error IS NOT NULL"), "first_column"
    ) == [("tanggal",)]


def test_no_realignment_is_proposed_for_non_shift_errors(spark):
    rows = [
        sheet_row(),
        sheet_row(tanggal="soon"),
        as_row(list(REPORT_COLUMNS)),
        sheet_row(biaya="######"),
    ]
    rows += [sheet_row(**{name: "#REF!"}) for name in REPORT_COLUMNS[12:]]
    assert propose_realignments(validate_rows(sheet_rows(spark, rows))).isEmpty()


def test_dataset_realignments_cover_shifted_rows_and_pass_consistency_checks(
    spark, ordinary_folder
):
    failed_checks = dict(
        sorted_tuples(
            validation.shifted_row_repair(spark, ordinary_folder),
            "row_id",
            "checks_failed",
        )
    )
    is_currency_shifted = "(rasio_tayang_video_iklan_100 = 'IDR' AND mata_uang = '') OR endswith(mata_uang, '%')"
    shifted_row_ids = sorted_tuples(
        validation.validate_and_quarantine(spark, ordinary_folder).filter(
            is_currency_shifted
        ),
        "row_id",
    )
    assert (
        sum(row_id in failed_checks for (row_id,) in shifted_row_ids)
        >= 0.95 * len(shifted_row_ids)
        > 0
    )
    assert list(failed_checks.values()).count(0) >= 0.95 * len(failed_checks)
