"""Check that every query handles empty input tables without failing or returning spurious rows."""

import pytest

from sheetlake.queries import discover_queries
from tests.comparing import sorted_tuples
from tests.samples import write_tables

EXPECTED_SINGLE_ROW_RESULTS = {
    "validation_report": [(0, 0, 0, 0, False, [], [], None, None)],
    "merge_verify": [(0, 0, 0, 0, 0, True, True)],
    "approx_key_counts": [(None, 0, 0)],
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(result_of, empty_folder, name):
    assert sorted_tuples(
        result_of(name, empty_folder)
    ) == EXPECTED_SINGLE_ROW_RESULTS.get(name, [])
