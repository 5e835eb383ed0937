"""Check that queries with a SQL equivalent return exactly the same results as that SQL."""

import duckdb
import pytest

from sheetlake.llm import queries, statements
from tests.comparing import assert_equals_sql

SQL_BY_QUERY = {
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, ordinary_folder, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{ordinary_folder}/{name}.parquet'"
        )
    assert_equals_sql(query(spark, ordinary_folder), connection, SQL_BY_QUERY[query])
