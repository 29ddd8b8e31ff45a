"""Check that queries match their SQL definitions and handle empty input."""

import pytest

from coldledger.definitions import load_definition, has_definition
from coldledger.queries import QUERIES
from tests.helpers import assert_same_rows, run_sql

DEFINED = [name for name in QUERIES if has_definition(name)]
UNDEFINED = [name for name in QUERIES if not has_definition(name)]


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", DEFINED)
def test_query_matches_sql_definition(results, folders, query, folder):
    expected_dtypes, expected_rows = run_sql(folders[folder], load_definition(query))
    result = results(query, folder)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result.rows, expected_rows)
    assert expected_rows or folder == "empty"


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("query", UNDEFINED)
def test_query_handles_empty_fact_tables(results, query, folder):
    rows = results(query, folder).rows
    if query == "profile_history":
        assert [row.filled_values for row in rows] == [0] * 25
    else:
        assert rows == []
