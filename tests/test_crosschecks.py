"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.cli import discover_entry_points
from ledgerloom.crosscheck import (
    get_excluded_columns,
    list_crosscheck_names,
    build_crosscheck_sql,
)
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, duckdb_rows, write_extract

QUERIES = {
    name: function
    for name, function in discover_entry_points().items()
    if name in list_crosscheck_names()
}


@pytest.fixture(scope="module")
def extracts(medium_extract, tmp_path_factory):
    return {
        "typical": medium_extract,
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Run the selected queries concurrently, since a single query leaves most cores idle on small data."""

    def run_query(name, kind):
        return QUERIES[name](spark, extracts[kind]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["kind"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, extracts, name, kind):
    result = results[name, kind].result()
    expected = duckdb_rows(extracts[kind], build_crosscheck_sql(name))
    assert expected or kind != "typical"
    assert_same_rows(
        result.drop_columns(get_excluded_columns(name)).to_pylist(), expected
    )
    if "id" in get_excluded_columns(name):
        assert len(result["id"].drop_null().unique()) == result.num_rows
