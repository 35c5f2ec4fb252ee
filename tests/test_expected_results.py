"""Check exact queries against their reference SQL, and check all queries on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatwarden.catalog import QUERIES
from chatwarden.expected import load_expected_sql
from tests.support.tables import assert_same_rows, query_files

EXPECTED = load_expected_sql()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since planning dominates runtime on small data."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_reference_sql(results, request, name, data):
    expected = query_files(request.getfixturevalue(data), EXPECTED[name])
    result = results[name, data].result()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_produces_empty_output(results, name, data):
    assert results[name, data].result().num_rows == 0
