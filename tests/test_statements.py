"""Tests comparing every SQL-expressible query with its reference SQL on realistic, edge case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.compare import assert_rows_equal, run_sql
from viewtide import statements
from viewtide.catalog import QUERIES

SQL_QUERY_NAMES = [name for name in QUERIES if name in statements.names()]

# These queries have no exact expected output, so they are tested against bounds instead.
APPROXIMATE_QUERIES = {
    "silver_compaction",
    "approx_distinct_videos",
    "approx_view_quantiles",
    "forecast_channel_views",
    "predict_video_views",
    "classify_video_category",
    "channel_segments",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_set(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, data_set):
    """Yield a future of (actual, expected) results per selected query. Small queries run faster concurrently."""
    data_dir = request.getfixturevalue(f"{data_set}_dir")
    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    query_names = [
        test.callspec.params["name"]
        for test in tests
        if test.callspec.params["data_set"] == data_set
    ]

    def run_query_and_reference(name: str):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            statements.load_statement(name), data_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query_and_reference, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_schema_and_rows(outcomes, data_set, name):
    result, expected = outcomes[name].result()
    assert (
        from_arrow_schema(result.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, expected.to_pylist())
    assert expected.num_rows or data_set == "empty"
