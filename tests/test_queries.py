"""Check every catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from arpent import scratch
from arpent.operators import quantiles
from arpent.queries.catalog import discover_queries
from tests.support import assert_same_rows, run_sql, session_settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.statement]
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future holding its actual and expected results.

    The queries run concurrently because a single small query would leave most cores idle.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_case(name, data_dir):
        query, statement = QUERIES[name]
        return query(spark, data_dir).toArrow(), statement and run_sql(
            data_dir, statement
        )

    with ThreadPoolExecutor(8) as pool:
        return {
            (name, folder): pool.submit(run_case, name, request.getfixturevalue(folder))
            for name, folder in cases
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, folder):
    actual, expected = results[name, folder].result()
    assert_same_rows(actual, expected)
    assert (
        expected.num_rows > 0 or folder == "empty_dir"
    ), "an empty result would prove little"


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimate_is_empty_iff_input_is_empty(results, name, folder):
    actual, _ = results[name, folder].result()
    assert (actual.num_rows > 0) == (folder != "empty_dir")


@pytest.mark.parametrize(
    "name",
    [
        "top_affordable_communes",
        "price_summary",
        "affordability_by_rooms",
        "monthly_price_trend",
        "iterative_outlier_trim",
        "publication_delays",
    ],
)
def test_query_matches_reference_sql_without_small_data_optimizations(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(quantiles, "MAX_VALUES", 10)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = QUERIES[name].run(spark, awkward_dir).toArrow()
    assert_same_rows(result, run_sql(awkward_dir, QUERIES[name].statement))
