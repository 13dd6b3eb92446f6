"""Tests that queries match their reference SQL, where it exists, and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barsmith.plans.catalog import discover_queries
from barsmith.plans.plain_sql import has_plain_sql, plain_sql
from barsmith.session import session_settings
from tests.compare import assert_matches_sql
from tests.limits import LOW_LIMITS_CONF

QUERIES = discover_queries()
PLAIN_SQL_QUERIES = [name for name, query in QUERIES.items() if has_plain_sql(query)]
# These queries need a tolerance because floating-point summation order differs between engines.
FLOAT_SUM_QUERIES = {
    "moving_bands",
    "daily_volatility",
    "correlated_pairs",
    "time_weighted_price",
    "market_index",
}


@pytest.fixture(scope="module")
def folders(medium_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "typical": medium_dir,
        "awkward": awkward_dir,
        "cramped": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Cases run concurrently because a single query leaves most cores idle."""

    def run_query(name: str, case: str):
        session = spark.newSession()
        with session_settings(session, LOW_LIMITS_CONF if case == "cramped" else {}):
            return QUERIES[name](session, folders[case]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["name"], params["case"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["typical", "awkward", "cramped", "empty"])
@pytest.mark.parametrize("name", PLAIN_SQL_QUERIES)
def test_query_matches_reference_sql(results, folders, name, case):
    tolerance = 1e-11 if name in FLOAT_SUM_QUERIES else 0.0
    assert_matches_sql(
        results[name, case].result(), folders[case], plain_sql(QUERIES[name]), tolerance
    )


@pytest.mark.parametrize("case", ["empty"])
@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*PLAIN_SQL_QUERIES, "job_progress_monitor"})
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, case
):
    assert len(results[name, case].result()) == 0
