"""Every job and report with a reference SQL statement matches that statement's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlake.plans import statements
from ledgerlake.plans.catalog import PLANS
from tests.comparing import assert_results_equal, connect_duckdb


@pytest.fixture(scope="module", params=["sample_export", "odd_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, export):
    """Yield a future per selected plan. Plans run concurrently as each leaves most cores idle."""
    selected_plans = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    }
    # Date boundaries must be in UTC regardless of the session time zone.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def run_plan(name):
        return PLANS[name](session, export).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_plan, name) for name in sorted(selected_plans)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", statements.names())
def test_plan_matches_reference_query(name, export, results):
    assert_results_equal(
        results[name].result(),
        connect_duckdb(export).sql(statements.get_statement(name)),
    )
