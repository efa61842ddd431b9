"""Compare each job's result with an independent reference: its SQL definition or a brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.definitions import list_sql_definitions, load_sql_definition
from shelfcast.jobs import discover_jobs
from tests.brute_force import files, responses
from tests.support.landing import run_sql
from tests.support.rows import assert_same_rows, collect_rows

JOBS = discover_jobs()
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (files, responses)
    for name in JOBS
    if hasattr(module, name)
}

# These jobs have no single correct result. Dedicated tests check their error bounds.
APPROXIMATE_JOBS = [
    "approx_distinct_sales",
    "approx_duration_quantiles",
    "brand_season_clusters",
    "missing_year_estimate",
    "sales_forecast_by_line",
]
ORDERED_JOBS = [
    "sales_by_month",
    "sales_by_brand_line",
    "sales_by_brand_month",
    "sales_by_line_month",
    "sorted_sales",
]
LANDING_AREAS = ["sample", "odd", "empty"]


@pytest.fixture(scope="module")
def data_dirs(request):
    return {area: request.getfixturevalue(f"{area}_dir") for area in LANDING_AREAS}


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Yield futures of each selected job's schema and rows. Jobs run concurrently, as one underuses the machine."""

    def run_job(name, area):
        result_df = JOBS[name](spark, data_dirs[area])
        return to_arrow_schema(result_df.schema), collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["area"]): pool.submit(
            inheritable_thread_target(spark)(run_job), **case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("area", LANDING_AREAS)
@pytest.mark.parametrize("name", list_sql_definitions())
def test_job_matches_its_sql_definition(runs, data_dirs, name, area):
    (schema, rows), expected = runs[name, area].result(), run_sql(
        load_sql_definition(name), data_dirs[area]
    )
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(rows, expected)
    assert rows or area == "empty"
    assert name not in ORDERED_JOBS or rows == collect_rows(expected)


@pytest.mark.parametrize("area", LANDING_AREAS)
@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(runs, data_dirs, name, area):
    _, rows = runs[name, area].result()
    assert_same_rows(rows, BRUTE_FORCE[name](data_dirs[area]))
    assert rows or area == "empty"


@pytest.mark.parametrize(
    ("name", "area"), [(name, "empty") for name in APPROXIMATE_JOBS]
)
def test_approximate_job_handles_empty_tables(runs, name, area):
    _, rows = runs[name, area].result()
    assert rows == ([("all", 0, 0)] if name == "approx_distinct_sales" else [])
