"""Check that every job with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aeromargin.cli import find_jobs
from aeromargin.specifications import has_sql_spec
from tests.comparison import assert_matches_sql_spec

JOBS = find_jobs()
JOBS_WITH_SQL_SPEC = [name for name in JOBS if has_sql_spec(name)]

# Estimates, models, and jobs that operate on files or a stored close have dedicated tests.
TESTED_ELSEWHERE = {
    "allocate_fact_files",
    "approx_distinct_itineraries",
    "approx_fare_quantiles",
    "approx_unit_cost_bands",
    "burn_rate_fit",
    "calibrated_economics",
    "csv_close_review",
    "economics_restatement",
    "filing_withdrawal",
    "flat_folder_intake",
    "loss_risk_model",
    "market_fare_model",
    "passenger_forecast",
    "review_fact_files",
    "route_clusters",
    "ticket_sample_estimate",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons in a thread pool, since jobs on small tables are mostly idle."""

    def compare_to_spec(job_name: str) -> None:
        assert_matches_sql_spec(
            JOBS[job_name](spark, awkward_dir), awkward_dir, job_name
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job_name: pool.submit(compare_to_spec, job_name) for job_name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()
