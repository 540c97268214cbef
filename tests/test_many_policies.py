"""Tests that adding allocation policies does not increase the number of route rows shuffled."""

from aeromargin.plans import scenarios
from tests.builders import cost, fuel, ticket, traffic, write_tables
from tests.shuffles import measure_shuffle

NUM_ROUTES = 500


def extra_rows_shuffled(spark, setting, tmp_path, job) -> int:
    """Return how many more rows the job shuffles with eight policies than with one.

    The policies fit under the broadcast threshold, but the cost pools do not.
    """
    carriers = [f"C{i}" for i in range(25)]
    tables = {
        "traffic": [
            traffic(carrier=carriers[n % 25], dest=f"{n:03d}")
            for n in range(NUM_ROUTES)
        ],
        "tickets": [ticket()],
        "fuel": [fuel(carrier=carrier) for carrier in carriers],
        "costs": [cost()],
    }

    def count_shuffled_rows(num_policies: int) -> int:
        weight = {"cost_bucket": "labor", "setting": "departures", "amount": 1.0}
        settings = [{"config_name": f"p{i}", **weight} for i in range(num_policies)]
        data_dir = write_tables(
            tmp_path / str(num_policies), **tables, settings=settings
        )
        return measure_shuffle(spark, lambda: job(spark, data_dir).collect()).rows

    with setting("spark.sql.autoBroadcastJoinThreshold", "2kb"):
        return count_shuffled_rows(8) - count_shuffled_rows(1)


def test_policy_sensitivity_does_not_shuffle_routes_per_policy(
    spark, setting, tmp_path
):
    assert (
        extra_rows_shuffled(spark, setting, tmp_path, scenarios.policy_sensitivity)
        < NUM_ROUTES
    )


def test_configured_allocation_does_not_shuffle_routes_per_policy(
    spark, setting, tmp_path
):
    assert (
        extra_rows_shuffled(spark, setting, tmp_path, scenarios.configured_allocation)
        < NUM_ROUTES
    )
