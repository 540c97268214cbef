"""Tests that joining routes to fares and cost pools shuffles the routes as little as possible."""

import pytest

from aeromargin.operators import fares, joins
from aeromargin.plans import scenarios
from aeromargin.plans.facts import open_facts
from tests.builders import cost, fuel, ticket, traffic, write_tables
from tests.comparison import assert_matches_sql_spec, assert_same_rows
from tests.shuffles import measure_shuffle

NUM_ROUTES = 1000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def lopsided_dir(tmp_path) -> str:
    """Write a skewed dataset in which one carrier has nearly all the routes.

    There are enough small carriers for the cost pools to exceed a 2 KB broadcast threshold.
    """
    small_carriers = [f"C{i}" for i in range(20)]
    weight = {
        "config_name": "a",
        "cost_bucket": "labor",
        "setting": "departures",
        "amount": 1.0,
    }
    burn_rate = {
        "config_name": "b",
        "cost_bucket": "fuel",
        "setting": "B737-700",
        "amount": 750.0,
    }
    flights = [
        traffic(dest=f"{n:03d}", ramp_to_ramp=60.0 + n) for n in range(NUM_ROUTES)
    ]
    flights += [traffic(dest="007"), traffic(dest="007X"), traffic(dest="007", month=8)]
    return write_tables(
        tmp_path / "raw",
        traffic=flights + [traffic(carrier=carrier) for carrier in small_carriers],
        tickets=[ticket(dest="007"), ticket(reporting_carrier="C1")],
        fuel=[fuel(carrier=carrier) for carrier in ["WN", *small_carriers]],
        costs=[cost()],
        settings=[weight, burn_rate],
    )


def test_configured_allocation_shuffles_skewed_routes_once(
    spark, setting, lopsided_dir
):
    def run_allocation():
        allocated_df = scenarios.configured_allocation(spark, lopsided_dir)
        assert_matches_sql_spec(allocated_df, lopsided_dir, "configured_allocation")

    with setting(BROADCAST_THRESHOLD_KEY, "2kb"):
        assert (
            NUM_ROUTES < measure_shuffle(spark, run_allocation).rows < 1.5 * NUM_ROUTES
        )


def test_configured_allocation_from_stored_facts_matches_spec(
    spark, lopsided_dir, warehouse_dir
):
    allocated_df = scenarios.configured_allocation(spark, lopsided_dir, warehouse_dir)
    assert_matches_sql_spec(allocated_df, lopsided_dir, "configured_allocation")


def test_hot_key_detection_does_not_recompute_route_pricing(
    spark, setting, lopsided_dir
):
    facts = open_facts(spark, lopsided_dir)
    facts.ensure("financials", "fares")
    with setting(BROADCAST_THRESHOLD_KEY, "-1"):
        assert (
            NUM_ROUTES
            < measure_shuffle(spark, lambda: facts.economics.collect()).rows
            < 2.5 * NUM_ROUTES
        )


def test_partition_count_scales_with_traffic_without_changing_results(
    spark, lopsided_dir, monkeypatch
):
    monkeypatch.setattr(fares, "TRAFFIC_ROWS_PER_TASK", 200)
    facts = open_facts(spark, lopsided_dir)
    routes_df = fares.build_routes(facts.inputs.traffic(), facts.ticket_totals)
    assert routes_df.columns == facts.routes.columns
    assert_same_rows(routes_df, facts.routes)
    assert routes_df.rdd.getNumPartitions() == 6


@pytest.mark.parametrize(
    "limit, size", [("-1", 60), ("100", 60), ("1mb", 60), ("-1", 0)]
)
def test_skewed_summary_join_matches_inner_join_at_any_broadcast_threshold(
    spark, setting, limit, size
):
    df = spark.range(size).selectExpr("id", "nullif(if(id < 30, 0, id % 10), 1) AS key")
    summary_df = df.filter("key IS DISTINCT FROM 2").groupBy("key").count()
    with setting(BROADCAST_THRESHOLD_KEY, limit):
        joined_df = joins.join_skewed_summary(df, summary_df, ["key"], "count")
        assert_same_rows(joined_df, df.join(summary_df, "key"))
