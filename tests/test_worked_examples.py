"""Tests that check reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from aeromargin.plans import (
    industry,
    learning,
    markets,
    quality,
    reports,
    scenarios,
    tie_outs,
)
from aeromargin.plans.trace.allocation import activity_shares
from aeromargin.streaming import jobs as streams
from tests.builders import (
    utc_timestamp,
    revenue_row,
    cost,
    fuel,
    sampling_row,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows

RETURN_LEG = {"origin": "BBB", "dest": "AAA", "passengers": 160.0}
OUT, FLEET = ("AAA", "BBB"), "B737-700"


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> tuple[str, str]:
    """Return populated raw and warehouse directories. Fuel is the only cost; yield is 0.125.

    month    carrier  market   seat miles  revenue    cost
    2022-07  WN       AAA-BBB     500,000   25,000  10,000
    2022-07  WN       AAA-OLD     500,000   50,000  10,000
    2023-07  WN       AAA-BBB   1,000,000   50,000  24,000
    2023-07  WN       BBB-AAA     500,000   10,000  24,000
    2023-08  WN       BBB-AAA     500,000   10,000  12,000
    2023-09  WN       BBB-AAA     500,000   10,000  12,000
    2023-07  ZZ       AAA-BBB     500,000   12,500   2,000
    """
    flights = [traffic(year=2022, passengers=400.0), traffic(year=2022, dest="OLD")]
    flights += [traffic(seats=2000.0), traffic(carrier="ZZ", passengers=200.0)]
    flights += [traffic(month=month, **RETURN_LEG) for month in (7, 8, 9)]
    fuel_rows = [fuel(year=2022, sdomt_cost=20_000.0), fuel(sdomt_cost=48_000.0)]
    fuel_rows += [fuel(month=8), fuel(month=9), fuel(carrier="ZZ", sdomt_cost=2000.0)]
    base_dir = tmp_path_factory.mktemp("history")
    paths = write_tables(base_dir / "raw", traffic=flights, fuel=fuel_rows), str(
        base_dir / "warehouse"
    )
    industry.all_carrier_economics(spark, *paths)
    return paths


@pytest.fixture(scope="module")
def connections(tmp_path_factory) -> str:
    """Write raw tables with a WN through ticket AAA-BBB-CCC whose second leg is 3x the first."""
    flights = [
        traffic(),
        traffic(origin="BBB", dest="CCC"),
        traffic(carrier="ZZ", dest="CCC"),
    ]
    through_ticket = ticket(
        dest="CCC", airport_group="AAA:BBB:CCC", passengers="4", market_fare="800"
    )
    airports = [
        {"airport": code, "latitude": 0.0, "longitude": longitude}
        for code, longitude in (("AAA", 0.0), ("BBB", 1.0), ("CCC", 4.0))
    ]
    rows_by_feed = {
        "tickets": [ticket(), through_ticket],
        "fuel": [fuel(sdomt_cost=800.0)],
        "airports": airports,
    }
    return write_tables(
        tmp_path_factory.mktemp("connections"), traffic=flights, **rows_by_feed
    )


HISTORY_EXAMPLES = {
    reports.margin_bridge: (
        "true",
        [
            (
                "WN",
                "2023-07",
                *OUT,
                "kept",
                15_000,
                26_000,
                25_000,
                0,
                -10_000,
                -4000,
                0,
            ),
            ("WN", "2023-07", "AAA", "OLD", "dropped", 40_000, 0, 0, 0, 0, 0, -40_000),
            ("WN", "2023-07", "BBB", "AAA", "new", 0, -14_000, 0, 0, 0, 0, -14_000),
        ],
    ),
    reports.route_trends: (
        "month = '2023-09' OR margin = 26000",
        [
            ("WN", "2023-07", *OUT, 26_000, None, 15_000, 1, 26_000, 0.05, 0.024),
            (
                "WN",
                "2023-09",
                "BBB",
                "AAA",
                -2000,
                -2000,
                None,
                3,
                -18_000,
                0.02,
                0.032,
            ),
        ],
    ),
    reports.loss_streaks: (
        "true",
        [("WN", "BBB", "AAA", "2023-07", "2023-09", 3, -18_000, True)],
    ),
    reports.profit_subtotals: (
        "carrier = 'all' AND period = '2023-Q3'",
        [
            ("all", "2023-Q3", "quarter", 2, 3e6, 92_500, 74_000, 0, 0, 0, 18_500)
            + (740_000 / 3e6, 92_500 / 3e6, 74_000 / 3e6)
        ],
    ),
    reports.airport_economics: (
        "year = 2022",
        [
            ("WN", 2022, "AAA", 20, 1200, 2, 37_500, 0, 27_500),
            ("WN", 2022, "BBB", 0, 0, 0, 12_500, 0, 7500),
            ("WN", 2022, "OLD", 0, 0, 0, 25_000, 0, 20_000),
        ],
    ),
    reports.round_trip_profitability: (
        "year = 2023",
        [
            ("WN", 2023, *OUT, 26_000, -18_000, 2.5e6, 80_000, 8000, True),
            ("ZZ", 2023, *OUT, 10_500, None, 5e5, 12_500, 10_500, False),
        ],
    ),
    scenarios.sensitivity_grid: (
        "carrier = 'WN' AND month = '2023-07' AND fuel_pct = 10 AND lf_points >= 0",
        [
            ("WN", "2023-07", 10, 0, 60_000, 52_800, 7200, 0.04, 0.0352, 1),
            ("WN", "2023-07", 10, 2, 63_750, 52_800, 10_950, 0.0425, 0.0352, 1),
        ],
    ),
    reports.stage_length_benchmark: (
        "carrier = 'ZZ'",
        [("ZZ", "2023-07", *OUT, FLEET, 500, "250-500", 0.03625, 0.025, 0.16)],
    ),
    markets.market_competition: (
        "carriers > 1",
        [("2023-07", *OUT, 2, 1000, "WN", 0.8, 0.68)],
    ),
    markets.market_seasonality: (
        "month = '2023-08'",
        [("WN", "2023-08", "BBB", "AAA", 2023, 3, 160, 5e5, 8e4, 0.16, 500, 1 / 3)],
    ),
    tie_outs.fuel_gallon_calibration: (
        "carrier = 'WN' AND month = '2023-07'",
        [
            ("WN", "2023-07", *OUT, FLEET, 8000, 0.25, 2000, 500),
            ("WN", "2023-07", "BBB", "AAA", FLEET, 8000, 0.25, 2000, 250),
        ],
    ),
}

CONNECTION_EXAMPLES = {
    markets.leg_revenue_proration: [
        ("WN", 2023, 3, *OUT, 2, 300, 4, 200),
        ("WN", 2023, 3, "BBB", "CCC", 0, 0, 4, 600),
    ],
    markets.unflown_markets: [("WN", 2023, 3, "AAA", "CCC", 1, 4, 800, 1)],
    tie_outs.fare_based_revenue: [
        ("WN", "2023-07", *OUT, FLEET, 300, 120_000, 0.0025),
        ("WN", "2023-07", "BBB", "CCC", FLEET, 50_000, None, None),
        ("ZZ", "2023-07", "AAA", "CCC", FLEET, 50_000, None, None),
    ],
    activity_shares: [
        ("WN", "2023-07", *OUT, FLEET, 0.5, 0.5, 0.5),
        ("WN", "2023-07", "BBB", "CCC", FLEET, 0.5, 0.5, 0.5),
        ("ZZ", "2023-07", "AAA", "CCC", FLEET, 1, 1, 1),
    ],
    quality.filing_gaps: [
        ("WN", "2023-07", True, True, False, True),
        ("ZZ", "2023-07", True, False, False, False),
    ],
}


@pytest.mark.parametrize("job", HISTORY_EXAMPLES)
def test_report_matches_expected_rows_for_two_year_history(spark, history, job):
    condition, expected = HISTORY_EXAMPLES[job]
    assert_same_rows(job(spark, *history).filter(condition), expected)


@pytest.mark.parametrize("job", CONNECTION_EXAMPLES)
def test_report_matches_expected_rows_for_connecting_itinerary(spark, connections, job):
    assert_same_rows(job(spark, connections), CONNECTION_EXAMPLES[job])


def test_filing_gaps_include_intervening_months_without_segments(spark, history):
    assert (
        quality.filing_gaps(spark, history[0]).filter("NOT has_segments").count() == 11
    )


def test_connecting_revenue_makes_loss_making_leg_profitable(spark, connections):
    feeder_leg = (
        reports.network_contribution(spark, connections).filter("dest = 'BBB'").first()
    )
    assert (feeder_leg.margin, feeder_leg.connecting_revenue) == pytest.approx(
        (-100, 200)
    )
    assert feeder_leg.network_margin == pytest.approx(100)


def test_route_profitability_can_depend_on_allocation_policy(spark, tmp_path):
    settings = [
        {
            "config_name": driver,
            "cost_bucket": "labor",
            "setting": driver,
            "amount": 1.0,
        }
        for driver in ("block_hours", "departures")
    ]
    flights = [traffic(departures_performed=30.0), traffic(dest="CCC")]
    cost_rows = [cost(pilot_fly_ops="225")]
    data_dir = write_tables(
        tmp_path, traffic=flights, costs=cost_rows, settings=settings
    )
    columns = ("dest", "lowest_margin", "highest_margin", "verdict")
    assert values(scenarios.policy_sensitivity(spark, data_dir), *columns) == [
        ("BBB", -10_000, 10_000, "depends"),
        ("CCC", 10_000, 30_000, "earns"),
    ]


def test_either_revenue_method_can_be_selected_at_same_coverage(spark, tmp_path):
    """Half the passengers paid 40,000: 80,000 by fare, 100,000 by yield at a 40% sampling rate."""
    # WN's revenue is filed twice, and both filings count.
    reported_revenue = {"WN": 62_500.0, "ZZ": 64_000.0}
    sampling_rates = {"WN": 0.4, "ZZ": 40.0}
    ticket_fields = {"passengers": "400", "market_fare": "40000"}
    data_dir = write_tables(
        tmp_path,
        traffic=[traffic(carrier=carrier) for carrier in reported_revenue],
        fuel=[fuel(carrier=carrier) for carrier in reported_revenue],
        tickets=[
            ticket(reporting_carrier=carrier, **ticket_fields)
            for carrier in reported_revenue
        ],
        sampling=[
            sampling_row(carrier=carrier, sampling_rate=sampling_rates[carrier])
            for carrier in reported_revenue
        ],
        revenue=[
            revenue_row(carrier=carrier, passenger_revenue=reported_revenue[carrier])
            for carrier in [*reported_revenue, "WN"]
        ],
    )
    result_df = tie_outs.revenue_method_choice(spark, data_dir)
    assert_same_rows(
        result_df.select("carrier", "method", "yield_error", "fare_error", "margin"),
        [("WN", "yield", 0.2, 0.36, 88_000), ("ZZ", "fare", 0.5625, 0.25, 68_000)],
    )


def test_zero_sampling_rate_counts_toward_mean_and_missing_filings_are_reported(
    spark, tmp_path
):
    """July's sampling rates of 0 and 50% average to 25%. The fallback yield is never grossed up."""
    ticket_fields = {"passengers": "100", "market_fare": "10000"}
    data_dir = write_tables(
        tmp_path,
        traffic=[traffic(), traffic(dest="CCC"), traffic(month=1)],
        fuel=[fuel(), fuel(month=1)],
        tickets=[ticket(**ticket_fields), ticket(quarter=1, **ticket_fields)],
        sampling=[
            sampling_row(sampling_rate=rate) for rate in (0.0, 50.0, 101.0, math.nan)
        ],
    )
    result_df = tie_outs.revenue_method_choice(
        spark, data_dir, str(tmp_path / "warehouse")
    )
    assert_same_rows(
        result_df.select("month", "dest", "sampling_rate", "revenue", "yield_error"),
        [
            ("2023-01", "BBB", 1, 10_000, None),
            ("2023-07", "BBB", 0.25, 40_000, None),
            ("2023-07", "CCC", 0.25, 50_000, None),
        ],
    )
    caveats_df = spark.read.parquet(
        f"{tmp_path}/warehouse/all_carriers/revenue_caveats"
    )
    assert_same_rows(
        caveats_df, [("WN", 2023, 1, True, True), ("WN", 2023, 3, True, False)]
    )


def test_unit_cost_inversely_proportional_to_distance_has_slope_minus_one(
    spark, tmp_path
):
    flights = [traffic(), traffic(dest="FAR", distance=2000.0)]
    curve_df = learning.stage_curve_fit(
        spark, write_tables(tmp_path, traffic=flights, fuel=[fuel()])
    )
    assert_same_rows(curve_df, [("WN", 2023, 2, math.log(6), -1, 0.006)])


def test_raking_shifts_market_passengers_to_carrier_peak_month(spark, tmp_path):
    flights = [traffic(month=month, passengers=100.0) for month in (7, 8, 9)]
    flights.append(traffic(dest="CCC", passengers=300.0))
    data_dir = write_tables(
        tmp_path, traffic=flights, tickets=[ticket(passengers="90")]
    )
    raked_df = markets.ticket_pax_raking(spark, data_dir).select(
        "month", "start_pax", "raked_pax"
    )
    assert_same_rows(
        raked_df, [("2023-07", 30, 60), ("2023-08", 30, 15), ("2023-09", 30, 15)]
    )


def test_fleet_costing_assigns_flown_type_costs_directly_and_pools_the_rest(
    spark, tmp_path
):
    flights = [traffic(), traffic(dest="CCC", aircraft_type="071")]
    cost_rows = [
        cost(aircraft_type=aircraft_type) for aircraft_type in ("071", "PARKED", None)
    ]
    data_dir = write_tables(tmp_path, traffic=flights, costs=cost_rows)
    fleet_costs_df = tie_outs.fleet_direct_costing(spark, data_dir)
    assert_same_rows(
        fleet_costs_df.drop("carrier", "month", "origin", "dest"),
        [
            (FLEET, 10_000, 4000, 6000, 0, 30_000, 20_000),
            ("071", 20_000, 8000, 12_000, 20_000, 10_000, 20_000),
        ],
    )


@pytest.mark.parametrize("sent", [1, 2])
def test_margin_confidence_interval_reflects_sampling_error(spark, tmp_path, sent):
    fares_by_dest = {
        "ERN": (90, 110),
        "LOS": (10, 12),
        "UND": (10, 110),
        "ONE": (100,),
        "NIL": (),
    }
    tickets = [
        ticket(dest=dest, itin_id=itin_id, passengers="1", market_fare=str(fare))
        for dest, fares in fares_by_dest.items()
        for itin_id, fare in enumerate(fares)
    ]
    flights = [traffic(dest=dest) for dest in fares_by_dest]
    fuel_rows = [fuel(sdomt_cost=200_000.0)]
    data_dir = write_tables(
        tmp_path, traffic=flights, tickets=tickets * sent, fuel=fuel_rows
    )
    sampling_error_df = tie_outs.margin_sampling_error(spark, data_dir)
    assert_same_rows(
        sampling_error_df.select(
            "dest", "itineraries", "standard_error", "margin_low", "verdict"
        ),
        [
            ("ERN", 2, 10, 40_000 - 15_680, "earns"),
            ("LOS", 2, 1, -31_200 - 1568, "loses"),
            ("UND", 2, 50, 8000 - 78_400, "undecided"),
            ("ONE", 1, None, None, "unknown"),
            ("NIL", 0, None, None, "unknown"),
        ],
    )


def test_counts_duplicates_distance_conflicts_and_invalid_values(spark, tmp_path):
    flights = [
        traffic(),
        traffic(received_at=utc_timestamp("2024-01-01")),
        traffic(distance=525.0, **RETURN_LEG),
    ]
    flights.append(traffic(distance=526.0, passengers=0.0))
    tickets = [
        ticket(market_fare=fare) for fare in (None, "", "n/a", "0", "-5", " 1e2 ")
    ]
    data_dir = write_tables(tmp_path, traffic=flights, tickets=tickets)
    expected_duplicates = [
        ("t100_traffic", "WN", 4, 1, 800),
        ("db1b_tickets", "WN", 6, 0, 0),
    ]
    assert_same_rows(quality.repeated_filings(spark, data_dir), expected_duplicates)
    assert_same_rows(
        quality.distance_conflicts(spark, data_dir), [(*OUT, 500, 4, 1, 500, 526)]
    )
    profile_df = quality.raw_feed_profile(spark, data_dir).filter(
        "column_name = 'market_fare'"
    )
    assert_same_rows(
        profile_df, [("db1b_tickets", "market_fare", 6, 1, 2, 1, 1, -5, 100)]
    )


def test_row_is_flagged_late_after_90_days(spark, tmp_path):
    on_time_ts = utc_timestamp("2023-10-29T23:59")
    late_ts = utc_timestamp("2023-10-30")
    flights = [traffic(received_at=on_time_ts)] * 9 + [
        traffic(received_at=on_time_ts, seats=None)
    ]
    data_dir = write_tables(tmp_path, traffic=[*flights, traffic(received_at=late_ts)])
    assert_same_rows(
        streams.stream_arrival_monitor(spark, data_dir),
        [
            (date(2023, 10, 29), "WN", 10, 1, 0, False),
            (date(2023, 10, 30), "WN", 1, 0, 1, True),
        ],
    )


def test_month_is_ready_at_first_arrival_of_last_feed(spark, tmp_path):
    initial_ts = utc_timestamp("2023-09-01")
    ready_ts = utc_timestamp("2023-11-05")
    tickets = [
        ticket(received_at=utc_timestamp("2023-12-01")),
        ticket(received_at=ready_ts),
    ]
    rows_by_feed = {
        "traffic": [traffic()],
        "fuel": [fuel()],
        "costs": [cost()],
        "tickets": tickets,
    }
    assert_same_rows(
        streams.stream_close_readiness(spark, write_tables(tmp_path, **rows_by_feed)),
        [
            ("WN", "2023-07", initial_ts, initial_ts, initial_ts, ready_ts, ready_ts),
            ("WN", "2023-08", None, None, initial_ts, ready_ts, None),
            ("WN", "2023-09", None, None, initial_ts, ready_ts, None),
        ],
    )
