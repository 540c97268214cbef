"""Tests for the three base fact tables, using inputs small enough to verify by hand."""

import pytest

from aeromargin.operators import conform, fares, financials
from aeromargin.operators.segments import build_segments
from aeromargin.plans.facts import open_facts
from aeromargin.sources import feeds
from tests.builders import (
    cost,
    frame,
    fuel,
    segment,
    make_segments_df,
    ticket,
    traffic,
    values,
)
from tests.comparison import assert_same_rows


def build_segments_from_rows(spark, *rows, carrier=None):
    return build_segments(
        conform.kept_traffic(frame(spark, feeds.TRAFFIC.schema, rows), carrier)
    )


def build_fares_from_rows(spark, tickets, segments):
    valid_df = conform.kept_tickets(frame(spark, feeds.TICKETS.schema, tickets))
    return fares.build_fares(
        fares.aggregate_quarterly_tickets(valid_df), make_segments_df(spark, *segments)
    )


def test_asms_and_rpms_use_unweighted_mean_distance(spark):
    rows = [
        traffic(seats=100.0, passengers=10.5, distance=100.0),
        traffic(seats=300.0, passengers=20.0, distance=200.0),
        traffic(seats=0.0, passengers=0.0, distance=None),
    ]
    assert values(build_segments_from_rows(spark, *rows), "asms", "rpms", "pax") == [
        (60_000, 4575, 30)
    ]


def test_counts_are_truncated_towards_zero_after_summing(spark):
    rows = [traffic(departures_performed=-0.9), traffic(departures_performed=-0.9)]
    assert values(build_segments_from_rows(spark, *rows), "departures") == [-1]


def test_segments_exclude_freight_and_seats_that_net_to_zero(spark):
    rows = [traffic(dest="FRT", seats=0.0), traffic(), traffic(seats=-1000.0)]
    assert build_segments_from_rows(spark, *rows).isEmpty()


def test_carrier_filter_ignores_case_and_surrounding_whitespace(spark):
    rows = [
        traffic(carrier=code) for code in ("WN", "\twn", "Wn\u00a0", "WN (1)", None)
    ]
    segments_df = build_segments_from_rows(spark, *rows, carrier=" wn")
    assert values(segments_df, "carrier", "departures") == [("WN", 30)]


@pytest.mark.parametrize(("largest", "unit"), [("999999999", 1000), ("1e9", 1)])
def test_cost_unit_detection_includes_invalid_rows(spark, largest, unit):
    rows = [cost(), cost(carrier=None, quarter=9, tot_dir_maint=largest)]
    assert values(
        financials.detect_unit(frame(spark, feeds.COSTS.schema, rows)), "unit"
    ) == [unit]


def test_financials_cover_flown_months_with_fuel_or_cost_filing(spark):
    filings_df = financials.combine_filings(
        conform.kept_fuel(
            frame(spark, feeds.FUEL.schema, [fuel(month=6), fuel(month=7)])
        ),
        conform.clean_costs(frame(spark, feeds.COSTS.schema, [cost()]), unit=1000.0),
    )
    segments_df = make_segments_df(
        spark, *(segment(month=f"2023-0{month}") for month in (5, 6, 7, 8))
    )
    financials_df = financials.build_financials(filings_df, segments_df)
    assert values(financials_df, "month", "fuel_expense", "labor_expense") == [
        ("2023-06", 12_000, 0),
        ("2023-07", 12_000, 10_000),
        ("2023-08", 0, 10_000),
    ]


@pytest.mark.parametrize(
    ("flown", "spread"),
    [
        ((10, 20, 30), (15, 30, 45)),
        ((10,), (90, 30, 30)),
        ((10, 0, 0), (90, 0, 0)),
        ((0, 0, 0), (30, 30, 30)),
        ((), (30, 30, 30)),
    ],
)
def test_ticket_passengers_are_allocated_by_monthly_traffic(spark, flown, spread):
    segments = [
        segment(month=f"2023-0{7 + offset}", pax=pax)
        for offset, pax in enumerate(flown)
    ]
    fares_df = build_fares_from_rows(spark, [ticket(passengers="90")], segments)
    assert [pax for _, pax in values(fares_df, "month", "pax")] == pytest.approx(spread)


def test_market_fare_is_not_multiplied_by_passengers(spark):
    fares_df = build_fares_from_rows(
        spark, [ticket(passengers="400", market_fare="80000")], [segment()]
    )
    with_traffic, without_traffic, _ = values(
        fares_df, "month", "yield_est", "avg_fare", "coverage", "confidence"
    )
    assert with_traffic == ("2023-07", 0.2, 200, 0.5, "medium")
    assert without_traffic == ("2023-08", 0.125, pytest.approx(200), 0, "low")


def test_direct_ticket_pricing_matches_fare_fact_join(spark, awkward_dir):
    facts = open_facts(spark, awkward_dir)
    assert_same_rows(facts.routes, fares.with_fares(facts.segments, facts.fares))
