"""Tests for cost allocation, allocation policies, and downstream scenarios and reconciliations."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeromargin.errors import DataQualityError, PolicyError
from aeromargin.operators import quality, reconciliation, scenarios
from aeromargin.operators.allocation import allocate
from aeromargin.operators.rankings import rank_routes
from aeromargin.operators.stage_length import stage_curve, with_stage_length
from aeromargin.plans.facts import open_facts
from aeromargin.plans.notices import require_passed
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import CARRIER_MONTH
from aeromargin.sources.warehouse import Warehouse
from tests.builders import (
    make_economics_df,
    fare,
    make_fares_df,
    financial,
    make_financials_df,
    route,
    segment,
    make_segments_df,
    values,
)
from tests.comparison import assert_same_rows

SHORT_SEGMENT = segment(
    dest="ONE", departures=30, block_hours=11.0, pax=250, asms=1e4, rpms=8e3
)
LONG_SEGMENT = segment(
    dest="TWO", fleet_type="B737-800", departures=10, block_hours=30.0, pax=750
)


def allocated(spark, *segments, policy=STANDARD_POLICY, fares=(), **expenses):
    financials = make_financials_df(spark, financial(**expenses))
    return allocate(
        make_segments_df(spark, *segments),
        financials,
        make_fares_df(spark, *fares),
        policy,
    )


def test_two_route_allocation_matches_manual_calculation(spark):
    economics = allocated(spark, SHORT_SEGMENT, LONG_SEGMENT, fares=[fare(dest="ONE")])
    short, long = economics.orderBy("dest").collect()
    assert (short.revenue, long.revenue) == (1600, 50_000)
    assert short.fuel_cost == pytest.approx(1000 * 8800 / (8800 + 26_400))
    assert short.labor_cost == pytest.approx(2000 * (0.7 * 11 / 41 + 0.3 * 0.75))
    assert short.maint_cost == pytest.approx(400 * 11 / 41)
    assert short.station_cost == pytest.approx(600 * (0.5 * 0.75 + 0.5 * 0.25))
    assert short.total_cost + long.total_cost == pytest.approx(4000)
    assert short.margin_per_asm == pytest.approx(short.rasm - short.casm)


def test_full_size_network_matches_known_margins(spark):
    # Three routes plus one aggregate row for the rest. Expenses are test data, not real financials.
    columns = ("dest", "departures", "block_hours", "rpms", "pax")
    segment_rows = [
        ("LAS", 62, 20_950 / 60, 29_404_252.0, 10_646),
        ("OGG", 332, 14_405 / 60, 3_197_400.0, 31_974),
        ("BUR", 306, 19_425 / 60, 6_761_806.0, 30_322),
        ("REST", 125_094, 15_088_677 / 60, 0.0, 15_870_631),
    ]
    economics = allocated(
        spark,
        *(segment(fleet_type="838", **dict(zip(columns, row))) for row in segment_rows),
        fuel_expense=624_313_924.652,
        labor_expense=902_299_000 / 3,
        maint_expense=427_511_000 / 3,
        station_other=3_441_222_000 / 3,
    )
    margins = dict(values(economics.filter("dest != 'REST'"), "dest", "margin"))
    expected = {
        "LAS": 1_613_306.875856,
        "OGG": -3_432_054.847652,
        "BUR": -3_113_873.995044,
    }
    assert margins == pytest.approx(expected, rel=1e-10)


def test_segment_without_capacity_has_cost_but_null_unit_metrics(spark):
    row = allocated(spark, segment(asms=None, rpms=math.nan)).first()
    assert (row.revenue, row.total_cost) == (0, pytest.approx(4000))
    assert (row.rasm, row.casm, row.margin_per_asm) == (None, None, None)


def test_excludes_month_without_financials(spark):
    assert values(allocated(spark, segment(), segment(month="2023-08")), "month") == [
        "2023-07"
    ]


def test_raises_on_duplicate_financials(spark):
    duplicates = make_financials_df(spark, financial(), financial())
    with pytest.raises(
        PySparkException, match="More than one financial row for WN 2023-07"
    ):
        allocate(
            make_segments_df(spark, segment()), duplicates, make_fares_df(spark)
        ).collect()


@pytest.mark.parametrize(
    ("rates", "short_share"),
    [
        ({}, 11 / 41),
        ({"B737-800": 3, "071": 1}, 11 / 101),
        ({"b737-800": 3, "071": 1}, 11 / 41),
    ],
)
def test_unlisted_fleet_defaults_to_lowest_burn_rate(spark, rates, short_share):
    economics = allocated(
        spark, SHORT_SEGMENT, LONG_SEGMENT, policy=AllocationPolicy(burn_rates=rates)
    )
    short = economics.filter("dest = 'ONE'").first()
    assert short.total_cost == short.fuel_cost == pytest.approx(1000 * short_share)


def test_parses_policy_from_nested_mapping():
    policy = AllocationPolicy.from_mapping(
        {"fuel": {"burn_rate_hr": {612: 700}}, "labor": {"weights": {"departures": 1}}}
    )
    assert policy == AllocationPolicy({"612": 700.0}, {"labor": {"departures": 1.0}})
    assert policy.weight("labor", "block_hours") == 0


@pytest.mark.parametrize(
    "setting", [("labor", "block_hrs", 0.7), ("catering", "pax", None)]
)
def test_rejects_policy_with_unknown_setting(setting):
    with pytest.raises(PolicyError, match=f"{setting[0]}.{setting[1]}"):
        AllocationPolicy.from_settings([setting])


def test_batch_allocation_matches_single_month_allocation(spark, small_dir):
    facts = open_facts(spark, small_dir)
    in_month = F.expr("carrier = 'WN' AND month = '2023-03'")
    month_df = allocate(
        *(
            fact.filter(in_month)
            for fact in (facts.segments, facts.financials, facts.fares)
        )
    )
    assert not month_df.isEmpty()
    assert_same_rows(facts.economics.filter(in_month), month_df)


def test_month_without_passengers_reconciles_only_after_residual_allocation(spark):
    segments = make_segments_df(
        spark, SHORT_SEGMENT | {"pax": 0}, LONG_SEGMENT | {"pax": 0}
    )
    financials = make_financials_df(spark, financial())
    economics = allocate(segments, financials, make_fares_df(spark))
    checks = reconciliation.reconcile(economics, financials, segments)
    assert values(checks.filter("NOT passed"), "cost_bucket", "allocated_ratio") == [
        ("station_other", 0.5)
    ]
    warehouse = Warehouse(spark)
    with pytest.raises(DataQualityError, match="2023-07"):
        require_passed(checks, warehouse, "reconciliation")
    failures = spark.read.parquet(f"{warehouse.folder.path}/failed_reconciliation")
    assert values(failures, "carrier", "month") == [("WN", "2023-07")]

    adjusted = reconciliation.allocate_residual(economics, financials)
    strict_checks = reconciliation.reconcile(
        adjusted, financials, segments, allowed_drift=1e-12
    )
    require_passed(strict_checks, warehouse, "reconciliation")
    assert_same_rows(reconciliation.allocate_residual(adjusted, financials), adjusted)


def test_break_even_fuel_shock_yields_zero_margin(spark):
    segments = make_segments_df(spark, SHORT_SEGMENT, LONG_SEGMENT)
    financials = make_financials_df(spark, financial())
    points = scenarios.compute_break_even_points(
        allocate(segments, financials, make_fares_df(spark))
    )
    pct = points.filter("dest = 'TWO'").first().break_even_fuel_pct
    shocked = allocate(
        segments, scenarios.shock_fuel(financials, "2023-07", pct), make_fares_df(spark)
    )
    assert shocked.filter("dest = 'TWO'").first().margin == pytest.approx(0, abs=1e-6)


def test_shocked_load_factor_is_clamped_between_zero_and_one(spark):
    economics = make_economics_df(
        spark, route(dest="ONE", rpms=0.0), route(dest="TWO", rpms=6e5)
    )
    shocked = scenarios.shock_load_factor(economics, [-2, 2])
    assert values(shocked, "dest", "lf_points", "load_factor") == [
        ("ONE", -2, 0),
        ("ONE", 2, 0.02),
        ("TWO", -2, 1),
        ("TWO", 2, 1),
    ]


def test_scenario_deltas_join_on_fleet_and_round_half_to_even(spark):
    baseline = make_economics_df(spark, route(), route(fleet_type="071"))
    higher_cost_routes = [
        route(total_cost=802.5),
        route(fleet_type="071", total_cost=803.5),
    ]
    shocked = make_economics_df(spark, *higher_cost_routes)
    deltas = scenarios.compute_scenario_deltas(baseline, shocked)
    assert values(deltas, "fleet_type", "delta_margin") == [
        ("071", -4),
        ("B737-700", -2),
    ]


def test_rankings_break_ties_by_route_and_sort_null_margins_last(spark):
    margins = {"b": 1.0, "B": 1.0, "A": None, "C": 2.0}
    routes = [route(dest=dest, margin=margin) for dest, margin in margins.items()]
    economics = make_economics_df(spark, *routes)
    ranked = values(rank_routes(economics, 3), "report", "place", "dest")
    assert [dest for _, _, dest in ranked] == ["B", "b", "C", "C", "B", "b"]


def test_stage_curve_is_weighted_by_route_capacity(spark):
    economics = make_economics_df(
        spark,
        route(asms=1e6, revenue=1e5),
        route(fleet_type="071", asms=3e6, revenue=9e5),
    )
    curve = stage_curve(
        with_stage_length(economics), economics.select(CARRIER_MONTH).distinct()
    )
    bins = values(curve, "bin_no", "stage_bin", "asm_m", "rasm", "routes")
    assert bins.pop(1) == (2, "250-500", 4, 0.25, 2)
    assert [row[2:] for row in bins] == [(0, None, 0)] * 7


@pytest.mark.parametrize(
    ("rows", "broken"),
    [
        ([segment(rpms=6e5)], ["asms_cover_rpms"]),
        (
            [segment(rpms=None, departures=-1)],
            ["asms_cover_rpms", "departures_not_negative"],
        ),
        ([], []),
    ],
)
def test_segment_quality_rules(spark, rows, broken):
    checks = values(
        quality.check_rules(make_segments_df(spark, *rows)), "rule_name", "passed"
    )
    assert len(checks) == 2
    assert [rule for rule, passed in checks if not passed] == broken
