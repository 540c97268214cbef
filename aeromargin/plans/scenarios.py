"""What-if jobs for fuel prices, load factors and allocation policies. None changes the baseline."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromargin import schemas
from aeromargin.errors import ArgumentError
from aeromargin.operators import scenarios
from aeromargin.operators.configurations import (
    allocate_per_configuration,
    pivot_configurations,
)
from aeromargin.operators.rankings import TOP, rank_routes
from aeromargin.operators.rollups import summarize_network
from aeromargin.plans import (
    BASELINE,
    DEFAULT_CARRIER,
    DEFAULT_FUEL_PCT,
    DEFAULT_MONTH,
    SHOCKED,
)
from aeromargin.plans.facts import (
    BASE_FACTS,
    StoredFacts,
    open_facts,
    open_stored_facts,
)
from aeromargin.plans.notices import log_findings
from aeromargin.policy import COSTS, AllocationPolicy
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources import feeds

log = logging.getLogger(__name__)

COMPARISON_TOP_N = 10


def fuel_shock_financials(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT,
) -> DataFrame:
    """Save a copy of the financials with one month's fuel expense adjusted by a signed percentage.

    ``shocked_financials`` is always derived from the baseline, so shocks never compound.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier)
    return _store_shocked_financials(facts, month, pct).drop("carrier")


def fuel_scenario(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT,
    places: int = COMPARISON_TOP_N,
    policy: AllocationPolicy | None = None,
) -> DataFrame:
    """Allocate a month with and without a fuel shock, and compare the top routes common to both.

    Logs each run's summary and exports its top routes as CSV. If ``policy`` is omitted, both runs
    use the policy the month was closed with.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, month=month)
    facts.has_financials(month)
    baseline = materialize(facts.allocate_months([month], policy))

    def export_top_routes(scenario: str, economics: DataFrame) -> DataFrame:
        log.info("The %s run: %s", scenario, summarize_network(economics).first())
        top_routes = materialize(rank_routes(economics, places, (TOP,)))
        report = top_routes.select("place", *schemas.ROUTE, *scenarios.DELTA_DECIMALS)
        facts.warehouse.export_report(
            f"top_routes_{scenario}", report, order_by="place"
        )
        return top_routes

    rankings = run_concurrently(
        spark,
        partial(export_top_routes, BASELINE, baseline),
        partial(
            export_top_routes,
            SHOCKED,
            scenarios.apply_route_shocks(baseline, [(pct, 0)]),
        ),
    )
    return scenarios.compute_scenario_deltas(*rankings).drop(*schemas.CARRIER_MONTH)


def shocked_month_replace(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT,
    scenario: str = SHOCKED,
    policy: AllocationPolicy | None = None,
) -> DataFrame:
    """Reallocate one month of the stored ``scenario_economics`` and return the full table.

    The table is initialized with the baseline for all months. ``scenario`` selects the month's
    financials: ``shocked``, or ``baseline`` to revert a shock. Other months are rewritten only if
    their facts have changed. If ``policy`` is omitted, each month uses the one it was closed with.
    """
    shock_pct = pct if is_shocked(scenario) else None
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier)
    if facts.has_financials(month) and shock_pct is not None:
        _store_shocked_financials(facts, month, pct)
    return store_scenario(facts, {month: shock_pct}, policy).drop("carrier")


def is_shocked(scenario: str) -> bool:
    """Return True for ``shocked`` and False for ``baseline``; otherwise raise ``ArgumentError``."""
    if scenario not in (BASELINE, SHOCKED):
        raise ArgumentError(
            f"The scenario is {BASELINE} or {SHOCKED}, not {scenario!r}."
        )
    return scenario == SHOCKED


def store_scenario(
    facts: StoredFacts,
    shocks_by_month: Mapping[str, float | None],
    policy: AllocationPolicy | None = None,
    only_these: bool = False,
) -> DataFrame:
    """Update and return ``scenario_economics``, applying an optional fuel shock to each month.

    Each month's shock is persisted and reapplied when its facts change. Unless ``only_these`` is
    set, months missing from the table are backfilled with the baseline.
    """
    facts.ensure(*BASE_FACTS)
    versions, settings = facts.versions, {}
    months = sorted(
        {*shocks_by_month} if only_these else {*shocks_by_month, *versions.months()}
    )
    for month, close_policy in facts.policies(months).items():
        settings[month] = {
            "policy": asdict(policy or close_policy),
            "pct": shocks_by_month.get(month),
        }
        if month not in shocks_by_month and (
            stored := versions.of("scenario_economics", month)
        ):
            use_close_policy = not policy and versions.of("economics", month)
            settings[month] |= (
                {"pct": stored.settings["pct"]} if use_close_policy else stored.settings
            )
    facts.close.update(months, {"scenario_economics": settings})
    return facts.close.read("scenario_economics", months=months)[0]


def load_factor_shock(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    points: tuple[int, ...] = (-2, 2),
    carrier: str | None = None,
) -> DataFrame:
    """Return route traffic, revenue and margin with load factors shifted by signed ``points``."""
    economics = open_facts(spark, data_dir, warehouse_dir, carrier).economics
    return scenarios.shock_load_factor(economics, points)


def sensitivity_grid(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fuel_pcts: tuple[int, ...] = scenarios.GRID_FUEL_PCTS,
    lf_points: tuple[int, ...] = scenarios.GRID_LF_POINTS,
    carrier: str | None = None,
) -> DataFrame:
    """Return carrier-month results for every combination of fuel and load-factor shocks."""
    economics = open_facts(spark, data_dir, warehouse_dir, carrier).economics
    return scenarios.build_sensitivity_grid(economics, fuel_pcts, lf_points)


def fuel_shock_rank_shifts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pct: float = DEFAULT_FUEL_PCT,
) -> DataFrame:
    """Return route rank changes per carrier-month under a fuel shock, flagging new losses."""
    return scenarios.compute_rank_shifts(
        open_facts(spark, data_dir, warehouse_dir).economics, pct
    )


def break_even_points(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each route's break-even load factor, yield and fuel price change."""
    return scenarios.compute_break_even_points(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def configured_allocation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return route costs and margins under each valid policy in ``allocation_settings``.

    Invalid policies are saved to ``refused_configurations`` with their unknown setting names.
    """
    facts = open_facts(spark, data_dir, warehouse_dir)
    policies = materialize(pivot_configurations(feeds.SETTINGS.read(spark, data_dir)))
    rejected = policies.filter("unknown != ''").select("config_name", "unknown")
    log_findings(
        facts.warehouse.save("refused_configurations", rejected),
        "refused configurations",
    )
    routes, segments, financials = facts.allocation_basis()
    accepted = policies.filter("unknown = ''")
    return allocate_per_configuration(routes, segments, financials, accepted).select(
        "config_name", *schemas.SEGMENT_KEY, *COSTS, "total_cost", "margin"
    )


def policy_sensitivity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify routes as profitable, unprofitable or policy-dependent across stored policies."""
    return scenarios.compute_margin_ranges(
        configured_allocation(spark, data_dir, warehouse_dir)
    )


def _store_shocked_financials(facts: StoredFacts, month: str, pct: float) -> DataFrame:
    shocked = scenarios.shock_fuel(facts.financials, month, pct)
    return facts.warehouse.save("shocked_financials", shocked)
