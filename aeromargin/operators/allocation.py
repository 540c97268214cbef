"""Route economics: compute segment revenue and allocate each carrier's monthly costs by activity.

A segment's cost depends on the totals of its whole carrier-month. Those are aggregated first into a
single cost pool row and joined back, so no task ever holds a whole carrier-month. Filter routes
after allocating, never before; filtering by carrier or month is safe at any point.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide
from aeromargin.operators.fares import FALLBACK_YIELD, with_fares
from aeromargin.operators.joins import join_summary
from aeromargin.policy import (
    COSTS,
    EXPENSES,
    FUEL,
    OPERATING_BUCKETS,
    STANDARD_POLICY,
    WEIGHTED_ACTIVITIES,
    AllocationPolicy,
)
from aeromargin.schemas import CARRIER_MONTH, PRICED_ECONOMICS

COST_DRIVERS = ("block_hours", "departures", "pax")


def allocate(
    segments: DataFrame,
    financials: DataFrame,
    fares: DataFrame,
    policy: AllocationPolicy = STANDARD_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute revenue, costs and margin for every segment whose carrier-month has financials.

    ``keep`` lists additional segment columns to include in the output.
    """
    return allocate_to_routes(
        with_fares(segments, fares), segments, financials, policy, keep
    )


def allocate_to_routes(
    routes: DataFrame,
    network: DataFrame,
    financials: DataFrame,
    policy: AllocationPolicy = STANDARD_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`allocate`, for ``routes`` already joined to fares; ``network`` holds all segments."""
    results = with_route_economics(
        routes, network, financials, policy, modelled_burn(policy)
    )
    return results.select(*PRICED_ECONOMICS.names, *keep)


def with_route_economics(
    routes: DataFrame,
    network: DataFrame,
    financials: DataFrame,
    policy: AllocationPolicy,
    fuel_burn: Column,
) -> DataFrame:
    """Like :func:`allocate_to_routes`, with a custom ``fuel_burn``; keeps input and intermediate columns."""
    shares = with_allocation_shares(
        with_revenue(routes), network, financials, {"burn": fuel_burn}
    )
    return with_margin(shares.withColumns(allocated_cost_columns(policy.weight)))


def fill_missing_traffic(segments: DataFrame) -> DataFrame:
    """Fill missing traffic measures with 0, since externally sourced facts may have gaps."""
    return segments.na.fill(0, [*COST_DRIVERS, "asms", "rpms"])


def with_revenue(routes: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``rasm`` using the market yield, or the fallback yield if it is missing."""
    filled = fill_missing_traffic(routes).na.fill(FALLBACK_YIELD, ["yield_est"])
    revenue = "rpms * yield_est"
    return filled.withColumns(
        {"revenue": F.expr(revenue), "rasm": safe_divide(revenue, "asms")}
    )


def burn_rate(policy: AllocationPolicy) -> Column:
    """Look up the policy's hourly fuel burn rate for ``fleet_type`` by exact string match."""
    fallback = F.lit(policy.fallback_burn_rate)
    if not policy.burn_rates:
        return fallback
    fleets = list(policy.burn_rates)
    rates = [float(rate) for rate in policy.burn_rates.values()]
    fleet_rate = F.try_element_at(
        F.map_from_arrays(F.lit(fleets), F.lit(rates)), "fleet_type"
    )
    return F.coalesce(fleet_rate, fallback)


def modelled_burn(policy: AllocationPolicy) -> Column:
    """Estimate a segment's fuel burn from its block hours and the policy's burn rate."""
    return F.col("block_hours") * burn_rate(policy)


def with_allocation_shares(
    routes: DataFrame,
    network: DataFrame,
    financials: DataFrame | None,
    burn_columns: dict[str, Column],
    pool_key: list[str] = CARRIER_MONTH,
) -> DataFrame:
    """Add each route's activity shares within its ``pool_key`` group, and its month's expenses.

    For each activity and each of ``burn_columns``, ``network_<name>`` is the pool total and
    ``<name>_share`` is the route's fraction of it, or 0 if the total is not positive. If
    ``financials`` is given, routes without a matching carrier-month are dropped.
    """
    pools = build_cost_pools(network, financials, burn_columns, pool_key)
    joined = join_summary(
        routes.withColumns(burn_columns), pools, pool_key, keyed_alike=network
    )
    return joined.withColumns(pool_share_columns(*burn_columns))


def build_cost_pools(
    network: DataFrame,
    financials: DataFrame | None,
    burn_columns: dict[str, Column],
    pool_key: list[str] = CARRIER_MONTH,
) -> DataFrame:
    """Aggregate activity totals and expenses per ``pool_key`` for :func:`with_allocation_shares`."""
    totals = named_expressions(
        **{f"network_{col}": f"sum({col})" for col in [*COST_DRIVERS, *burn_columns]}
    )
    pools = (
        fill_missing_traffic(network)
        .withColumns(burn_columns)
        .groupBy(pool_key)
        .agg(*totals)
    )
    if financials is None:
        return pools
    expenses = require_unique_key(
        financials, CARRIER_MONTH, [*EXPENSES, "fuel_gallons"], "financial"
    )
    return pools.join(expenses, CARRIER_MONTH)


def pool_share_columns(*burn_names: str) -> dict[str, Column]:
    """Build a route's share column for each activity and fuel burn; requires the joined pool totals."""
    return {
        f"{col}_share": safe_divide(col, f"network_{col}", 0.0)
        for col in [*COST_DRIVERS, *burn_names]
    }


def allocated_cost_columns(
    get_weight: Callable[[str, str], Column | float],
) -> dict[str, Column]:
    """Build the four cost columns: each bucket's expense times the route's weighted shares.

    ``get_weight`` takes a bucket name and an activity name, like ``AllocationPolicy.weight``.
    """
    costs = {FUEL.cost: F.expr(f"{FUEL.expense} * burn_share")}
    for bucket in OPERATING_BUCKETS:
        first_share, second_share = (
            F.expr(f"{activity}_share") * get_weight(bucket.name, activity)
            for activity in WEIGHTED_ACTIVITIES[bucket.name]
        )
        costs[bucket.cost] = F.expr(bucket.expense) * (first_share + second_share)
    return costs


def with_margin(routes: DataFrame) -> DataFrame:
    """Set ``total_cost``, ``casm``, ``margin`` and ``margin_per_asm`` from revenue and costs."""
    total_cost = F.expr(" + ".join(f"coalesce({cost}, 0)" for cost in COSTS))
    return routes.withColumn("total_cost", total_cost).withColumns(
        {
            "casm": safe_divide("total_cost", "asms"),
            "margin": F.expr("revenue - total_cost"),
            "margin_per_asm": safe_divide("revenue - total_cost", "asms"),
        }
    )


def require_unique_key(
    fact: DataFrame, key: list[str], measures: list[str], fact_name: str
) -> DataFrame:
    """Fail the run on a duplicate ``key``, which would silently duplicate routes in a join."""
    aggregations = named_expressions(**{name: f"max({name})" for name in measures})
    message = f"concat_ws(' ', 'More than one {fact_name} row for', {', '.join(key)})"
    return (
        fact.groupBy(key)
        .agg(*aggregations, F.expr("count(*) AS copies"))
        .filter(f"assert_true(copies = 1, {message}) IS NULL")
        .drop("copies")
    )
