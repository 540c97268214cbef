"""Single-source shortest paths by cost from each carrier's main hub, using Bellman-Ford."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.operators.joins import SaltedRows, join_summary
from aeromargin.operators.rollups import aggregate_by_market_year
from aeromargin.schemas import CARRIER_YEAR
from aeromargin.session import materialize

_AIRPORT_KEY = [*CARRIER_YEAR, "airport"]


def compute_hub_shortest_paths(economics: DataFrame) -> DataFrame:
    """Compute the minimum cost per passenger and fewest legs by carrier, year and reachable airport.

    Each market with passengers and a positive cost is a directed edge. The hub is the origin with
    the most passengers. Iteration continues until no cost improves, with no limit on path length.
    """
    edges = materialize(
        aggregate_by_market_year(economics, "pax", "total_cost")
        .filter("pax > 0 AND total_cost > 0")
        .selectExpr(
            *CARRIER_YEAR,
            "origin AS airport",
            "dest",
            "pax",
            "total_cost / pax AS cost"
        )
    )
    hubs = materialize(
        edges.groupBy(_AIRPORT_KEY)
        .agg(*sum_columns("pax"))
        .groupBy(CARRIER_YEAR)
        .agg(F.expr("min(struct(-pax, airport)).airport AS hub"))
    )
    initial_state = named_expressions(
        airport="hub", least_cost="0D", fewest_legs="0", improved="true"
    )
    paths = hubs.select(*CARRIER_YEAR, *initial_state)
    with SaltedRows.of(edges, _AIRPORT_KEY).partitioned() as outgoing_edges:
        while not paths.filter("improved").isEmpty():
            paths = materialize(_relax_edges(paths, outgoing_edges))
    return join_summary(paths, hubs, CARRIER_YEAR).select(
        *_AIRPORT_KEY, "hub", "least_cost", "fewest_legs"
    )


def _relax_edges(paths: DataFrame, edges: SaltedRows) -> DataFrame:
    """Relax the outgoing edges of every airport whose cost improved in the previous iteration.

    All paths grow by one leg per iteration, so the first path to an airport has the fewest legs.
    """
    next_hop_columns = named_expressions(
        airport="dest", least_cost="least_cost + cost", fewest_legs="fewest_legs + 1"
    )
    candidate_paths = edges.join(paths.filter("improved")).select(
        *CARRIER_YEAR, *next_hop_columns
    )
    known_paths = paths.selectExpr(*candidate_paths.columns, "least_cost AS known_cost")
    return (
        known_paths.unionByName(candidate_paths, allowMissingColumns=True)
        .groupBy(_AIRPORT_KEY)
        .agg(
            *named_expressions(
                least_cost="min(least_cost)",
                fewest_legs="min(fewest_legs)",
                improved="NOT min(least_cost) <=> min(known_cost)",
            )
        )
    )
