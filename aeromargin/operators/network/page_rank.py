"""Passenger-weighted PageRank on each carrier's yearly network.

A dangling node (an airport with no outgoing edges) distributes its score uniformly. All such nodes
behave the same, so between iterations they are lumped into one virtual node linked to every airport
(Ipsen and Selee, 2007). An iteration is then one join and one aggregation, with no graph-wide sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.operators.joins import SaltedRows, join_summary
from aeromargin.operators.rollups import aggregate_by_market_year
from aeromargin.schemas import CARRIER_YEAR
from aeromargin.session import materialize

# Airport codes are never empty, so the empty string is a safe ID for the virtual node.
_VIRTUAL_NODE = "''"
_ORIGIN_KEY = [*CARRIER_YEAR, "origin"]
_ITERATIONS_PER_CHECKPOINT = 5


def compute_page_rank(
    segments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's ``score`` in a fixed number of iterations; scores sum to 1 per graph."""
    markets = aggregate_by_market_year(segments, "pax").filter(
        "pax > 0 AND origin != dest"
    )
    transitions = _build_transitions(materialize(markets))
    outgoing_edges = SaltedRows.of(transitions, _ORIGIN_KEY)

    # The virtual node's edges give the uniform distribution for initial scores and teleportation.
    uniform_share = F.expr(f"if(origin = {_VIRTUAL_NODE}, share, 0)")
    contribution_expr = F.expr(
        "coalesce(score, 0) * share"
    ) * damping + uniform_share * (1 - damping)
    contributions = transitions.withColumn("received", uniform_share)
    for iteration in range(iterations):
        scores = contributions.groupBy(
            *CARRIER_YEAR, F.col("held_at").alias("origin")
        ).agg(F.sum("received").alias("score"))
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = outgoing_edges.join(scores, "left").withColumn(
            "received", contribution_expr
        )
    by_airport = contributions.groupBy(*CARRIER_YEAR, F.col("dest").alias("airport"))
    return by_airport.agg(F.sum("received").alias("score"))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return all edges, including the virtual node's, with their transition probability ``share``.

    ``held_at`` is the node that accumulates the score: ``dest``, or the virtual node if dangling.
    """
    airports = materialize(
        edges.selectExpr(
            *CARRIER_YEAR, "stack(2, origin, pax, dest, 0L) AS (airport, pax)"
        )
        .groupBy(*CARRIER_YEAR, "airport")
        .agg(F.expr("sum(pax) AS boarded"))
    )
    uniform_shares = airports.groupBy(CARRIER_YEAR).agg(F.expr("1 / count(*) AS share"))
    virtual_edges = join_summary(airports, uniform_shares, CARRIER_YEAR).selectExpr(
        *CARRIER_YEAR, f"{_VIRTUAL_NODE} AS origin", "airport AS dest", "share"
    )
    origin_totals = airports.withColumnRenamed("airport", "origin")
    route_edges = join_summary(edges, origin_totals, _ORIGIN_KEY).selectExpr(
        *_ORIGIN_KEY, "dest", "pax / boarded AS share"
    )
    dest_nodes = airports.select(
        *CARRIER_YEAR,
        *named_expressions(
            dest="airport", held_at=f"if(boarded > 0, airport, {_VIRTUAL_NODE})"
        ),
    )
    transitions = route_edges.unionByName(virtual_edges)
    return materialize(join_summary(transitions, dest_nodes, [*CARRIER_YEAR, "dest"]))
