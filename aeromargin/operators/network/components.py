"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and each iteration roughly halves a path instead of advancing one hop along it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.operators.joins import join_summary
from aeromargin.operators.skew import estimate_splits_per_key
from aeromargin.schemas import CARRIER_MONTH
from aeromargin.session import materialize

_AIRPORT_KEY = [*CARRIER_MONTH, "airport"]

# Takes a DataFrame, grouping columns and named aggregates, and adds the group aggregates to each row.
GroupAggregator = Callable[..., DataFrame]


def find_connected_components(segments: DataFrame) -> DataFrame:
    """Label airports per carrier-month with their component's ID (its smallest code) and size."""
    endpoints = named_expressions(
        airport="greatest(origin, dest)", other="least(origin, dest)"
    )
    edges = materialize(segments.select(*CARRIER_MONTH, *endpoints).distinct())
    # At convergence, one airport is adjacent to its entire component. A window over its neighbours
    # is faster than a join, but only safe if every graph fits in a single task.
    aggregator = (
        _aggregate_by_window
        if estimate_splits_per_key(edges, CARRIER_MONTH) is None
        else _aggregate_by_join
    )

    neighbours = _build_neighbourhoods(edges.filter("airport != other"), aggregator)
    # Every component is a star once no airport with degree > 1 has a smaller neighbour.
    while not neighbours.filter("smallest < airport AND degree > 1").isEmpty():
        updated_edges = _small_star(_large_star(neighbours), aggregator)
        neighbours = _build_neighbourhoods(updated_edges.distinct(), aggregator)

    self_loops = edges.filter("airport = other").selectExpr(
        *_AIRPORT_KEY, "airport AS smallest"
    )
    components = (
        neighbours.select(self_loops.columns)
        .unionByName(self_loops)
        .groupBy(_AIRPORT_KEY)
        .agg(F.min("smallest").alias("component"))
    )
    components_with_size = aggregator(
        components, [*CARRIER_MONTH, "component"], component_airports="count(*)"
    )
    return components_with_size.select(*_AIRPORT_KEY, "component", "component_airports")


def _build_neighbourhoods(edges: DataFrame, aggregator: GroupAggregator) -> DataFrame:
    """Emit edges in both directions with the airport's ``degree`` and neighbourhood minimum.

    ``smallest`` is the lowest code among the airport and its neighbours.
    """
    both_directions_sql = "stack(2, airport, other, other, airport) AS (airport, other)"
    directed_edges = edges.selectExpr(*CARRIER_MONTH, both_directions_sql)
    min_code_sql = "min(least(airport, other))"
    return materialize(
        aggregator(
            directed_edges, _AIRPORT_KEY, smallest=min_code_sql, degree="count(*)"
        )
    )


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Connect each airport's larger neighbours to the smallest airport in its neighbourhood."""
    return neighbours.filter("other > airport").selectExpr(
        *CARRIER_MONTH, "other AS airport", "smallest AS other"
    )


def _small_star(edges: DataFrame, aggregator: GroupAggregator) -> DataFrame:
    """Connect each airport and its smaller neighbours to the smallest of them."""
    return aggregator(edges, _AIRPORT_KEY, smallest="min(other)").selectExpr(
        *CARRIER_MONTH,
        "if(other = smallest, airport, other) AS airport",
        "smallest AS other"
    )


def _aggregate_by_window(
    rows: DataFrame, group: list[str], **aggregates: str
) -> DataFrame:
    window = Window.partitionBy(group)
    return rows.withColumns(
        {name: F.expr(sql).over(window) for name, sql in aggregates.items()}
    )


def _aggregate_by_join(
    rows: DataFrame, group: list[str], **aggregates: str
) -> DataFrame:
    rows = materialize(rows)
    return join_summary(
        rows, rows.groupBy(group).agg(*named_expressions(**aggregates)), group
    )
