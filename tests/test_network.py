"""Tests for the iterative graph operators on topologies that are rare in real route networks."""

import random
from itertools import pairwise

import numpy as np
import pytest

from aeromargin.operators.network.components import find_connected_components
from aeromargin.operators.network.page_rank import compute_page_rank
from aeromargin.operators.network.pruning import prune_losing_markets
from aeromargin.operators.network.reach import compute_hub_shortest_paths
from tests.builders import (
    make_economics_df,
    financial,
    make_financials_df,
    route,
    segment,
    make_segments_df,
    values,
)


def test_long_shuffled_chain_is_one_component(spark):
    chain = [f"{i:03d}" for i in range(300)]
    random.Random(3).shuffle(chain)
    edges = [*pairwise(chain), ("X", "Y"), ("Y", "X"), ("Y", "Y"), ("Z", "Z")]
    rows = [segment(origin=origin, dest=dest) for origin, dest in edges]
    components_df = find_connected_components(
        make_segments_df(spark, *rows, segment(carrier="ZZ", origin="Y", dest="Z"))
    )
    sizes_df = components_df.groupBy(
        "carrier", "component", "component_airports"
    ).count()
    assert values(sizes_df, *sizes_df.columns) == [
        ("WN", "000", 300, 300),
        ("WN", "X", 2, 2),
        ("WN", "Z", 1, 1),
        ("ZZ", "Y", 2, 2),
    ]


def test_graph_with_only_self_loops_has_singleton_components(spark):
    self_loops_df = make_segments_df(spark, segment(dest="AAA"), segment(origin="BBB"))
    assert values(
        find_connected_components(self_loops_df), "component", "component_airports"
    ) == [("AAA", 1), ("BBB", 1)]


def test_page_rank_matches_dense_power_iteration(spark):
    networks = {
        "DEAD ENDS": np.array([[0, 5, 1, 2], [3, 0, 0, 4], [0, 0, 0, 0], [0, 0, 0, 0]]),
        "NO DEAD END": np.array([[0, 7, 0], [2, 0, 0], [1, 9, 0]]),
    }
    rows, expected = [], {}
    for carrier, pax in networks.items():
        for origin, dest in np.ndindex(pax.shape):
            market = {"carrier": carrier, "origin": str(origin), "dest": str(dest)}
            rows.append(segment(**market, pax=pax[origin, dest]))
        weights = np.where(pax.any(axis=1, keepdims=True), pax, 1)
        scores = np.full(len(pax), 1 / len(pax))
        for _ in range(20):
            scores = 0.15 / len(pax) + 0.85 * scores @ (
                weights / weights.sum(axis=1, keepdims=True)
            )
        expected |= {
            (carrier, str(airport)): score for airport, score in enumerate(scores)
        }
    ranked = compute_page_rank(make_segments_df(spark, *rows)).collect()
    actual = {(row.carrier, row.airport): row.score for row in ranked}
    assert actual == pytest.approx(expected, rel=1e-12)


def test_lowest_cost_path_may_differ_from_fewest_hops_path(spark):
    detour_edges = [(*leg, 1.0) for leg in pairwise("HABCDEFGZ")]
    other_edges = [
        ("H", "Z", 50.0),
        ("Z", "Y", 1.0),
        ("Z", "H", 0.5),
        ("U", "H", 1.0),
        ("H", "N", -1.0),
    ]
    edges = detour_edges + other_edges
    rows = [
        route(origin=origin, dest=dest, pax=1, total_cost=cost)
        for origin, dest, cost in edges
    ]
    paths_by_airport = {
        row.airport: row
        for row in compute_hub_shortest_paths(make_economics_df(spark, *rows)).collect()
    }
    assert set(paths_by_airport) == set("HABCDEFGZY")
    paths = [tuple(paths_by_airport[airport])[3:] for airport in "HZY"]
    assert paths == [("H", 0, 0), ("H", 8, 1), ("H", 9, 2)]


@pytest.mark.parametrize(
    ("max_passes", "outcomes"),
    [
        (10, [(1, -5), (2, -5), (3, -10), (None, 80)]),
        (2, [(1, -5), (2, -5), (None, 10), (None, 160)]),
    ],
)
def test_station_cost_reallocation_causes_cascading_market_losses(
    spark, max_passes, outcomes
):
    revenue_by_dest = {"A": 25.0, "B": 35.0, "C": 50.0, "D": 200.0}
    rows = [
        route(dest=dest, revenue=revenue, total_cost=0.0)
        for dest, revenue in revenue_by_dest.items()
    ]
    financials_df = make_financials_df(spark, financial(station_other=120.0))
    pruned_df = prune_losing_markets(
        make_economics_df(spark, *rows), financials_df, max_passes
    )
    actual = values(pruned_df, "dest", "dropped_round", "last_margin")
    assert [
        (dropped_round, round(margin, 9)) for _, dropped_round, margin in actual
    ] == outcomes
