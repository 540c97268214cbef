"""Graph analysis jobs for carrier route networks."""

from pyspark.sql import DataFrame, SparkSession

from aeromargin.operators.network import components, page_rank, pruning, reach
from aeromargin.plans.facts import open_facts


def network_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the connected components of each carrier-month's network to identify isolated routes."""
    return components.find_connected_components(
        open_facts(spark, data_dir, warehouse_dir).scan_segments()
    )


def hub_rank(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    iterations: int = 20
) -> DataFrame:
    """Compute each airport's passenger-weighted PageRank per carrier and year."""
    segments = open_facts(spark, data_dir, warehouse_dir).scan_segments()
    return page_rank.compute_page_rank(segments, iterations)


def hub_reach_costs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the minimum cost per passenger from each carrier's main hub to every airport."""
    return reach.compute_hub_shortest_paths(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def route_pruning(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_passes: int = 10
) -> DataFrame:
    """Iteratively drop each month's unprofitable markets, reallocating their station costs."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    return pruning.prune_losing_markets(facts.economics, facts.financials, max_passes)
