"""Connected components by iterative graph contraction, with new random priorities each round.

Each node points to its top-priority neighbour and merges into it or the node it points to in turn.
Stars collapse in one round and chains shrink by a constant factor, so few rounds are needed. See
Łącki et al., "Connected Components at Scale via Local Contractions" (2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.llm.common.storage import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a ``label``, its component's representative."""
    edges = store(edges.select("a", "b").filter("a != b"))
    levels = []
    while not edges.isEmpty():
        level = _contract_graph(edges, len(levels), store)
        levels.append(level)
        contracted = relabel(relabel(edges, "a", level), "b", level).filter("a != b")
        edges = store(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = levels.pop() if levels else edges.selectExpr("a AS node", "b AS label")
    for level in reversed(levels):
        labels = store(relabel(level, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("moved"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("moved", column))
        .select(df.columns)
    )


def _contract_graph(edges: DataFrame, seed: int, store: Store) -> DataFrame:
    def priority(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    directed = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    parents = store(
        directed.groupBy("node").agg(F.min_by("other", priority("other")).alias("near"))
    )
    two_hop = parents.join(parents.selectExpr("node AS near", "near AS far"), "near")
    label = F.when(priority("near") < priority("far"), F.col("near")).otherwise(
        F.col("far")
    )
    return store(two_hop.select("node", label.alias("label")))
