"""Find each month's self-supporting network by iteratively pruning loss-making markets.

Dropping a market removes its revenue and flying costs, but not its station costs. Those are
reallocated to the remaining markets, which can make more of them unprofitable.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide
from aeromargin.operators.joins import join_summary
from aeromargin.operators.rollups import aggregate_by_market_month
from aeromargin.policy import (
    STANDARD_POLICY,
    STATION,
    WEIGHTED_ACTIVITIES,
    AllocationPolicy,
)
from aeromargin.schemas import CARRIER_MONTH, MARKET_MONTH
from aeromargin.session import materialize


def prune_losing_markets(
    economics: DataFrame,
    financials: DataFrame,
    max_passes: int = 10,
    policy: AllocationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return every market with the pass that dropped it (``dropped_round``) and its last margin.

    ``dropped_round`` is null for retained markets. Each pass evaluates only the remaining markets.
    """
    if max_passes < 1:
        raise ArgumentError("Pruning takes at least one pass.")
    activities = WEIGHTED_ACTIVITIES[STATION.name]
    routes = economics.selectExpr(
        "*", "revenue - fuel_cost - labor_cost - maint_cost AS surplus"
    )
    remaining = materialize(aggregate_by_market_month(routes, "surplus", *activities))
    expenses = materialize(financials.select(*CARRIER_MONTH, STATION.expense))

    aggregates = named_expressions(
        **{f"core_{name}": f"sum({name})" for name in (*activities, STATION.expense)}
    )
    station_share = sum(
        safe_divide(name, f"core_{name}", 0.0) * policy.weight(STATION.name, name)
        for name in activities
    )
    last_margin = (
        F.col("surplus") - F.col(f"core_{STATION.expense}") * station_share
    ).alias("last_margin")

    dropped_by_pass = []
    for pass_no in range(1, max_passes + 1):
        markets_and_expenses = remaining.unionByName(expenses, allowMissingColumns=True)
        carrier_totals = markets_and_expenses.groupBy(CARRIER_MONTH).agg(*aggregates)
        margins = materialize(
            join_summary(remaining, carrier_totals, CARRIER_MONTH).select(
                *remaining.columns, last_margin
            )
        )
        unprofitable = margins.filter("last_margin < 0")
        retained = margins.filter("NOT last_margin < 0")
        if unprofitable.isEmpty():
            break
        dropped_by_pass.append(_select_pruning_result(unprofitable, pass_no))
        remaining = retained.drop("last_margin")
    return reduce(
        DataFrame.unionByName, dropped_by_pass, _select_pruning_result(retained, None)
    )


def _select_pruning_result(markets: DataFrame, pass_no: int | None) -> DataFrame:
    dropped_round = F.lit(pass_no).cast("int").alias("dropped_round")
    return markets.select(*MARKET_MONTH, dropped_round, "last_margin")
