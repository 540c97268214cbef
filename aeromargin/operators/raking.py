"""Iterative proportional fitting of monthly ticket passengers.

After alternately scaling by month and by market, each cell always equals

    market target * start * month factor / (sum over the market's months of start * month factor),

so the only iteration state is three factors per carrier-quarter. Each iteration is one aggregation
over the same market rows, which are never shuffled or rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions import named_expressions
from aeromargin.functions.periods import (
    month_index_in_quarter,
    quarter_months,
    year_and_quarter,
)
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_QUARTER, MARKET_MONTH, MARKET_QUARTER
from aeromargin.session import materialize

_MONTH_OFFSETS = range(3)
_MARKET_SCALE = f"target / ({' + '.join(f'start_{offset} * factor_{offset}' for offset in _MONTH_OFFSETS)})"


def rake_passengers(
    fares: DataFrame, ticket_totals: DataFrame, segments: DataFrame, num_iterations: int
) -> DataFrame:
    """Fit the fares' ``pax`` to each market's ticket total and each carrier's monthly traffic.

    Only positive cells of markets with a positive total are included, and only for quarters in
    which the carrier flew passengers in all three months. Each iteration scales by month and then
    by market, so the market totals match exactly.
    """
    if num_iterations < 1:
        raise ArgumentError("Raking takes at least one pass.")
    flown_pax = _pivot_months(segments, CARRIER_QUARTER, "flown").filter(
        " AND ".join(f"flown_{offset} > 0" for offset in _MONTH_OFFSETS)
    )
    targets = ticket_totals.selectExpr(*MARKET_QUARTER, "passengers AS target").filter(
        "target > 0"
    )
    seed_cells = _pivot_months(fares.filter("pax > 0"), MARKET_QUARTER, "start")
    markets = materialize(
        join_summary(
            seed_cells.join(targets, MARKET_QUARTER), flown_pax, CARRIER_QUARTER
        )
    )

    factor_exprs = {
        f"factor_{offset}": _month_factor_sql(offset) for offset in _MONTH_OFFSETS
    }
    scaled = markets.withColumn("scale", F.lit(1.0))
    for _ in range(num_iterations):
        month_factors = scaled.groupBy(CARRIER_QUARTER).agg(
            *named_expressions(**factor_exprs)
        )
        scaled = join_summary(markets, month_factors, CARRIER_QUARTER).selectExpr(
            "*", f"{_MARKET_SCALE} AS scale"
        )

    def month_value_sql(prefix: str) -> str:
        return f"array({', '.join(f'{prefix}_{offset}' for offset in _MONTH_OFFSETS)})[slot]"

    start_sql = month_value_sql("start")
    return (
        scaled.select("*", F.posexplode(quarter_months()).alias("slot", "month"))
        .select(
            *MARKET_MONTH,
            *named_expressions(
                start_pax=start_sql,
                raked_pax=f"{start_sql} * {month_value_sql('factor')} * scale",
            ),
        )
        .filter("start_pax > 0")
    )


def _month_factor_sql(offset: int) -> str:
    """Build SQL for the factor scaling a month to its traffic share of the targets (0 if empty)."""
    target_sql = f"sum(target * flown_{offset} / (flown_0 + flown_1 + flown_2))"
    return f"coalesce(try_divide({target_sql}, sum(start_{offset} * scale)), 0)"


def _pivot_months(
    monthly_df: DataFrame, quarter_key: list[str], prefix: str
) -> DataFrame:
    """Sum ``pax`` into ``<prefix>_0`` to ``<prefix>_2``, one column per month of the quarter."""
    agg_exprs = {
        f"{prefix}_{offset}": f"sum(if(slot = {offset}, pax, 0))"
        for offset in _MONTH_OFFSETS
    }
    keyed = monthly_df.withColumns(
        {**year_and_quarter(), "slot": month_index_in_quarter()}
    )
    return keyed.groupBy(quarter_key).agg(*named_expressions(**agg_exprs))
