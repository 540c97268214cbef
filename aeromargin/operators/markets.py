"""Market metrics derived from traffic and tickets, before cost allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide
from aeromargin.operators.fares import (
    TICKET_TOTALS,
    get_flown_market_months,
    quarter_share,
    with_ticket_keys,
)
from aeromargin.operators.rollups import aggregate_by_market_month
from aeromargin.schemas import MARKET, MARKET_MONTH, MARKET_QUARTER


def compute_seasonality(segments: DataFrame) -> DataFrame:
    """Compute traffic, load factor, stage length and share of quarter per flown market-month."""
    return get_flown_market_months(segments).select(
        *MARKET_MONTH,
        "year",
        "quarter",
        *named_expressions(
            pax="flown_pax",
            asms="flown_asms",
            rpms="flown_rpms",
            load_factor=safe_divide("flown_rpms", "flown_asms"),
            stage_length=safe_divide("flown_rpms", "flown_pax"),
            quarter_share=quarter_share(),
        ),
    )


def compute_market_concentration(segments: DataFrame) -> DataFrame:
    """Compute each market-month's leading carrier and HHI (sum of squared passenger shares)."""
    carrier_pax = aggregate_by_market_month(segments, "pax").filter("pax > 0")
    return carrier_pax.groupBy("month", *MARKET).agg(
        *named_expressions(
            carriers="count(*)",
            pax="sum(pax)",
            leader="min(struct(-pax, carrier)).carrier",
            leader_share="max(pax) / sum(pax)",
            concentration="sum(pow(pax, 2)) / pow(sum(pax), 2)",
        )
    )


def find_unflown_markets(ticket_totals: DataFrame, segments: DataFrame) -> DataFrame:
    """Return market-quarters a carrier ticketed but did not fly, with their nonstop carrier count."""
    market_keys = ["year", "quarter", *MARKET]
    flown_markets = with_ticket_keys(segments).select(MARKET_QUARTER).distinct()
    nonstop_counts = flown_markets.groupBy(market_keys).agg(
        F.expr("count(*) AS nonstop_carriers")
    )
    return (
        ticket_totals.join(flown_markets, MARKET_QUARTER, "left_anti")
        .join(nonstop_counts, market_keys, "left")
        .na.fill(0, ["nonstop_carriers"])
        .select(*MARKET_QUARTER, *TICKET_TOTALS, "nonstop_carriers")
    )
