"""Prorate connecting ticket revenue across flight legs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.geo import great_circle_miles
from aeromargin.functions.numbers import finite_or_null, sum_columns
from aeromargin.operators.fares import with_ticket_keys
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_QUARTER, MARKET_QUARTER

# Tickets with the same key share a routing and are prorated together.
_JOURNEY_KEY = [*MARKET_QUARTER, "airport_group"]


def prorate_over_legs(tickets: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute local and connecting passengers and revenue per carrier, quarter and directed leg.

    Revenue is prorated by great-circle distance, or equally if an airport on the path has no
    coordinates or the total distance is zero. Each leg gets the ticket's full passenger count.
    """
    journeys = tickets.groupBy(_JOURNEY_KEY).agg(*sum_columns("passengers", "revenue"))
    legs = _with_miles(_explode_legs(journeys), airports)

    journey_window = Window.partitionBy(_JOURNEY_KEY)
    path_miles = F.sum("miles").over(journey_window)
    has_valid_distance = (F.count("miles").over(journey_window) == F.col("legs")) & (
        path_miles > 0
    )
    leg_share = F.when(has_valid_distance, F.col("miles") / path_miles).otherwise(
        1 / F.col("legs")
    )
    return (
        legs.withColumn("part", leg_share)
        .groupBy(
            *CARRIER_QUARTER, *named_expressions(origin="leg_origin", dest="leg_dest")
        )
        .agg(
            *named_expressions(
                local_pax="sum(if(legs = 1, passengers, 0))",
                local_revenue="sum(if(legs = 1, revenue, 0))",
                connecting_pax="sum(if(legs > 1, passengers, 0))",
                connecting_revenue="sum(if(legs > 1, revenue * part, 0))",
            )
        )
    )


def compute_network_contribution(economics: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute the standalone margin and prorated network margin of each flown market-quarter.

    ``legs`` is the output of :func:`prorate_over_legs`; unmatched markets keep their own revenue.
    ``feeder`` flags markets with a negative standalone margin and a non-negative network margin.
    """
    by_market_quarter = with_ticket_keys(economics).groupBy(MARKET_QUARTER)
    return (
        by_market_quarter.agg(*sum_columns("revenue", "total_cost", "margin"))
        .join(legs, MARKET_QUARTER, "left")
        .select(
            *MARKET_QUARTER,
            "total_cost",
            "margin",
            *named_expressions(
                connecting_revenue="coalesce(connecting_revenue, 0)",
                network_margin="coalesce(local_revenue + connecting_revenue, revenue) - total_cost",
            ),
        )
        .withColumn("feeder", F.expr("margin < 0 AND network_margin >= 0"))
    )


def _airport_path() -> Column:
    """Parse ``airport_group`` into an array, falling back to ``[origin, dest]`` if invalid."""
    stops = F.split("airport_group", ":")
    is_valid = (F.array_size(stops) >= 2) & ~F.array_contains(stops, "")
    return F.when(is_valid, stops).otherwise(F.array("origin", "dest"))


def _explode_legs(journeys: DataFrame) -> DataFrame:
    return (
        journeys.withColumn("path", _airport_path())
        .selectExpr(
            "*",
            "size(path) - 1 AS legs",
            "explode(sequence(1, size(path) - 1)) AS leg_no",
        )
        .selectExpr("*", "path[leg_no - 1] AS leg_origin", "path[leg_no] AS leg_dest")
        .drop("path")
    )


def _with_miles(legs: DataFrame, airports: DataFrame) -> DataFrame:
    for endpoint in ("leg_origin", "leg_dest"):
        coordinates = airports.select(
            F.col("airport").alias(endpoint),
            finite_or_null("latitude").alias(f"{endpoint}_lat"),
            finite_or_null("longitude").alias(f"{endpoint}_lon"),
        )
        legs = join_summary(legs, coordinates, [endpoint], "left")
    miles = great_circle_miles(
        "leg_origin_lat", "leg_origin_lon", "leg_dest_lat", "leg_dest_lon"
    )
    return legs.withColumn("miles", miles)
