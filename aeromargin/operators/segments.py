"""Segment facts: traffic aggregated by carrier, month, market and aircraft type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide, sum_columns
from aeromargin.operators.conform import TRAFFIC_MEASURES
from aeromargin.schemas import SEGMENT_KEY, SEGMENTS

# Inputs to the segment metrics. Unlike the mean distance, these are additive across batches.
TRAFFIC_TOTALS = [*TRAFFIC_MEASURES, "distance_rows"]

HAS_CAPACITY = "asms > 0"


def aggregate_traffic(
    traffic: DataFrame, *extra_aggs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Sum cleaned traffic rows by segment, with any additional aggregates in ``extra_aggs``.

    ``keep`` lists pass-through columns, which must be functionally dependent on the segment key.
    """
    return traffic.groupBy(*SEGMENT_KEY, *keep).agg(
        *sum_columns(*TRAFFIC_MEASURES),
        *named_expressions(distance_rows="count(distance)"),
        *extra_aggs,
    )


def with_traffic_metrics(totals: DataFrame) -> DataFrame:
    """Add departures, block hours, seat miles, passenger miles and passengers.

    ASMs and RPMs are total seats and passengers times the unweighted mean reported distance.
    """
    mean_distance = safe_divide("distance", "distance_rows", 0.0)
    return totals.select(
        "*",
        *named_expressions(
            departures="try_cast(departures_performed AS bigint)",
            block_hours="ramp_to_ramp / 60",
            asms=F.col("seats") * mean_distance,
            rpms=F.col("passengers") * mean_distance,
            pax="try_cast(passengers AS bigint)",
        ),
    )


def select_flown_segments(totals: DataFrame) -> DataFrame:
    """Add metrics and filter to segments with positive ASMs, excluding freight and reversals."""
    return with_traffic_metrics(totals).filter(HAS_CAPACITY)


def build_segments(traffic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build segment facts from cleaned traffic rows in one shuffle.

    See :func:`aggregate_traffic` for ``keep``.
    """
    return select_flown_segments(aggregate_traffic(traffic, keep=keep)).select(
        *SEGMENTS.names, *keep
    )
