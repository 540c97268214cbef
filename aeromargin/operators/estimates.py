"""Estimates from sketches and samples. Sketches are built in each task and merged afterwards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import or_zero
from aeromargin.functions.periods import rollup_period_labels
from aeromargin.schemas import CARRIER_QUARTER, CARRIER_YEAR, MARKET
from aeromargin.session import materialize

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# 2^14 registers per HyperLogLog sketch: about 8 KB, with a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def approx_percentiles(
    df: DataFrame,
    group_columns: list[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact row count and each measure's estimate."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(group_columns).agg(
        F.count("*").alias(count_as),
        *(
            F.percentile_approx(name, fractions, _RANK_ACCURACY).alias(name)
            for name in measures
        ),
    )
    by_percentile = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), *measures
    )
    return aggregated.select(*group_columns, count_as, F.inline(by_percentile)).select(
        *group_columns, "percentile", count_as, *measures
    )


def estimate_fare_percentiles(
    priced_tickets: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate fare percentiles per carrier and quarter, weighting each ticket equally."""
    return approx_percentiles(
        priced_tickets, CARRIER_QUARTER, ["fare"], percentiles, count_as="tickets"
    )


def estimate_distinct_itineraries(tickets: DataFrame) -> DataFrame:
    """Estimate distinct itineraries and markets per carrier, by quarter, year and all time.

    HyperLogLog sketches are built once per quarter, then merged for the longer periods.
    """
    quarterly_sketches = tickets.groupBy(CARRIER_QUARTER).agg(
        *named_expressions(
            tickets="count(*)",
            itineraries=f"hll_sketch_agg(itin_id, {_DISTINCT_PRECISION})",
            markets=f"hll_sketch_agg(xxhash64(origin, dest), {_DISTINCT_PRECISION})",
        )
    )
    periods = rollup_period_labels(F.col("year"), F.col("quarter"))
    return (
        quarterly_sketches.withColumn("period", F.explode(periods))
        .groupBy("carrier", "period")
        .agg(
            *named_expressions(
                tickets="sum(tickets)",
                itineraries="hll_sketch_estimate(hll_union_agg(itineraries))",
                markets="hll_sketch_estimate(hll_union_agg(markets))",
            )
        )
    )


def find_frequent_markets(tickets: DataFrame, min_share: float) -> DataFrame:
    """Return the markets that account for at least ``min_share`` of all tickets.

    The counts are exact. Partial aggregation emits one counter per market per task, about as much as
    a frequent-items sketch of this precision would shuffle, and avoids a final single-task merge.
    """
    counts = materialize(tickets.groupBy(MARKET).agg(F.expr("count(*) AS tickets")))
    total = counts.agg(or_zero(F.sum("tickets"))).first()[0]
    return counts.filter(F.col("tickets") / max(total, 1) >= min_share).select(
        *MARKET, F.lit(total).cast("bigint").alias("total_tickets"), "tickets"
    )


def sample_itineraries(tickets: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of itineraries deterministically by hash, keeping all of their rows."""
    if not 0 < fraction <= 1:
        raise ArgumentError(
            f"A sampling fraction lies above 0 and up to 1, not at {fraction}."
        )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "itin_id"), 11) / 2.0**53
    )
    return tickets.filter(uniform_hash < fraction)


def estimate_revenue(
    tickets: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Extrapolate revenue from the sample per carrier and year, with total and sampled ticket counts."""
    ticket_counts = tickets.groupBy(CARRIER_YEAR).agg(F.expr("count(*) AS tickets"))
    estimates = sample.groupBy(CARRIER_YEAR).agg(
        *named_expressions(
            sampled_tickets="count(*)", revenue_estimate=F.sum("revenue") / fraction
        )
    )
    return ticket_counts.join(estimates, CARRIER_YEAR, "left").na.fill(0)
