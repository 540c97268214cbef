"""Data quality checks for fact tables and profiling of the raw source feeds."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import airport_pair, all_non_empty, clean_carrier
from aeromargin.functions.numbers import finite_or_null, or_zero, parse_number
from aeromargin.functions.periods import (
    is_valid_period,
    month_from_index,
    month_index,
    quarter_months,
)
from aeromargin.operators.conform import TRAFFIC_MEASURES, normalize_and_filter_carrier
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_MONTH, CARRIER_QUARTER, STRING
from aeromargin.session import materialize

SEGMENT_RULES = {
    "asms_cover_rpms": "asms >= rpms",
    "departures_not_negative": "departures >= 0",
}

# Inverse tolerance: a distance conflicts if it deviates from the pair's mode by more than 1/N.
_DISTANCE_PARTS = 20


def check_rules(
    df: DataFrame, rules: Mapping[str, str] = SEGMENT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows failing each SQL rule in one pass. Null results fail; empty input passes."""
    failure_counts = {
        name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in rules.items()
    }
    return (
        df.groupBy(*by)
        .agg(*named_expressions(checked_rows="count(*)", **failure_counts))
        .unpivot([*by, "checked_rows"], list(rules), "rule_name", "failed_rows")
        .selectExpr(
            *by, "rule_name", "checked_rows", "failed_rows", "failed_rows = 0 AS passed"
        )
    )


def traffic_rule_violations() -> Column:
    """Return the comma-separated rules a raw traffic row violates, or an empty string if valid."""
    rules = {
        "no_carrier": F.coalesce(clean_carrier("carrier"), F.lit("")) == "",
        "bad_period": ~is_valid_period("month"),
        "no_airport": ~all_non_empty("origin", "dest"),
        "no_aircraft_type": ~all_non_empty("aircraft_type"),
        "missing_measure": reduce(
            or_, (finite_or_null(name).isNull() for name in TRAFFIC_MEASURES)
        ),
        "negative_departures": finite_or_null("departures_performed") < 0,
        "pax_over_seats": finite_or_null("passengers") > finite_or_null("seats"),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def profile_measures(raw_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with its null, invalid, zero and negative counts, min and max."""
    parsed = raw_df.select(
        *measures, *(_number(raw_df, name).alias(f"{name}_n") for name in measures)
    )
    profiles = [
        F.struct(
            *named_expressions(
                column_name=F.lit(name),
                row_count="count(*)",
                null_count=f"count(*) - count({name})",
                junk_count=f"count({name}) - count({name}_n)",
                zero_count=f"count_if({name}_n = 0)",
                negative_count=f"count_if({name}_n < 0)",
                min_value=f"min({name}_n)",
                max_value=f"max({name}_n)",
            )
        )
        for name in measures
    ]
    return parsed.agg(F.array(profiles).alias("profiles")).select(F.inline("profiles"))


def summarize_duplicates(raw_df: DataFrame, measure: str) -> DataFrame:
    """Count duplicate rows per carrier and sum the amount they add to ``measure``."""
    payload = raw_df.drop("received_at")
    if "remarks" in payload.columns:
        # Remarks can be many kilobytes, so compare hashes to avoid shuffling the full text.
        payload = payload.withColumn("remarks", F.sha2("remarks", 256))
    distinct_rows = payload.groupBy(payload.columns).agg(F.expr("count(*) AS copies"))
    duplicate_count = F.col("copies") - 1
    return (
        normalize_and_filter_carrier(distinct_rows)
        .groupBy("carrier")
        .agg(
            *named_expressions(
                row_count="sum(copies)",
                surplus_rows=F.sum(duplicate_count),
                surplus_amount=or_zero(
                    F.sum(
                        F.when(
                            duplicate_count > 0,
                            duplicate_count * _number(raw_df, measure),
                        )
                    )
                ),
            )
        )
    )


def find_filing_gaps(
    segments: DataFrame, fuel: DataFrame, costs: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Find months between a carrier's first and last flight that are missing from any feed."""

    def expand_to_months(quarterly_df: DataFrame) -> DataFrame:
        quarters = quarterly_df.select(CARRIER_QUARTER).distinct()
        return quarters.withColumn("month", F.explode(quarter_months()))

    feeds = {
        "has_segments": segments,
        "has_fuel": fuel,
        "has_costs": expand_to_months(costs),
        "has_tickets": expand_to_months(tickets),
    }
    tagged_feeds = (
        df.select(*CARRIER_MONTH, F.lit(flag).alias("flag"))
        for flag, df in feeds.items()
    )
    coverage = materialize(
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy(CARRIER_MONTH)
        .agg(
            *named_expressions(**{flag: f"bool_or(flag = '{flag}')" for flag in feeds})
        )
    )
    calendar = (
        coverage.filter("has_segments")
        .groupBy("carrier")
        .agg(F.sequence(F.min(month_index()), F.max(month_index())).alias("span"))
        .select("carrier", F.explode("span").alias("index"))
        .select("carrier", month_from_index("index").alias("month"))
    )
    months = calendar.join(coverage, CARRIER_MONTH, "left").na.fill(False)
    return months.filter(f"NOT ({' AND '.join(feeds)})")


def find_distance_conflicts(traffic: DataFrame) -> DataFrame:
    """Find airport pairs with cleaned traffic rows more than 5% off the pair's modal distance."""
    pair_key = ["airport_a", "airport_b"]
    distance_counts = materialize(
        traffic.filter("distance IS NOT NULL")
        .groupBy(*airport_pair(), "distance")
        .agg(F.expr("count(*) AS filings"))
    )
    modal_distances = distance_counts.groupBy(pair_key).agg(
        F.expr("max(struct(filings, distance)).distance AS usual_distance")
    )
    conflict_sql = (
        f"{_DISTANCE_PARTS} * abs(distance - usual_distance) > abs(usual_distance)"
    )
    return (
        join_summary(distance_counts, modal_distances, pair_key)
        .groupBy(*pair_key, "usual_distance")
        .agg(
            *named_expressions(
                row_count="sum(filings)",
                conflict_rows=f"sum(if({conflict_sql}, filings, 0))",
                min_distance="min(distance)",
                max_distance="max(distance)",
            )
        )
        .filter("conflict_rows > 0")
    )


def _number(raw_df: DataFrame, name: str) -> Column:
    """Convert a raw string or double column to a finite number, or null if invalid."""
    return (
        parse_number(name)
        if raw_df.schema[name].dataType == STRING
        else finite_or_null(name)
    )
