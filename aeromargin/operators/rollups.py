"""Roll up route economics by period, fleet, airport, area and airport pair.

Ratios are ratios of sums, never means of ratios, unless a docstring says otherwise.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import airport_code, airport_pair
from aeromargin.functions.numbers import safe_divide, sum_columns
from aeromargin.functions.periods import quarter_of, rollup_period_labels, year_of
from aeromargin.operators.joins import join_summary
from aeromargin.operators.ordering import with_running_totals
from aeromargin.policy import COSTS, STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import (
    CARRIER_MONTH,
    CARRIER_YEAR,
    MARKET,
    MARKET_MONTH,
    MARKET_YEAR,
)
from aeromargin.session import materialize

# Label for industry-wide and all-time totals. Cannot collide with upper-case carrier codes.
ALL = "all"


def aggregate_by_market_month(routes: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` over fleets: one row per carrier, month and directed market."""
    return routes.groupBy(MARKET_MONTH).agg(*sum_columns(*measures))


def aggregate_by_market_year(routes: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` over fleets and months: one row per carrier, year and directed market."""
    return (
        routes.withColumn("year", year_of())
        .groupBy(MARKET_YEAR)
        .agg(*sum_columns(*measures))
    )


def summarize_fact_tables(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the row count and date range of each fact table per carrier."""
    tagged_facts = (
        df.select(F.lit(name).alias("fact_name"), *CARRIER_MONTH)
        for name, df in facts.items()
    )
    monthly_counts = (
        reduce(DataFrame.unionByName, tagged_facts)
        .groupBy("fact_name", *CARRIER_MONTH)
        .count()
    )
    return monthly_counts.groupBy("fact_name", "carrier").agg(
        *named_expressions(
            row_count="sum(count)",
            months="count(*)",
            first_month="min(month)",
            last_month="max(month)",
            years="array_join(sort_array(collect_set(substr(month, 1, 4))), ',')",
        )
    )


def summarize_network(economics: DataFrame) -> DataFrame:
    """Compute the route count and unweighted mean RASM and CASM per carrier-month."""
    return economics.groupBy(CARRIER_MONTH).agg(
        *named_expressions(
            routes="count(*)",
            mean_rasm="bround(avg(rasm), 3)",
            mean_casm="bround(avg(casm), 3)",
        )
    )


def heatmap(economics: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate capacity, revenue and margin by area pair. Missing areas default to ``unknown``."""
    routes = economics.select(*MARKET_MONTH, "asms", "revenue", "margin")
    for endpoint in MARKET:
        areas = airports.selectExpr(
            f"airport AS {endpoint}", f"area AS {endpoint}_area"
        )
        routes = join_summary(
            routes.withColumn(endpoint, airport_code(endpoint)),
            areas,
            [endpoint],
            "left",
        )
    area_cols = ["origin_area", "dest_area"]
    return (
        routes.na.fill("unknown", area_cols)
        .groupBy(*CARRIER_MONTH, *area_cols)
        .agg(F.expr("count(*) AS routes"), *sum_columns("asms", "revenue", "margin"))
        .withColumn("margin_per_asm", safe_divide("margin", "asms"))
    )


def compute_subtotals(economics: DataFrame) -> DataFrame:
    """Compute profit and loss by month, quarter, year and all time, per carrier and industry-wide.

    Measures are pre-aggregated by carrier-month before being exploded into these eight rollup
    levels. Only the distinct market count needs market-level rows, and it selects no measures.
    """
    measures = ["asms", "rpms", "revenue", *COSTS, "total_cost", "margin"]
    routes = materialize(economics.select(*MARKET_MONTH, *measures))
    rollup_key = ["carrier", "period", "grain"]
    totals = (
        _with_period_rollups(
            _with_industry_rollup(
                routes.groupBy(CARRIER_MONTH).agg(*sum_columns(*measures))
            )
        )
        .groupBy(rollup_key)
        .agg(*sum_columns("asms", "revenue", *COSTS, "margin"), *_unit_ratios())
    )
    return _count_distinct_markets(routes).join(totals, rollup_key)


def summarize_by_fleet(
    economics: DataFrame, policy: AllocationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Summarize yearly utilization, unit cost and margin by fleet, flagging missing burn rates."""
    fleets = (
        economics.withColumn("year", year_of())
        .groupBy(*CARRIER_YEAR, "fleet_type")
        .agg(
            *sum_columns("departures", "block_hours", "asms", "margin"),
            *_unit_ratios(),
            safe_divide("sum(total_cost)", "sum(block_hours)").alias(
                "cost_per_block_hour"
            ),
        )
    )
    # Each window partition has only one row per aircraft type.
    year_asms = F.sum("asms").over(Window.partitionBy(CARRIER_YEAR))
    return fleets.select(
        *CARRIER_YEAR,
        "fleet_type",
        "departures",
        "block_hours",
        "asms",
        "margin",
        F.try_divide("asms", year_asms).alias("asm_share"),
        "load_factor",
        "rasm",
        "casm",
        "cost_per_block_hour",
        (~F.col("fleet_type").isin(list(policy.burn_rates))).alias("fallback_burn"),
    )


def summarize_by_airport(economics: DataFrame) -> DataFrame:
    """Summarize yearly results per airport.

    Financial measures are split evenly between endpoints; traffic is attributed to the origin.
    """
    financial_cols = ["revenue", "station_cost", "margin"]
    endpoints = aggregate_by_market_year(
        economics, "departures", "pax", *financial_cols
    ).selectExpr("*", "stack(2, origin, true, dest, false) AS (airport, leaving)")
    return endpoints.groupBy(*CARRIER_YEAR, "airport").agg(
        *named_expressions(
            departures="sum(if(leaving, departures, 0))",
            boarded_pax="sum(if(leaving, pax, 0))",
            destinations="count_if(leaving)",
            **{name: f"sum({name}) / 2" for name in financial_cols},
        )
    )


def round_trips(economics: DataFrame) -> DataFrame:
    """Sum yearly results per airport pair; ``mixed`` flags directional margins of opposite sign."""
    pairs = (
        economics.filter("origin != dest")
        .groupBy("carrier", year_of().alias("year"), *airport_pair())
        .agg(
            F.expr("sum(margin) FILTER (WHERE origin < dest) AS outbound_margin"),
            F.expr("sum(margin) FILTER (WHERE origin > dest) AS inbound_margin"),
            *sum_columns("asms", "revenue", "margin"),
        )
    )
    return pairs.selectExpr(
        "*", "sign(outbound_margin) * sign(inbound_margin) <=> -1 AS mixed"
    )


def compute_margin_concentration(economics: DataFrame) -> DataFrame:
    """Rank each carrier-year's markets by descending margin, with running margin and ASM share."""
    ranked = with_running_totals(
        aggregate_by_market_year(economics, "margin", "asms"),
        CARRIER_YEAR,
        [F.desc("margin"), *MARKET],
        {"markets": "1", "margin": "margin", "asms": "asms"},
    )
    return ranked.select(
        *MARKET_YEAR,
        F.col("running_markets").alias("place"),
        "margin",
        "asms",
        "running_margin",
        safe_divide("running_asms", "total_asms").alias("running_asm_share"),
    )


def _unit_ratios() -> list[Column]:
    return named_expressions(
        load_factor=safe_divide("sum(rpms)", "sum(asms)"),
        rasm=safe_divide("sum(revenue)", "sum(asms)"),
        casm=safe_divide("sum(total_cost)", "sum(asms)"),
    )


def _with_industry_rollup(rows: DataFrame) -> DataFrame:
    return rows.withColumn("carrier", F.explode(F.array("carrier", F.lit(ALL))))


def _with_period_rollups(months: DataFrame) -> DataFrame:
    labels = F.array_prepend(
        rollup_period_labels(year_of(), quarter_of()), F.col("month")
    )
    grains = F.lit(["month", "quarter", "year", ALL])
    return months.select(
        "*", F.inline(F.arrays_zip(labels.alias("period"), grains.alias("grain")))
    )


def _count_distinct_markets(routes: DataFrame) -> DataFrame:
    """Count distinct markets per period by counting each in its first active month of the period."""
    market_months = _with_industry_rollup(routes.select(MARKET_MONTH)).distinct()
    previous_month = F.lag("month").over(
        Window.partitionBy("carrier", *MARKET).orderBy("month")
    )
    is_new_year = ~year_of().eqNullSafe(year_of("before"))
    first_seen_counts = (
        market_months.withColumn("before", previous_month)
        .groupBy(CARRIER_MONTH)
        .agg(
            *named_expressions(
                in_month="count(*)",
                in_quarter=F.count_if(
                    is_new_year | (quarter_of() != quarter_of("before"))
                ),
                in_year=F.count_if(is_new_year),
                ever="count_if(before IS NULL)",
            )
        )
    )
    first_seen_sql = (
        "CASE grain WHEN 'month' THEN in_month WHEN 'quarter' THEN in_quarter"
        " WHEN 'year' THEN in_year ELSE ever END"
    )
    return (
        _with_period_rollups(first_seen_counts)
        .groupBy("carrier", "period", "grain")
        .agg(F.expr(f"sum({first_seen_sql}) AS markets"))
    )
