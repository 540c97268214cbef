"""Financial facts: each carrier's monthly fuel, labor, maintenance and station costs in dollars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import amount, sum_columns
from aeromargin.functions.periods import quarter_months
from aeromargin.operators.conform import COST_COLUMNS
from aeromargin.policy import EXPENSES, OPERATING_EXPENSES
from aeromargin.schemas import CARRIER_MONTH, CARRIER_QUARTER, FINANCIALS

# Cost filings do not state their unit. Assume thousands unless any value reaches a billion.
THOUSANDS = 1000.0
WHOLE_DOLLAR_THRESHOLD = 1e9

FUEL_MEASURES = ["fuel_expense", "fuel_gallons"]


def infer_unit_multiplier(max_amount: Column) -> Column:
    """Infer the multiplier that converts a filing's amounts to dollars from its largest value."""
    return F.when(max_amount >= WHOLE_DOLLAR_THRESHOLD, 1.0).otherwise(THOUSANDS)


def detect_unit(raw_costs: DataFrame) -> DataFrame:
    """Return one row with the overall ``largest_cell`` and the ``unit`` inferred from it."""
    max_amount = F.max(F.greatest(*(amount(name) for name in COST_COLUMNS)))
    return raw_costs.agg(
        *named_expressions(
            largest_cell=max_amount, unit=infer_unit_multiplier(max_amount)
        )
    )


def monthly_fuel(fuel: DataFrame) -> DataFrame:
    """Sum conformed fuel rows by carrier and month."""
    return fuel.groupBy(CARRIER_MONTH).agg(*sum_columns(*FUEL_MEASURES))


def aggregate_quarterly_costs(costs: DataFrame) -> DataFrame:
    """Sum conformed cost rows by carrier and quarter."""
    return costs.groupBy(CARRIER_QUARTER).agg(*sum_columns(*OPERATING_EXPENSES))


def split_costs_into_months(costs: DataFrame) -> DataFrame:
    """Split each quarterly cost row evenly into three monthly rows."""
    monthly_amounts = named_expressions(
        **{name: f"{name} / 3" for name in OPERATING_EXPENSES}
    )
    return costs.select(
        "carrier", F.explode(quarter_months()).alias("month"), *monthly_amounts
    )


def build_monthly_costs(costs: DataFrame) -> DataFrame:
    """Build one row per carrier and month from conformed cost rows."""
    return split_costs_into_months(aggregate_quarterly_costs(costs))


def combine_filings(fuel: DataFrame, costs: DataFrame) -> DataFrame:
    """Combine conformed fuel and cost rows by carrier and month, defaulting a missing side to 0.

    ``has_fuel`` and ``has_costs`` distinguish a missing filing from a reported 0. A union followed
    by an aggregation needs one shuffle instead of a full join's three, and also supports streaming.
    """
    fuel_entries = fuel.selectExpr(*CARRIER_MONTH, *FUEL_MEASURES, "true AS is_fuel")
    cost_entries = split_costs_into_months(costs).selectExpr("*", "false AS is_fuel")
    return (
        fuel_entries.unionByName(cost_entries, allowMissingColumns=True)
        .groupBy(CARRIER_MONTH)
        .agg(
            *sum_columns(*EXPENSES, "fuel_gallons"),
            *named_expressions(
                has_fuel="bool_or(is_fuel)", has_costs="bool_or(NOT is_fuel)"
            ),
        )
    )


def build_financials(filings: DataFrame, segments: DataFrame) -> DataFrame:
    """Filter the combined filings to carrier-months with at least one segment."""
    flown_months = segments.select(CARRIER_MONTH).distinct()
    return filings.join(flown_months, CARRIER_MONTH, "left_semi").select(
        FINANCIALS.names
    )
