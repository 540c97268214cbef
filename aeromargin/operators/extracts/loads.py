"""Parse each feed's accepted lines into typed rows and conform them for the fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import (
    all_non_empty,
    clean_carrier,
    truncate_airport_codes,
)
from aeromargin.functions.numbers import amount, parse_number_sql, parse_number
from aeromargin.functions.periods import month_key
from aeromargin.operators import conform
from aeromargin.operators.conform import TRAFFIC_MEASURES, prevent_filter_pushdown
from aeromargin.operators.extracts.vocabulary import FEED_FIELDS
from aeromargin.operators.financials import infer_unit_multiplier
from aeromargin.operators.joins import join_summary
from aeromargin.policy import OPERATING_EXPENSES
from aeromargin.schemas import MARKET
from aeromargin.session import materialize

_LINE_KEY = ["file_id", "line_no"]
_TRAFFIC_CODES = [*MARKET, "aircraft_type"]


def traffic_lines(lines: DataFrame) -> DataFrame:
    """Parse accepted traffic lines. Codes remain strings and non-numeric measures become null."""
    parsed_lines = _select_accepted_lines(lines, "traffic").select(
        *_line_columns("month"),
        *_code_columns(*_TRAFFIC_CODES),
        *(parse_number(name).alias(name) for name in TRAFFIC_MEASURES),
    )
    return prevent_filter_pushdown(
        parsed_lines, "carrier", *_TRAFFIC_CODES, *TRAFFIC_MEASURES
    )


def fuel_lines(lines: DataFrame) -> DataFrame:
    """Parse accepted fuel lines into rows with ``fuel_expense`` and ``fuel_gallons``."""
    return _select_accepted_lines(lines, "fuel").select(
        *_line_columns("month"),
        *named_expressions(fuel_expense=amount("cost"), fuel_gallons=amount("gallons")),
    )


def ticket_lines(lines: DataFrame) -> DataFrame:
    """Parse accepted ticket lines into rows with ``passengers`` and ``revenue``.

    The revenue source depends on the file's schema, not on row values: the total fare if that
    column exists, even when blank; otherwise the average fare times passengers; otherwise 0.
    """
    revenue = F.when(F.col("total_fare").isNotNull(), amount("total_fare")).otherwise(
        amount("average_fare") * F.col("passengers")
    )
    return (
        _select_accepted_lines(lines, "tickets")
        .withColumn("passengers", amount("passengers"))
        .select(
            *_line_columns("quarter"),
            *_code_columns(*MARKET),
            "passengers",
            revenue.alias("revenue"),
        )
    )


def cost_lines(lines: DataFrame) -> DataFrame:
    """Parse accepted cost lines into bucket totals in dollars, with the source file's ``unit``."""
    reported_costs = parse_reported_costs(lines)
    return convert_to_dollars(reported_costs, detect_file_units(reported_costs))


def parse_reported_costs(lines: DataFrame) -> DataFrame:
    """Parse every well-formed cost line into unscaled bucket totals and its ``largest_cell``."""
    parse_cell_sql = f"cell -> coalesce({parse_number_sql('cell')}, 0)"
    bucket_totals = {
        expense: f"aggregate(amounts[{bucket_index}], 0D, (total, amount) -> total + amount)"
        for bucket_index, expense in enumerate(OPERATING_EXPENSES)
    }
    return materialize(
        lines.filter("feed = 'costs' AND NOT reason <=> 'malformed'")
        .withColumn(
            "amounts",
            F.expr(f"transform(cost_texts, row -> transform(row, {parse_cell_sql}))"),
        )
        .select("*", *_field_columns("costs"))
        .select(
            *_line_columns("quarter"),
            *named_expressions(
                largest_cell="array_max(flatten(amounts))", **bucket_totals
            ),
        )
    )


def detect_file_units(reported_costs: DataFrame) -> DataFrame:
    """Infer each cost file's unit from all rows, including totals with no carrier or period."""
    return reported_costs.groupBy("file_id").agg(
        infer_unit_multiplier(F.max("largest_cell")).alias("unit")
    )


def convert_to_dollars(reported_costs: DataFrame, units: DataFrame) -> DataFrame:
    """Scale the accepted lines from :func:`parse_reported_costs` by their file's unit."""
    dollar_columns = named_expressions(
        **{name: f"{name} * unit" for name in OPERATING_EXPENSES}
    )
    return join_summary(
        reported_costs.filter("quarter IS NOT NULL"), units, ["file_id"]
    ).select(*_LINE_KEY, "year", "quarter", "carrier", *dollar_columns, "unit")


LINE_PARSERS = {
    "traffic": traffic_lines,
    "fuel": fuel_lines,
    "costs": cost_lines,
    "tickets": ticket_lines,
}


def kept_fuel(parsed_lines: DataFrame, carrier: str | None = None) -> DataFrame:
    """Conform :func:`fuel_lines` output: filter by carrier and derive the month key."""
    return conform.filter_by_carrier(parsed_lines, carrier).withColumn(
        "month", month_key()
    )


def kept_tickets(parsed_lines: DataFrame, carrier: str | None = None) -> DataFrame:
    """Conform :func:`ticket_lines` output: require a market, filter by carrier, truncate codes."""
    valid_lines = parsed_lines.filter(all_non_empty(*MARKET))
    return conform.filter_by_carrier(valid_lines, carrier).withColumns(
        truncate_airport_codes()
    )


def _field_columns(feed: str) -> list[Column]:
    """Return a named column for each of the feed's fields, excluding the year and period."""
    field_exprs = {
        field: f"texts[{index}]" for index, field in enumerate(FEED_FIELDS[feed])
    }
    return named_expressions(**field_exprs)[2:]


def _select_accepted_lines(lines: DataFrame, feed: str) -> DataFrame:
    accepted_lines = lines.filter(F.col("feed") == feed).filter("reason IS NULL")
    return accepted_lines.select(*_LINE_KEY, "year", "period", *_field_columns(feed))


def _line_columns(period: str) -> list[Column | str]:
    carrier = F.nullif(clean_carrier("carrier"), F.lit(""))
    return [
        *_LINE_KEY,
        "year",
        *named_expressions(**{period: "period", "carrier": carrier}),
    ]


def _code_columns(*names: str) -> list[Column]:
    return named_expressions(**{name: f"nullif({name}, '')" for name in names})
