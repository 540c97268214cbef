"""Clean raw filings: normalise carrier codes, validate periods and keys, and parse numeric measures.

Duplicate rows and negative values are kept, since late reversals arrive as negative rows. Every
function supports both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions.codes import (
    all_non_empty,
    clean_carrier,
    truncate_airport_codes,
)
from aeromargin.functions.numbers import amount, finite_or_null, or_zero
from aeromargin.functions.periods import is_valid_period, month_key
from aeromargin.policy import LABOR, MAINTENANCE, STATION
from aeromargin.schemas import MARKET

TRAFFIC_MEASURES = [
    "departures_performed",
    "ramp_to_ramp",
    "seats",
    "passengers",
    "distance",
]

# The columns of the cost filing that make up each bucket.
BUCKET_COLUMNS = {
    LABOR: ("pilot_fly_ops", "oth_flt_fly_ops", "benefits_fly_ops"),
    MAINTENANCE: ("tot_dir_maint",),
    STATION: ("tot_air_op_expenses",),
}
COST_COLUMNS = [name for names in BUCKET_COLUMNS.values() for name in names]


def filter_by_carrier(df: DataFrame, carrier: str | None) -> DataFrame:
    """Filter normalised rows to ``carrier``, or to all rows with a carrier code if it is None."""
    if carrier is None:
        return df.filter("carrier != ''")
    return df.filter(F.col("carrier") == carrier.strip().upper())


def normalize_and_filter_carrier(
    raw: DataFrame, carrier: str | None = None
) -> DataFrame:
    """Normalise the case and padding of raw carrier codes, then apply :func:`filter_by_carrier`."""
    df = raw.withColumnRenamed("reporting_carrier", "carrier")
    return filter_by_carrier(
        df.withColumn("carrier", clean_carrier("carrier")), carrier
    )


def find_invalid_periods(raw: DataFrame, carrier: str | None = None) -> DataFrame:
    """Return the rows a load drops for a missing or invalid period, described in ``period``."""
    period_col = "month" if "month" in raw.columns else "quarter"
    invalid_rows = normalize_and_filter_carrier(
        raw.filter(~is_valid_period(period_col)), carrier
    )
    return invalid_rows.withColumn(
        "period", F.format_string(f"{period_col} %s of %s", period_col, "year")
    )


def kept_traffic(raw: DataFrame, carrier: str | None = None) -> DataFrame:
    """Return valid traffic rows with a ``month`` key, ``fleet_type``, and non-finite measures as null."""
    valid_rows = raw.filter(
        is_valid_period("month") & all_non_empty(*MARKET, "aircraft_type")
    )
    return (
        normalize_and_filter_carrier(valid_rows, carrier)
        .withColumns(
            {
                "month": month_key(),
                **{name: finite_or_null(name) for name in TRAFFIC_MEASURES},
            }
        )
        .withColumnRenamed("aircraft_type", "fleet_type")
    )


def kept_fuel(raw: DataFrame, carrier: str | None = None) -> DataFrame:
    """Return valid fuel rows with a ``month`` key, ``fuel_expense`` and ``fuel_gallons``."""
    return normalize_and_filter_carrier(
        raw.filter(is_valid_period("month")), carrier
    ).withColumns(
        {
            "month": month_key(),
            "fuel_expense": or_zero(finite_or_null("sdomt_cost")),
            "fuel_gallons": or_zero(finite_or_null("sdomt_gallons")),
        }
    )


def clean_costs(
    raw: DataFrame, unit: Column | float, carrier: str | None = None
) -> DataFrame:
    """Return valid cost rows with bucket totals in dollars; ``unit`` is dollars per reported unit."""
    totals = {
        bucket.expense: sum(amount(name) for name in names) * unit
        for bucket, names in BUCKET_COLUMNS.items()
    }
    return normalize_and_filter_carrier(
        raw.filter(is_valid_period("quarter")), carrier
    ).withColumns(totals)


def kept_tickets(
    raw: DataFrame, carrier: str | None = None, keep_invalid_periods: bool = False
) -> DataFrame:
    """Return valid tickets with three-character airport codes and numeric ``passengers`` and ``revenue``.

    With ``keep_invalid_periods``, all rows with an invalid period are included so they can be counted.
    """
    is_valid = is_valid_period("quarter")
    has_market = all_non_empty(*MARKET)
    filtered = raw.filter(
        has_market | ~is_valid if keep_invalid_periods else has_market & is_valid
    )
    measures = {"passengers": amount("passengers"), "revenue": amount("market_fare")}
    tickets = normalize_and_filter_carrier(filtered, carrier)
    return tickets.withColumns({**truncate_airport_codes(), **measures}).drop(
        "market_fare"
    )


def priced_tickets(tickets: DataFrame) -> DataFrame:
    """Filter cleaned tickets to positive passengers and revenue, and add the ``fare`` per passenger."""
    paid = prevent_filter_pushdown(tickets, "passengers", "revenue").filter(
        "passengers > 0 AND revenue > 0"
    )
    return paid.selectExpr("*", "revenue / passengers AS fare")


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the given expensive columns.

    Spark pushes a filter below the projection that feeds it, inlining the projected expression once
    per reference. It cannot push the filter past a generator, so this adds a single-row one.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
