"""Keys and declared schemas of the four fact tables.

Every fact table has ``carrier`` and ``month`` (``YYYY-MM``) columns, so the same operators work on
a single carrier-month or on decades of industry-wide data.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base.fields if base else []), *new_fields])


# A market is a directed airport pair; a route is a market flown with one aircraft type.
MARKET = ["origin", "dest"]
ROUTE = [*MARKET, "fleet_type"]

CARRIER_MONTH = ["carrier", "month"]
CARRIER_QUARTER = ["carrier", "year", "quarter"]
CARRIER_YEAR = ["carrier", "year"]
CARRIER_MARKET = ["carrier", *MARKET]
MARKET_MONTH = [*CARRIER_MONTH, *MARKET]
MARKET_QUARTER = [*CARRIER_QUARTER, *MARKET]
MARKET_YEAR = [*CARRIER_YEAR, *MARKET]
SEGMENT_KEY = [*CARRIER_MONTH, *ROUTE]

SEGMENTS = build_schema(
    carrier=STRING,
    month=STRING,
    origin=STRING,
    dest=STRING,
    fleet_type=STRING,
    departures=BIGINT,
    block_hours=DOUBLE,
    asms=DOUBLE,
    rpms=DOUBLE,
    pax=BIGINT,
)

FINANCIALS = build_schema(
    carrier=STRING,
    month=STRING,
    fuel_expense=DOUBLE,
    labor_expense=DOUBLE,
    maint_expense=DOUBLE,
    station_other=DOUBLE,
    fuel_gallons=DOUBLE,
)

FARES = build_schema(
    carrier=STRING,
    month=STRING,
    origin=STRING,
    dest=STRING,
    yield_est=DOUBLE,
    avg_fare=DOUBLE,
    pax=DOUBLE,
    coverage=DOUBLE,
    confidence=STRING,
)

ECONOMICS = build_schema(
    SEGMENTS,
    revenue=DOUBLE,
    rasm=DOUBLE,
    fuel_cost=DOUBLE,
    labor_cost=DOUBLE,
    maint_cost=DOUBLE,
    station_cost=DOUBLE,
    total_cost=DOUBLE,
    casm=DOUBLE,
    margin=DOUBLE,
    margin_per_asm=DOUBLE,
)

# Economics plus the yield used to price each row. Load-factor scenarios need the yield, and it
# cannot be derived from revenue for routes with no traffic.
PRICED_ECONOMICS = build_schema(ECONOMICS, yield_est=DOUBLE)

# Single-carrier jobs omit the redundant carrier column.
ROUTE_ECONOMICS_COLUMNS = [name for name in ECONOMICS.names if name != "carrier"]
