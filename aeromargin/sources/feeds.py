"""The raw input tables and their declared schemas.

A data directory contains one Parquet file, or one directory of Parquet files, per table, named
``<table>.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromargin.errors import MissingColumnError
from aeromargin.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from aeromargin.session import create_small_dataframe
from aeromargin.sources.folders import Folder


@dataclass(frozen=True)
class Feed:
    """A raw input table. Any ``optional`` columns missing from the files are read as null."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        """The name of the table's file or directory."""
        return f"{self.name}.parquet"

    @property
    def carrier_column(self) -> str:
        """The name of the carrier code column."""
        return "carrier" if "carrier" in self.schema.names else "reporting_carrier"

    @property
    def period_column(self) -> str:
        """The column that, together with ``year``, identifies the reporting period."""
        return "month" if "month" in self.schema.names else "quarter"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Validate the table with :meth:`require_columns` and read it with its declared schema."""
        self.require_columns(spark, data_dir)
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return Folder(spark, data_dir).has(self.file_name)

    def read_if_present(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.is_in(spark, data_dir):
            return self.read(spark, data_dir)
        return create_small_dataframe(spark, [], self.schema)

    def require_columns(self, spark: SparkSession, data_dir: str) -> None:
        """Raise ``MissingColumnError`` if a required column is missing.

        Spark would fill a missing column with nulls, which downstream loads would treat as zeros.
        """
        path = self.path(data_dir)
        file_cols = {name.lower() for name in spark.read.parquet(path).columns}
        missing = [
            name
            for name in self.schema.names
            if name not in {*file_cols, *self.optional}
        ]
        if missing:
            raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")


# Monthly nonstop traffic (T-100), by reporting entity, market, aircraft type and service class.
TRAFFIC = Feed(
    "t100_traffic",
    build_schema(
        entity_id=BIGINT,
        year=INT,
        month=INT,
        carrier=STRING,
        origin=STRING,
        dest=STRING,
        aircraft_type=STRING,
        service_class=STRING,
        departures_performed=DOUBLE,
        ramp_to_ramp=DOUBLE,
        seats=DOUBLE,
        passengers=DOUBLE,
        distance=DOUBLE,
        remarks=STRING,
        received_at=TIMESTAMP,
    ),
    optional=("service_class", "remarks"),
)

# The quarterly ticket sample (DB1B). ``market_fare`` is the total for the row's passengers.
TICKETS = Feed(
    "db1b_tickets",
    build_schema(
        mkt_id=BIGINT,
        itin_id=BIGINT,
        year=INT,
        quarter=INT,
        reporting_carrier=STRING,
        origin=STRING,
        dest=STRING,
        airport_group=STRING,
        passengers=STRING,
        market_fare=STRING,
        market_distance=DOUBLE,
        received_at=TIMESTAMP,
    ),
)

# Monthly fuel (Form 41, P-12(a)). The jobs use the scheduled domestic (``sdomt``) figures.
FUEL = Feed(
    "p12a_fuel",
    build_schema(
        entity_id=BIGINT,
        year=INT,
        month=INT,
        carrier=STRING,
        sdomt_gallons=DOUBLE,
        sdomt_cost=DOUBLE,
        total_gallons=DOUBLE,
        total_cost=DOUBLE,
        received_at=TIMESTAMP,
    ),
    optional=("total_gallons", "total_cost"),
)

# Quarterly operating costs (Form 41, P-5.2). Amounts are strings, usually in thousands of dollars.
COSTS = Feed(
    "p52_costs",
    build_schema(
        entity_id=BIGINT,
        year=INT,
        quarter=INT,
        carrier=STRING,
        aircraft_type=STRING,
        pilot_fly_ops=STRING,
        oth_flt_fly_ops=STRING,
        benefits_fly_ops=STRING,
        tot_dir_maint=STRING,
        tot_air_op_expenses=STRING,
        remarks=STRING,
        received_at=TIMESTAMP,
    ),
    optional=("aircraft_type", "remarks"),
)

# Source feeds for the fact tables, keyed by short name.
FILING_FEEDS = {"traffic": TRAFFIC, "tickets": TICKETS, "fuel": FUEL, "costs": COSTS}

# Quarterly passenger revenue reported by the carrier (Form 41, P-1.2), in dollars.
REVENUE = Feed(
    "p12_revenue",
    build_schema(
        entity_id=BIGINT,
        year=INT,
        quarter=INT,
        carrier=STRING,
        passenger_revenue=DOUBLE,
        received_at=TIMESTAMP,
    ),
)

# Each reporting entity's declared passenger sampling rate for the ticket sample.
SAMPLING = Feed(
    "db1b_sampling",
    build_schema(
        entity_id=BIGINT,
        year=INT,
        quarter=INT,
        carrier=STRING,
        ticketed_passengers=DOUBLE,
        sampling_rate=DOUBLE,
        received_at=TIMESTAMP,
    ),
)

# Raw contents of delivered CSV files, one file per row.
EXTRACT_FILES = Feed(
    "extract_files",
    build_schema(
        file_id=BIGINT,
        file_name=STRING,
        feed=STRING,
        csv_text=STRING,
        received_at=TIMESTAMP,
    ),
)

AIRPORTS = Feed(
    "airports",
    build_schema(
        airport=STRING,
        airport_name=STRING,
        area=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    optional=("airport_name",),
)

# Named allocation policies, one row per burn rate or weight.
SETTINGS = Feed(
    "allocation_settings",
    build_schema(config_name=STRING, cost_bucket=STRING, setting=STRING, amount=DOUBLE),
)
