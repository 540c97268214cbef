"""Test data factories. Each row factory returns a valid row, with optional keyword overrides."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromargin import schemas
from aeromargin.sources import feeds

FEEDS = {
    "traffic": feeds.TRAFFIC,
    "tickets": feeds.TICKETS,
    "fuel": feeds.FUEL,
    "costs": feeds.COSTS,
    "revenue": feeds.REVENUE,
    "sampling": feeds.SAMPLING,
    "extracts": feeds.EXTRACT_FILES,
    "airports": feeds.AIRPORTS,
    "settings": feeds.SETTINGS,
}


def utc_timestamp(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


_FILING_DEFAULTS = {
    "entity_id": 1,
    "year": 2023,
    "carrier": "WN",
    "received_at": utc_timestamp("2023-09-01"),
}
_MARKET_DEFAULTS = {"origin": "AAA", "dest": "BBB"}
_MONTH_DEFAULTS = {"carrier": "WN", "month": "2023-07"}


def traffic(**overrides) -> dict:
    flight_metrics = {
        "departures_performed": 10.0,
        "ramp_to_ramp": 600.0,
        "distance": 500.0,
    }
    load_metrics = {"seats": 1000.0, "passengers": 800.0}
    dimensions = {"month": 7, "aircraft_type": "B737-700", "service_class": "F"}
    return (
        _FILING_DEFAULTS
        | _MARKET_DEFAULTS
        | dimensions
        | flight_metrics
        | load_metrics
        | overrides
    )


def ticket(**overrides) -> dict:
    key_fields = {"mkt_id": 1, "itin_id": 1, "quarter": 3, "reporting_carrier": "WN"}
    measures = {"passengers": "2", "market_fare": "300.00", "market_distance": 500.0}
    return _FILING_DEFAULTS | _MARKET_DEFAULTS | key_fields | measures | overrides


def fuel(**overrides) -> dict:
    return (
        _FILING_DEFAULTS
        | {"month": 7, "sdomt_gallons": 4000.0, "sdomt_cost": 12000.0}
        | overrides
    )


def cost(**overrides) -> dict:
    labor_costs = {
        "pilot_fly_ops": "15",
        "oth_flt_fly_ops": "6",
        "benefits_fly_ops": "9",
    }
    other_costs = {"tot_dir_maint": "12", "tot_air_op_expenses": "18"}
    return _FILING_DEFAULTS | {"quarter": 3} | labor_costs | other_costs | overrides


def revenue_row(**overrides) -> dict:
    return _FILING_DEFAULTS | {"quarter": 3, "passenger_revenue": 100_000.0} | overrides


def sampling_row(**overrides) -> dict:
    return (
        _FILING_DEFAULTS
        | {"quarter": 3, "ticketed_passengers": 800.0, "sampling_rate": 0.5}
        | overrides
    )


def extract(file_id: int, feed: str | None, csv_text: str | None, **overrides) -> dict:
    file_metadata = {
        "file_name": f"{file_id}.csv",
        "received_at": _FILING_DEFAULTS["received_at"],
    }
    return (
        {"file_id": file_id, "feed": feed, "csv_text": csv_text}
        | file_metadata
        | overrides
    )


def segment(**overrides) -> dict:
    metrics = {
        "departures": 10,
        "block_hours": 10.0,
        "asms": 5e5,
        "rpms": 4e5,
        "pax": 800,
    }
    return (
        _MONTH_DEFAULTS
        | _MARKET_DEFAULTS
        | {"fleet_type": "B737-700"}
        | metrics
        | overrides
    )


def financial(**overrides) -> dict:
    operating_expenses = {
        "labor_expense": 2000.0,
        "maint_expense": 400.0,
        "station_other": 600.0,
    }
    return (
        _MONTH_DEFAULTS
        | {"fuel_expense": 1000.0, "fuel_gallons": 300.0}
        | operating_expenses
        | overrides
    )


def fare(**overrides) -> dict:
    return (
        _MONTH_DEFAULTS
        | _MARKET_DEFAULTS
        | {"yield_est": 0.2, "avg_fare": 100.0}
        | overrides
    )


def route(**overrides) -> dict:
    """Build a route economics row with the total cost attributed to fuel."""
    row = segment(revenue=1000.0, total_cost=800.0, yield_est=0.0025) | overrides
    costs = dict.fromkeys(["labor_cost", "maint_cost", "station_cost"], 0.0)
    derived = {
        "fuel_cost": row["total_cost"],
        "margin": row["revenue"] - row["total_cost"],
        "rasm": row["revenue"] / row["asms"],
        "casm": row["total_cost"] / row["asms"],
    }
    return costs | derived | row


def arrow(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema)


def make_segments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.SEGMENTS, rows)


def make_financials_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.FINANCIALS, rows)


def make_fares_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.FARES, rows)


def make_economics_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.PRICED_ECONOMICS, rows)


def write_tables(folder: Path, base_dir: str | None = None, **rows) -> str:
    """Write every feed table, appending the given rows to those from ``base_dir`` if provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, feed in FEEDS.items():
        table = arrow(feed.schema, rows.get(name, []))
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(feed.path(base_dir)).cast(table.schema), table]
            )
        pq.write_table(table, feed.path(str(folder)))
    return str(folder)


def append_data_file(folder: Path, feed_name: str, *rows: dict) -> str:
    """Write the rows as a new Parquet part file in the feed's table directory."""
    table_dir = Path(FEEDS[feed_name].path(str(folder)))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow(FEEDS[feed_name].schema, rows), part_file)
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def list_data_files(folder) -> set[str]:
    """List the Parquet files under a folder. Spark generates new file names on every write."""
    return {str(file) for file in Path(folder).rglob("*.parquet") if file.is_file()}
