"""Read and write typed tables as CSV for users and tools outside Spark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from aeromargin.errors import MissingColumnError
from aeromargin.schemas import BIGINT, ECONOMICS, FARES, FINANCIALS, SEGMENTS, STRING
from aeromargin.sources.csv_records import read_multiline_records

# Standard CSV with doubled quotes. Spark's defaults would escape with backslashes and trim codes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FACT_SCHEMAS = {
    "segments": SEGMENTS,
    "financials": FINANCIALS,
    "fares": FARES,
    "economics": ECONOMICS,
}
_OPTIONAL_COLUMNS = {
    "financials": ["fuel_gallons"],
    "fares": ["avg_fare", "pax", "coverage", "confidence"],
}
_COUNT_TYPE = DecimalType(38, 18)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with a header to a new directory. Nulls are written as empty fields."""
    df.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header and cast them to ``schema``.

    Columns are matched by name, ignoring order and case. Missing columns are filled from
    ``defaults``. The read fails if a missing column has no default or a value does not match its
    type. Counts may use decimal notation, such as ``12.0``. Large files are split across tasks.
    Line breaks within fields require ``multi_line``, which adds a pass over the files.
    """
    defaults = defaults or {}
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    missing_cols = [name for name in schema.names if name not in {*header, *defaults}]
    if missing_cols:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing_cols)}")
    read_types = {
        field.name: _COUNT_TYPE if field.dataType == BIGINT else field.dataType
        for field in schema
    }
    file_schema = StructType(
        [StructField(name, read_types.get(name, STRING)) for name in header]
    )
    # Spark cannot validate the header against the schema if it auto-generated a column name.
    options["enforceSchema"] = any(
        name == f"_c{index}" for index, name in enumerate(header)
    )
    records_df = read_multiline_records(spark, path) if multi_line else None
    if records_df is None:
        df = (
            spark.read.schema(file_schema).options(**options).csv(path, multiLine=False)
        )
    else:
        parser_options = {name: str(value) for name, value in options.items()} | {
            "lineSep": "\n"
        }
        parsed = F.from_csv("text", file_schema.toDDL(), parser_options)
        df = records_df.select(F.inline(F.array(parsed)))
    default_cols = {
        name: F.lit(defaults[name]) for name in schema.names if name not in header
    }
    typed_cols = [F.col(field.name).cast(field.dataType) for field in schema]
    return df.withColumns(default_cols).select(typed_cols)


def read_fact_csv(
    spark: SparkSession,
    path: str,
    fact: str,
    carrier: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read ``segments``, ``financials``, ``fares`` or ``economics`` from CSV.

    Financial and fare files may omit columns that allocation does not use. Single-carrier files
    may omit the carrier column if ``carrier`` is given.
    """
    defaults = dict.fromkeys(_OPTIONAL_COLUMNS.get(fact, ()))
    if carrier is not None:
        defaults["carrier"] = carrier
    return read_csv(spark, path, _FACT_SCHEMAS[fact], defaults, multi_line)
