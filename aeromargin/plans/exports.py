"""Lossless CSV export and re-import of fact tables, using the warehouse's ``csv`` directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromargin import schemas
from aeromargin.operators.allocation import allocate
from aeromargin.operators.fares import with_fares
from aeromargin.operators.joins import join_summary
from aeromargin.plans.facts import BASE_FACTS, open_facts
from aeromargin.session import run_concurrently
from aeromargin.sources.csv_tables import read_fact_csv
from aeromargin.sources.warehouse import Warehouse


def fact_csv_round_trip(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Round-trip the three facts through CSV; return segments joined to fares and fuel expense."""
    segments, financials, fares = _export_base_facts(spark, data_dir, warehouse_dir)
    fuel = financials.select(*schemas.CARRIER_MONTH, "fuel_expense")
    return join_summary(
        with_fares(segments, fares), fuel, schemas.CARRIER_MONTH, "left"
    ).select(*schemas.SEGMENTS.names, "yield_est", "avg_fare", "fuel_expense")


def allocate_exported_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the three facts and allocate from the CSV files only, as a downstream consumer would."""
    facts = _export_base_facts(spark, data_dir, warehouse_dir)
    return allocate(*facts).select(
        *schemas.SEGMENT_KEY, "revenue", "total_cost", "margin"
    )


def export_economics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every carrier's route economics as CSV and read them back."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    return _export_and_read_back(
        facts.warehouse, "economics", facts.economics.select(schemas.ECONOMICS.names)
    )


def _export_base_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> list[DataFrame]:
    facts = open_facts(spark, data_dir, warehouse_dir)
    facts.ensure(*BASE_FACTS)
    export_tasks = (
        partial(_export_and_read_back, facts.warehouse, name, getattr(facts, name))
        for name in BASE_FACTS
    )
    return run_concurrently(spark, *export_tasks)


def _export_and_read_back(
    warehouse: Warehouse, name: str, rows: DataFrame
) -> DataFrame:
    return read_fact_csv(rows.sparkSession, warehouse.export_csv(name, rows), name)
