"""Jobs that fit allocation parameters, impute missing values and generate forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.models import (
    burn_rates,
    calibration,
    clusters,
    fare_model,
    forecast,
    lines,
    loss_risk,
    weights,
)
from aeromargin.operators.allocation import with_route_economics
from aeromargin.operators.fares import with_ticket_fares
from aeromargin.plans.facts import BASE_FACTS, open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.policy import COSTS, STANDARD_POLICY
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2023-09"


def allocation_weight_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit allocation weights per carrier and save them to ``learned_weights``."""
    # The fit uses cost shares, so the cost unit does not affect the result.
    inputs = RawTables(spark, data_dir, cost_unit=1.0)
    fitted = materialize(weights.fit_weights(inputs.traffic(), inputs.costs()))
    Warehouse(spark, warehouse_dir).save(
        "learned_weights", weights.weights_to_settings(fitted)
    )
    return fitted


def burn_rate_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Learn each aircraft type's hourly gallons, and store them as ``learned_burn_rates``."""
    inputs = RawTables(spark, data_dir)
    rates = burn_rates.fit_burn_rates(inputs.traffic(), inputs.fuel())
    Warehouse(spark, warehouse_dir).save(
        "learned_burn_rates", burn_rates.to_fuel_settings(rates)
    )
    return rates


def stage_curve_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit unit cost against stage length per carrier-year and evaluate it at 1,000 miles."""
    return lines.fit_stage_cost_curves(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def block_time_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing block hours, without which most costs would not be allocated to a flight."""
    return lines.impute_block_hours(RawTables(spark, data_dir).traffic())


def market_fare_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    hold_out_before: str = "D",
    refit: bool = True,
) -> DataFrame:
    """Predict a fare for every flown market using a model trained on markets with ticket data.

    Markets with an airport code that sorts before ``hold_out_before`` form the holdout set, whose
    error is logged. The model is saved to ``fare_model`` and reused if ``refit`` is False.
    """
    facts = open_facts(spark, data_dir, warehouse_dir)
    markets = fare_model.market_quarters(facts.scan_segments(), facts.inputs.tickets())
    is_held_out = F.least("origin", "dest") < hold_out_before
    markets = materialize(markets.withColumn("held_out", is_held_out))
    model_table = Warehouse(spark, warehouse_dir).table(
        "fare_model", fare_model.MODEL_SCHEMA
    )
    if refit:
        model_table.overwrite(fare_model.fit(markets.filter("NOT held_out")))
    predictions = fare_model.predict(markets, model_table.read())
    error = fare_model.median_error(predictions.filter("held_out"))
    log.info("Median relative error of the held-out fares: %s", error)
    return predictions


def calibrated_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route economics with imputed hours, fitted burn rates and modelled fallback fares."""
    facts = open_facts(spark, data_dir)
    facts.ensure(*BASE_FACTS)
    traffic = facts.inputs.traffic()

    def predict_fares() -> DataFrame:
        markets = materialize(
            fare_model.market_quarters(facts.segments, facts.inputs.tickets())
        )
        return fare_model.predict(markets, fare_model.fit(markets))

    predictions, imputed_hours, rates = run_concurrently(
        spark,
        predict_fares,
        lambda: lines.impute_block_hours(traffic),
        lambda: burn_rates.fit_burn_rates(traffic, facts.inputs.fuel()),
    )
    imputed_segments = calibration.with_imputed_hours(facts.segments, imputed_hours)
    segments = calibration.with_learned_burn(imputed_segments, rates)
    segments_with_fares = with_ticket_fares(segments, facts.ticket_totals)
    routes = calibration.with_modelled_yields(segments_with_fares, predictions)
    fuel_burn = F.expr("block_hours * burn_rate")
    calibration_columns = [
        "block_hours",
        "imputed_block_hours",
        "burn_rate",
        "yield_source",
    ]
    return with_route_economics(
        routes, segments, facts.filings, STANDARD_POLICY, fuel_burn
    ).select(
        *SEGMENT_KEY, *calibration_columns, "revenue", *COSTS, "total_cost", "margin"
    )


def passenger_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each active market's passengers for the three months after ``as_of``."""
    segments = open_facts(spark, data_dir, warehouse_dir).segments
    predictions = forecast.forecast_passengers(segments, as_of)
    scored = materialize(
        forecast.with_actuals(predictions, segments.filter(F.col("month") > as_of))
    )
    error = forecast.relative_error(scored)
    log.info("Forecast error over that of repeating the last month: %s", error)
    return scored


def loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
    refit: bool = True,
) -> DataFrame:
    """Predict which markets in the quarter ending in ``as_of`` will lose money the next quarter.

    ``as_of`` must be the last month of a quarter. Yields use a full quarter's tickets and traffic,
    so any other month would leak future data. The model is saved to ``loss_risk_model`` and reused
    if ``refit`` is False.
    """
    current_quarter = loss_risk.quarter_index(as_of)
    facts = open_facts(spark, data_dir, warehouse_dir)
    quarterly_margins = materialize(
        loss_risk.aggregate_quarterly_margins(facts.economics)
    )
    features = materialize(
        loss_risk.with_features_and_label(quarterly_margins, current_quarter)
    )
    model_table = facts.warehouse.table("loss_risk_model", loss_risk.MODEL)
    if refit:
        model_table.overwrite(loss_risk.fit(features))
    predictions = loss_risk.score(features, model_table.read(), current_quarter)
    scored = loss_risk.with_actual_loss(
        predictions, quarterly_margins, current_quarter + 1
    )
    log.info("Quality on the held-out quarter: %s", loss_risk.quality(scored))
    return scored


def route_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    groups: int = 6,
) -> DataFrame:
    """Cluster markets into comparable peer groups and save the centroids to ``cluster_centres``."""
    profiles = clusters.market_profiles(
        open_facts(spark, data_dir, warehouse_dir).scan_segments()
    )
    assignments = clusters.assign_clusters(profiles, groups)
    Warehouse(spark, warehouse_dir).save(
        "cluster_centres", clusters.cluster_centres(assignments)
    )
    return assignments
