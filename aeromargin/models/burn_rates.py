"""Estimate gallons per block hour for each aircraft type from reported fuel consumption.

Each reporting entity files one monthly fuel total across all of its fleets, so the rates are the
least-squares solution of ``gallons = sum of hours * rate``. When fleet hours are collinear and
individual rates are not identifiable, the minimum-norm solution is used.

Spark aggregates the normal equations in one pass. Their size depends only on the number of aircraft
types, not on the number of observations.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.policy import FUEL
from aeromargin.schemas import BIGINT, DOUBLE, STRING, build_schema
from aeromargin.session import create_small_dataframe

_OBSERVATION_KEYS = ["carrier", "entity_id", "month"]
_RATES_SCHEMA = build_schema(
    fleet_type=STRING, observations=BIGINT, block_hours=DOUBLE, gallons_per_hour=DOUBLE
)

# Eigenvalues of the scaled Gram matrix up to this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13


def fit_burn_rates(traffic: DataFrame, fuel: DataFrame) -> DataFrame:
    """Fit ``gallons_per_hour`` per aircraft type, with its ``observations`` and ``block_hours``."""
    entries = _normal_equations(traffic, fuel).toArrow()
    fleets = entries.filter(pc.field("fleet_type") == pc.field("other")).sort_by(
        "fleet_type"
    )
    if not fleets.num_rows:
        return create_small_dataframe(traffic.sparkSession, [], _RATES_SCHEMA)
    fleet_types = fleets["fleet_type"].combine_chunks()
    gram = np.zeros((len(fleets), len(fleets)))
    row_idx, col_idx = (
        pc.index_in(entries[key], fleet_types).to_numpy()
        for key in ("fleet_type", "other")
    )
    gram[row_idx, col_idx] = entries["product"].to_numpy()
    rates = _solve_min_norm(gram, fleets["moment"].to_numpy())
    fleet_cols = (fleets[name].to_pylist() for name in _RATES_SCHEMA.names[:-1])
    return create_small_dataframe(
        traffic.sparkSession, list(zip(*fleet_cols, rates.tolist())), _RATES_SCHEMA
    )


def to_fuel_settings(rates: DataFrame) -> DataFrame:
    """Fitted rates as the fuel settings of the configuration ``learned_burn_rates``."""
    return rates.select(
        *named_expressions(
            config_name=F.lit("learned_burn_rates"),
            cost_bucket=F.lit(FUEL.name),
            setting="fleet_type",
            amount="gallons_per_hour",
        )
    )


def _normal_equations(traffic: DataFrame, fuel: DataFrame) -> DataFrame:
    """Aggregate terms per pair of fleet types sharing an entity-month, including self-pairs."""
    fleet_hours_df = (
        traffic.filter("ramp_to_ramp > 0")
        .groupBy(*_OBSERVATION_KEYS, "fleet_type")
        .agg(F.expr("sum(ramp_to_ramp) / 60 AS hours"))
        .groupBy(_OBSERVATION_KEYS)
        .agg(F.expr("collect_list(struct(fleet_type, hours)) AS flown"))
    )
    gallons_df = fuel.groupBy(_OBSERVATION_KEYS).agg(
        F.expr("sum(fuel_gallons) AS gallons")
    )
    agg_exprs = named_expressions(
        observations="count(*)",
        block_hours="sum(hours)",
        moment="sum(hours * gallons)",
        product="sum(hours * other_hours)",
    )
    return (
        fleet_hours_df.join(gallons_df.filter("gallons > 0"), _OBSERVATION_KEYS)
        .selectExpr("gallons", "flown", "inline(flown)")
        .selectExpr(
            "gallons", "fleet_type", "hours", "inline(flown) AS (other, other_hours)"
        )
        .groupBy("fleet_type", "other")
        .agg(*agg_exprs)
    )


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Find the minimum-norm solution, scaling per fleet so rare types are not treated as noise."""
    scale = np.sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero]
    solution = basis @ (basis.T @ (moments / scale) / eigenvalues[is_nonzero]) / scale
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero] / scale[:, None])
    return solution - null_basis @ (null_basis.T @ solution)
