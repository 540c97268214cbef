"""Unit revenue and unit cost by stage length. Short flights cost more per seat mile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.classes import STAGE_LABELS, stage_bin_label, stage_bin_no
from aeromargin.functions.numbers import or_zero, safe_divide, weighted_mean
from aeromargin.operators.estimates import approx_percentiles
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_MONTH, MARKET_MONTH, SEGMENT_KEY
from aeromargin.session import materialize


def compute_market_stage_lengths(segments: DataFrame) -> DataFrame:
    """Compute miles per passenger by market-month across all fleets, or null without passengers."""
    return segments.groupBy(MARKET_MONTH).agg(
        safe_divide("sum(rpms)", "sum(pax)").alias("stage_length")
    )


def with_stage_length(
    economics: DataFrame, segments: DataFrame | None = None
) -> DataFrame:
    """Add the ``stage_length``, ``bin_no`` and ``stage_bin`` of each route's market.

    Stage length is computed from ``segments`` if provided. Otherwise it is computed from
    ``economics``, which avoids a join but is only correct if no fleet has been filtered out.
    """
    if segments is None:
        market_window = Window.partitionBy(MARKET_MONTH)
        pax = F.sum("pax").over(market_window)
        stage_length = F.when(pax > 0, F.sum("rpms").over(market_window) / pax)
        routes = economics.withColumn("stage_length", stage_length)
    else:
        routes = economics.join(
            compute_market_stage_lengths(segments), MARKET_MONTH, "left"
        )
    binned_routes = routes.withColumn("bin_no", stage_bin_no("stage_length"))
    return binned_routes.withColumn("stage_bin", stage_bin_label("bin_no"))


def stage_curve(binned_routes: DataFrame, carrier_months: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_stage_length` by carrier-month and stage bin.

    Returns all eight bins for each row of ``carrier_months``, including empty bins.
    """
    bin_metrics = binned_routes.groupBy(*CARRIER_MONTH, "bin_no").agg(
        *named_expressions(
            asm_m="sum(asms) / 1e6",
            rasm=weighted_mean("rasm", "asms"),
            casm=weighted_mean("casm", "asms"),
            routes="count(*)",
        )
    )
    all_bins_expr = f"explode(sequence(1, {len(STAGE_LABELS)})) AS bin_no"
    bins = carrier_months.selectExpr(*CARRIER_MONTH, all_bins_expr)
    return bins.join(bin_metrics, [*CARRIER_MONTH, "bin_no"], "left").select(
        *CARRIER_MONTH,
        "bin_no",
        stage_bin_label("bin_no").alias("stage_bin"),
        or_zero("asm_m").alias("asm_m"),
        "rasm",
        "casm",
        or_zero("routes").alias("routes"),
    )


def monthly_curves(economics: DataFrame) -> DataFrame:
    """Build the eight-bin stage length curve for each carrier-month.

    ``economics`` must include all fleets. Rows that already have a ``bin_no`` are aggregated
    directly, which avoids shuffling them by market.
    """
    if "bin_no" in economics.columns:
        newly_binned = with_stage_length(economics.filter("bin_no IS NULL")).select(
            economics.columns
        )
        binned_routes = economics.filter("bin_no IS NOT NULL").union(newly_binned)
    else:
        binned_routes = with_stage_length(economics)
    return stage_curve(binned_routes, economics.select(CARRIER_MONTH).distinct())


def benchmark_against_peers(economics: DataFrame) -> DataFrame:
    """Compare each route with all carriers' routes in the same month and stage bin."""
    routes = materialize(
        with_stage_length(economics).select(
            *SEGMENT_KEY, "stage_length", "stage_bin", "asms", "rasm", "casm"
        )
    )
    peer_keys = ["month", "stage_bin"]
    peer_metrics = routes.groupBy(peer_keys).agg(
        *named_expressions(
            peer_rasm=weighted_mean("rasm", "asms"),
            peer_casm=weighted_mean("casm", "asms"),
        )
    )
    return join_summary(routes, peer_metrics, peer_keys, "left").select(
        *SEGMENT_KEY,
        "stage_length",
        "stage_bin",
        "peer_rasm",
        "peer_casm",
        safe_divide("casm", "peer_casm").alias("casm_index"),
    )


def estimate_unit_percentiles(
    economics: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate unit cost and unit revenue percentiles by month and bin across all carriers."""
    binned_routes = with_stage_length(economics).filter("bin_no IS NOT NULL")
    return approx_percentiles(
        binned_routes,
        ["month", "stage_bin"],
        ["casm", "rasm"],
        percentiles,
        count_as="routes",
    )
