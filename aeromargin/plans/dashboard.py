"""Publish the dashboard's four datasets as one consistent release."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import AeromarginError
from aeromargin.functions import named_expressions
from aeromargin.functions.classes import STAGE_LABELS
from aeromargin.operators import rankings, rollups, scenarios
from aeromargin.operators.stage_length import stage_curve, with_stage_length
from aeromargin.plans.facts import open_facts
from aeromargin.plans.notices import require_passed
from aeromargin.policy import COSTS
from aeromargin.schemas import CARRIER_MONTH, SEGMENT_KEY
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# SQL expression for each row's contribution to the total margin, keyed by dataset.
_MARGIN_EXPRESSIONS = {
    "heatmap": "margin",
    "rankings": "margin",
    "sensitivity": "if(fuel_pct = 0 AND lf_points = 0, margin, 0)",
    "stage_curve": "if(routes > 0, (rasm - casm) * asm_m * 1e6, 0)",
}

# Floating-point sums depend on summation order. The tolerance is relative to the amounts summed.
_TOLERANCE = 1e-9


class Dashboard:
    """Manages numbered releases, one per directory. The latest published release is current.

    The publish marker is created only after a release is written and validated, and earlier
    releases are immutable. An interruption or failed check leaves the previous release in place.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.folder.spark
        self._warehouse = warehouse
        self._releases = warehouse.folder / "dashboard" / "releases"
        self._published = warehouse.folder / "dashboard" / "published"

    def read(self, dataset: str) -> DataFrame:
        """Read one of the four datasets, or the ``manifest``, from the current release."""
        published = self._published.names()
        if not published:
            raise AeromarginError("No dashboard has been published yet.")
        return self.spark.read.parquet((self._releases / published[-1] / dataset).path)

    def publish(self, economics: DataFrame, airports: DataFrame) -> DataFrame:
        """Write, validate and publish a new release, and return its manifest."""
        release = f"{max(map(int, self._releases.names()), default=0) + 1:08d}"
        measures = [
            "asms",
            "rpms",
            "yield_est",
            "revenue",
            *COSTS,
            "total_cost",
            "margin",
        ]
        routes = materialize(
            with_stage_length(economics).select(
                *SEGMENT_KEY, *measures, "rasm", "casm", "bin_no"
            )
        )
        builders = {
            "heatmap": lambda: rollups.heatmap(routes, airports),
            "rankings": lambda: rankings.monthly_rankings(routes),
            "sensitivity": lambda: scenarios.build_sensitivity_grid(routes),
            "stage_curve": lambda: stage_curve(
                routes, routes.select(CARRIER_MONTH).distinct()
            ),
        }

        def write_dataset(dataset: str) -> DataFrame:
            stored_df = self._write(release, dataset, builders[dataset]())
            margin = F.expr(_MARGIN_EXPRESSIONS[dataset]).alias("margin")
            return stored_df.select(
                F.lit(dataset).alias("dataset"), *CARRIER_MONTH, margin
            )

        dataset_margins = run_concurrently(
            self.spark, *(partial(write_dataset, name) for name in builders)
        )
        totals = (
            reduce(DataFrame.unionByName, dataset_margins)
            .groupBy("dataset", *CARRIER_MONTH)
            .agg(*named_expressions(row_count="count(*)", margin="sum(margin)"))
        )
        manifest = self._write(release, "manifest", totals)
        require_passed(
            _reconcile_manifest(manifest, routes), self._warehouse, "dashboard_totals"
        )
        self._published.mark(release)
        log.info("Published dashboard release %s", release)
        return manifest

    def _write(self, release: str, dataset: str, df: DataFrame) -> DataFrame:
        path = (self._releases / release / dataset).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str | None = None,
) -> DataFrame:
    """Publish heatmap, rankings, sensitivities and stage curve together; return the manifest.

    If the ``airports`` table is missing, airport areas in the heatmap are unknown.
    """
    facts = open_facts(spark, data_dir, warehouse_dir, carrier)
    airports = feeds.AIRPORTS.read_if_present(spark, data_dir)
    return Dashboard(facts.warehouse).publish(facts.economics, airports)


def _reconcile_manifest(manifest: DataFrame, routes: DataFrame) -> DataFrame:
    """Compare each manifest row with the row count and margin expected from the economics."""
    grid_row_count = len(scenarios.GRID_FUEL_PCTS) * len(scenarios.GRID_LF_POINTS)
    monthly_totals = routes.groupBy(CARRIER_MONTH).agg(
        *named_expressions(
            routes="count(*)",
            whole="sum(margin)",
            binned="sum(if(bin_no IS NULL, 0, margin))",
            turnover="sum(abs(revenue) + abs(total_cost))",
        )
    )
    expected = monthly_totals.selectExpr(
        *CARRIER_MONTH,
        "turnover",
        f"""stack(4,
            'heatmap', NULL, whole,
            'rankings', 2 * least(routes, {rankings.REPORT_TOP_N}), NULL,
            'sensitivity', {grid_row_count}L, whole,
            'stage_curve', {len(STAGE_LABELS)}L, binned
        ) AS (dataset, due_rows, due_margin)""",
    )
    pass_condition = f"""row_count IS NOT NULL AND turnover IS NOT NULL
        AND row_count = coalesce(due_rows, row_count)
        AND (due_margin IS NULL OR abs(margin - due_margin) <= {_TOLERANCE} * turnover) IS TRUE"""
    joined = manifest.join(expected, ["dataset", *CARRIER_MONTH], "full")
    return joined.withColumn("passed", F.expr(pass_condition))
