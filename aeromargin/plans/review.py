"""Review of a carrier's stored close: reconciliation, scenarios and the dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import PolicyError
from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.operators.reconciliation import reconcile
from aeromargin.operators.scenarios import apply_route_shocks
from aeromargin.plans import DEFAULT_CARRIER
from aeromargin.plans.dashboard import Dashboard
from aeromargin.plans.extracts import Names, store_delivered_facts
from aeromargin.plans.facts import StoredFacts
from aeromargin.policy import BUCKETS, COSTS
from aeromargin.schemas import BIGINT, DOUBLE, INT, SEGMENT_KEY, STRING, build_schema
from aeromargin.session import create_small_dataframe, run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.policies import read_named_policy, read_policy_file
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each scenario is (fuel expense change in percent, load factor change in percentage points).
SCENARIOS = ((0, 0), (-10, 0), (10, 0), (0, -2), (0, 2))

_MONETARY_COLUMNS = ["revenue", *COSTS, "margin"]
_SUMMARY_SCHEMA = build_schema(
    month=STRING,
    fuel_pct=INT,
    lf_points=INT,
    routes=BIGINT,
    **dict.fromkeys([*_MONETARY_COLUMNS, "mean_rasm", "mean_casm"], DOUBLE),
    failed_buckets=STRING,
)


def csv_close_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    configuration: str = "drifting",
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Run and review the close for all of a carrier's months from CSV files.

    ``configuration`` is a policy name in ``allocation_settings`` or the path to a YAML or JSON
    file. If it is missing or invalid, an error is logged and no months are closed. The policy is
    stored with the close and reused by later scenarios and backfills.
    """
    try:
        if configuration.endswith((".json", ".yaml", ".yml")):
            policy = read_policy_file(configuration)
        else:
            settings = feeds.SETTINGS.read_if_present(spark, data_dir)
            policy = read_named_policy(settings, configuration)
    except PolicyError as error:
        log.error("Configuration %r is refused: %s", configuration, error)
        return create_small_dataframe(spark, [], _SUMMARY_SCHEMA)
    warehouse = Warehouse(spark, warehouse_dir, carrier)
    facts = store_delivered_facts(warehouse, data_dir, carrier, files, aliases)
    facts.store_all_months(policy)
    return review_close(facts, feeds.AIRPORTS.read_if_present(spark, data_dir))


def review_close(facts: StoredFacts, airports: DataFrame) -> DataFrame:
    """Return monthly totals for all ``SCENARIOS`` and the cost buckets that fail reconciliation.

    Writes ``reconciliation`` and ``scenario_routes`` and publishes the dashboard. Reads only the
    stored facts and does not modify them.
    """
    economics = facts.economics
    warehouse = facts.warehouse
    scenario_key = ["fuel_pct", "lf_points"]
    results = apply_route_shocks(economics, SCENARIOS)
    results = results.select(
        *scenario_key, *SEGMENT_KEY, *_MONETARY_COLUMNS, "total_cost", "rasm", "casm"
    )
    checks = reconcile(economics, facts.financials, facts.segments)
    results, checks, _ = run_concurrently(
        facts.spark,
        lambda: warehouse.save("scenario_routes", results),
        lambda: warehouse.save("reconciliation", checks),
        lambda: Dashboard(warehouse).publish(economics, airports),
    )
    failure_exprs = [
        F.expr(
            f"max(cost_bucket) FILTER (WHERE cost_bucket = '{bucket.name}' AND NOT passed)"
        )
        for bucket in BUCKETS
    ]
    failures = checks.groupBy("month").agg(
        F.concat_ws(",", *failure_exprs).alias("failed_buckets")
    )
    metrics = named_expressions(
        routes="count(*)", mean_rasm="avg(rasm)", mean_casm="avg(casm)"
    )
    totals = results.groupBy("month", *scenario_key).agg(
        *sum_columns(*_MONETARY_COLUMNS), *metrics
    )
    return totals.join(failures, "month").select(_SUMMARY_SCHEMA.names)
