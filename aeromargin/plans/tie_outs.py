"""Jobs that reconcile modelled costs, fuel and revenue against the filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.operators import direct_costing, reconciliation, revenue, sampling_error
from aeromargin.operators.allocation import allocate_to_routes
from aeromargin.plans.facts import BASE_FACTS, Facts, open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.plans.notices import log_findings, require_passed
from aeromargin.policy import COSTS, STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources import feeds


def cost_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    allowed_drift: float = reconciliation.RECONCILIATION_TOLERANCE,
    gate: bool = False,
    carrier: str | None = None,
) -> DataFrame:
    """Check allocated costs are within tolerance of reported totals per carrier, month and bucket.

    If ``gate`` is set, any failed checks are saved to ``failed_reconciliation``, then fail the run.
    """
    facts = open_facts(spark, data_dir, warehouse_dir, carrier)
    checks = reconciliation.reconcile(
        facts.economics, facts.financials, facts.segments, allowed_drift
    )
    if gate:
        checks = materialize(checks)
        require_passed(checks, facts.warehouse, "reconciliation")
    return checks


def residual_spread(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return route costs and margins with residuals allocated pro rata to match reported totals."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    return reconciliation.allocate_residual(facts.economics, facts.financials).select(
        *SEGMENT_KEY, *COSTS, "total_cost", "casm", "margin", "margin_per_asm"
    )


def fuel_gallon_calibration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    policy: AllocationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate gallons per route by scaling modelled fuel burn to the month's reported gallons."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    facts.ensure("segments", "financials")
    return reconciliation.calibrate_gallons(facts.segments, facts.financials, policy)


def fare_based_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare fare-based revenue (passengers * average fare) with yield-based revenue per route."""
    return revenue.compare_revenue(open_facts(spark, data_dir, warehouse_dir).routes)


def fare_coverage_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how much carrier-month revenue is based on small samples or the fallback yield."""
    return revenue.summarize_fare_coverage(
        open_facts(spark, data_dir, warehouse_dir).routes
    )


def revenue_method_choice(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate route margins using the revenue method that reconciles best for each carrier.

    Methods are ranked by their quarterly deviation from the carrier's reported revenue. To make
    them comparable, sampled yields are first grossed up by the declared sampling rate. Quarters
    that have traffic but lack either filing are saved to ``revenue_caveats``.
    """
    facts = open_facts(spark, data_dir, warehouse_dir)
    economics = facts.economics
    filings = (
        feed.read_if_present(spark, data_dir)
        for feed in (feeds.REVENUE, feeds.SAMPLING)
    )
    quarters = materialize(revenue.build_flown_quarters(facts.segments, *filings))
    caveats = facts.warehouse.save(
        "revenue_caveats", revenue.find_quarter_caveats(quarters)
    )
    log_findings(
        caveats, "flown carrier-quarters without usable revenue or sampling rate"
    )
    estimates = materialize(
        revenue.estimate_yield_and_fare_revenue(facts.routes, quarters)
    )
    methods = revenue.choose_revenue_methods(estimates, quarters)
    return revenue.restate_margins(economics, estimates, methods)


def fleet_direct_costing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    policy: AllocationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare route margins under direct costing by aircraft type with those under pooled costs.

    The difference shows which margins the airline-wide cost pool overstates or understates.
    """
    facts = open_facts(spark, data_dir, warehouse_dir)
    facts.ensure(*BASE_FACTS)
    costs = facts.behind("financials").costs()
    pooled = materialize(
        allocate_to_routes(facts.routes, facts.segments, facts.financials, policy)
    )
    return direct_costing.allocate_direct_costs(pooled, costs, policy)


def margin_sampling_error(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify market-quarters as profitable, unprofitable or inconclusive given sampling error."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    tickets = facts.behind("fares").tickets()
    economics, standard_errors = run_concurrently(
        spark,
        lambda: facts.economics,
        lambda: sampling_error.compute_fare_standard_errors(tickets),
    )
    return sampling_error.compute_margin_intervals(economics, standard_errors)


def economics_restatement(
    spark: SparkSession, data_dir: str, *, closed_at: str = "2024-03-01T00:00:00Z"
) -> DataFrame:
    """Report how filings received after a close changed each carrier's monthly results."""
    received_before_close = F.col("received_at") < F.lit(closed_at).cast("timestamp")
    facts_at_close = Facts(RawTables(spark, data_dir, received=received_before_close))
    latest_facts = Facts(RawTables(spark, data_dir))
    versions = run_concurrently(
        spark, lambda: facts_at_close.economics, lambda: latest_facts.economics
    )
    return reconciliation.compare_economics_versions(*versions)
