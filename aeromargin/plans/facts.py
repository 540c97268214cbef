"""Fact table pipeline: segments first, then financials and fares, then economics.

Each raw feed is scanned once and reduced to an aggregate that is materialized on shared storage.
The three aggregates are independent, so they are computed concurrently.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError, DataQualityError, StaleDataError
from aeromargin.functions.periods import is_valid_period, months_of_quarter, split_month
from aeromargin.operators.allocation import allocate, allocate_to_routes
from aeromargin.operators.fares import (
    build_fares,
    build_routes,
    aggregate_quarterly_tickets,
    with_fares,
    with_ticket_fares,
)
from aeromargin.operators.financials import build_financials, combine_filings
from aeromargin.operators.segments import build_segments
from aeromargin.plans.closes import (
    BASE_FACTS,
    SUMMARY_TABLES,
    CloseStore,
    BuildRequests,
)
from aeromargin.plans.inputs import Inputs, RawTables
from aeromargin.plans.notices import log_findings
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import SEGMENTS
from aeromargin.session import materialize, materialize_as_parquet, run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.commits import read_committed_metadata, committing
from aeromargin.sources.versions import (
    OTHER_MONTHS,
    Revision,
    Settings,
    Versions,
    revising,
)
from aeromargin.sources.warehouse import Warehouse, list_stored_carriers
from aeromargin.sources.withdrawn import Withdrawals

log = logging.getLogger(__name__)

_FEEDS_BY_FACT = {
    "segments": [feeds.TRAFFIC],
    "financials": [feeds.FUEL, feeds.COSTS],
    "fares": [feeds.TICKETS],
}
_LATEST_POLICY_FILE = "latest_policy.json"
_SEGMENT_YIELD_COLUMNS = [*SEGMENTS.names, "yield_est"]


class Facts:
    """Fact tables computed lazily from the inputs, without being written to the warehouse."""

    def __init__(self, inputs: Inputs):
        self.inputs = inputs
        self.spark = inputs.spark

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse for jobs that use these facts."""
        return Warehouse(self.spark)

    def ensure(self, *names: str) -> None:
        """Materialize the aggregates for the named base facts, concurrently for speed."""
        attr_by_fact = {
            "fares": "ticket_totals",
            "segments": "segments",
            "financials": "filings",
        }
        required_attrs = [
            attr for fact, attr in attr_by_fact.items() if fact in {"segments", *names}
        ]
        run_concurrently(
            self.spark, *(partial(getattr, self, attr) for attr in required_attrs)
        )

    def behind(self, name: str) -> Inputs:
        """Return the inputs, for jobs that compare a base fact with its source rows.

        Call this before reading any fact.
        """
        return self.inputs

    @cached_property
    def segments(self) -> DataFrame:
        """The segment facts."""
        return materialize(self.scan_segments())

    def scan_segments(self) -> DataFrame:
        """Return the segment facts without checkpointing, for jobs that read them only once."""
        return build_segments(self.inputs.traffic())

    @cached_property
    def filings(self) -> DataFrame:
        """Fuel and operating costs per carrier and month, including months with no flights."""
        return materialize(combine_filings(self.inputs.fuel(), self.inputs.costs()))

    @cached_property
    def ticket_totals(self) -> DataFrame:
        """The ticket sample aggregated by carrier, quarter and market."""
        return materialize(aggregate_quarterly_tickets(self.inputs.tickets()))

    @cached_property
    def financials(self) -> DataFrame:
        """The financial facts."""
        self.ensure("financials")
        return build_financials(self.filings, self.segments)

    @cached_property
    def fares(self) -> DataFrame:
        """The fare facts."""
        self.ensure("fares")
        return build_fares(self.ticket_totals, self.segments)

    @cached_property
    def routes(self) -> DataFrame:
        """The segments, enriched with each market's fare columns."""
        self.ensure("fares")
        return with_ticket_fares(self.segments, self.ticket_totals)

    @cached_property
    def economics(self) -> DataFrame:
        """The route economics under the standard policy."""
        self.ensure(*BASE_FACTS)
        return allocate_to_routes(self.routes, self.segments, self.filings)

    def allocation_basis(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the routes with their yield, the segments and the financials, all cheap to reuse.

        Intended for jobs that need no other facts: routes and segments share one materialized
        table, and neither the segments nor the ticket totals get an intermediate checkpoint.
        """

        def materialize_routes() -> DataFrame:
            routes = build_routes(
                self.inputs.traffic(),
                aggregate_quarterly_tickets(self.inputs.tickets()),
            )
            return materialize_as_parquet(routes.select(_SEGMENT_YIELD_COLUMNS))

        routes, filings = run_concurrently(
            self.spark, materialize_routes, lambda: self.filings
        )
        segments = routes.select(SEGMENTS.names)
        return routes, segments, build_financials(filings, segments)


@dataclass(frozen=True)
class _MonthSelection:
    """The months to build for a fact: ``months`` if set, otherwise all except those in ``kept``."""

    months: Sequence[str] | None = None
    kept: Sequence[str] = ()


class StoredFacts(Facts):
    """Warehouse-backed facts. Missing or stale facts are built and written on first access.

    A fact becomes stale when its upstream segments change or a filing that affects it is
    withdrawn. If ``months`` is given, it must cover whole quarters, and only those months are
    required and built.
    """

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, months: Sequence[str] | None = None
    ):
        super().__init__(inputs)
        self.warehouse = warehouse
        self.months = months
        self.close = CloseStore(warehouse)

    @property
    def segments(self) -> DataFrame:
        return self._read("segments")

    @property
    def financials(self) -> DataFrame:
        return self._read("financials")

    @property
    def fares(self) -> DataFrame:
        return self._read("fares")

    @property
    def routes(self) -> DataFrame:
        self.ensure("segments", "fares")
        return with_fares(self.segments, self.fares)

    @property
    def economics(self) -> DataFrame:
        """The current economics, with each month allocated under the policy it was closed with."""
        return self.closed("economics")[0]

    @property
    def versions(self) -> Versions:
        """The current versions of the stored tables, with lineage for each month."""
        return Versions.read(self.warehouse.folder)

    def scan_segments(self) -> DataFrame:
        return self.segments

    def allocation_basis(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        self.ensure(*BASE_FACTS)
        return (
            materialize_as_parquet(self.routes.select(_SEGMENT_YIELD_COLUMNS)),
            self.segments,
            self.financials,
        )

    def behind(self, name: str) -> Inputs:
        """Return a fact's inputs, rebuilding the fact first if the raw tables have changed."""
        self.ensure(name)
        inputs = self._inputs_as_before()
        versions = self.versions
        stamps = (
            versions.of(name, month) for month in self.months or versions.months()
        )
        fingerprints = {stamp.settings.get("state") for stamp in stamps}
        if None in fingerprints or inputs.absent(_FEEDS_BY_FACT[name]):
            raise StaleDataError(
                f"The rows that the stored {name} were made from are not at hand."
            )
        if fingerprints != {inputs.state(_FEEDS_BY_FACT[name])}:
            log.warning("The raw tables have changed since the %s were built", name)
            self._build(inputs, {name: _MonthSelection(self.months)})
        return inputs

    def rebuild(self, *names: str, same_unit: bool = False) -> None:
        """Rebuild and store the named base facts from the current inputs.

        With ``same_unit``, reuse any explicit cost unit recorded for the stored financials.
        """
        inputs = self._inputs_as_before() if same_unit else self.inputs
        self._build(
            inputs,
            self._due(["segments"])
            | dict.fromkeys(names, _MonthSelection(self.months)),
        )

    def ensure(self, *names: str, stored_only: bool = False) -> None:
        """Rebuild the named base facts if stale, and build missing ones unless ``stored_only``."""
        if selections := self._due(names, stored_only):
            self._build(self._inputs_as_before(), selections)

    def refresh(self) -> None:
        """Refresh all stored data without building anything that is missing."""
        self.ensure(*BASE_FACTS, stored_only=True)
        self.close.update(self.months)

    def closed(
        self,
        *names: str,
        months: Sequence[str] | None = None,
        orders: BuildRequests | None = None,
    ) -> list[DataFrame]:
        """Return a current, consistent snapshot of the named close tables.

        The build requests in ``orders`` run first, and any open months are closed using the
        policy of the latest close.
        """
        self.ensure(*BASE_FACTS)
        months = months or self.months
        policies = self.policies(months or self.versions.months())
        settings_by_month = {
            month: {"policy": asdict(policy)} for month, policy in policies.items()
        }
        self.close.update(months, {"economics": settings_by_month, **(orders or {})})
        return self.close.read(*names, months=months)

    def policies(self, months: Iterable[str]) -> dict[str, AllocationPolicy]:
        """Return each month's close policy, falling back to the latest, then the standard one."""
        versions = self.versions
        latest_policy = self._latest_policy()
        stamps = {month: versions.of("economics", month) for month in months}
        return {
            month: (
                AllocationPolicy(**stamp.settings["policy"]) if stamp else latest_policy
            )
            for month, stamp in stamps.items()
        }

    def allocate_months(
        self, months: Sequence[str], policy: AllocationPolicy | None = None
    ) -> DataFrame:
        """Allocate the given months, reading only their partitions, without storing the result.

        If ``policy`` is omitted, each month uses its close policy.
        """
        self.ensure(*BASE_FACTS)
        facts = (self.segments, self.financials, self.fares)
        policies = self.policies(months)

        def allocate_group(
            group: Iterable[str], group_policy: AllocationPolicy
        ) -> DataFrame:
            month_filter = F.col("month").isin(*group)
            return allocate(
                *(fact.filter(month_filter) for fact in facts), group_policy
            )

        groups = groupby(months, lambda month: policy or policies[month])
        return reduce(
            DataFrame.unionByName, (allocate_group(group, key) for key, group in groups)
        )

    def has_financials(self, month: str, strict: bool = False) -> bool:
        """Return whether the month has financials. If not, log an error, or raise if ``strict``."""
        split_month(month)
        self.ensure(*BASE_FACTS)
        if f"month={month}" in self.warehouse.financials.partitions():
            return True
        message = f"{month} has no financials, so there are no costs to allocate"
        if strict:
            raise DataQualityError(message)
        log.error(message)
        return False

    def store_month(
        self,
        month: str,
        policy: AllocationPolicy = STANDARD_POLICY,
        strict: bool = False,
    ) -> DataFrame:
        """Allocate one month, overwrite its economics partition, and return the stored rows.

        A month with no financials is stored empty, replacing any rows from an earlier close.
        """
        self.has_financials(month, strict)
        return self._close([month], policy, {})

    def store_all_months(self, policy: AllocationPolicy = STANDARD_POLICY) -> DataFrame:
        """Allocate every month that has financials, and overwrite the stored economics.

        Carrier-months with flights but no financials are written to ``unallocated_months``.
        """
        self.ensure(*BASE_FACTS)
        months = self.months or self.versions.months()
        economics = self._close(
            months, policy, {"unallocated_months": dict.fromkeys(months, {})}
        )
        unallocated = self.close.table("unallocated_months").read()
        log_findings(
            unallocated, "flown carrier-months left out for lack of financials"
        )
        return economics

    def _close(
        self, months: Sequence[str], policy: AllocationPolicy, orders: BuildRequests
    ) -> DataFrame:
        settings_by_month = dict.fromkeys(months, {"policy": asdict(policy)})
        self.close.update(months, {"economics": settings_by_month, **orders}, redo=True)
        if policy != self._latest_policy():
            with committing(self.warehouse.folder) as commit:
                commit.note(_LATEST_POLICY_FILE, json.dumps(asdict(policy)))
        return self.close.read("economics", months=months)[0]

    def _latest_policy(self) -> AllocationPolicy:
        policy_json = read_committed_metadata(
            self.warehouse.folder, _LATEST_POLICY_FILE
        )
        return (
            AllocationPolicy(**json.loads(policy_json))
            if policy_json
            else STANDARD_POLICY
        )

    def _due(
        self, names: Iterable[str], stored_only: bool = False
    ) -> dict[str, _MonthSelection]:
        """Return the months to build for the segments and for each named downstream fact."""
        versions, selections, pending_segment_months = self.versions, {}, set()
        required_months = self.months or versions.months()

        def needs_build(name: str, month: str) -> bool:
            stamp = versions.of(name, month)
            if not stamp:
                return not stored_only
            withdrawn = self.inputs.withdrawn_from(_FEEDS_BY_FACT[name], month)
            withdrawals_changed = (
                stamp.settings.get("withdrawn", withdrawn) != withdrawn
            )
            return (
                withdrawals_changed
                or month in pending_segment_months
                or versions.is_stale(name, month)
            )

        for name in (name for name in BASE_FACTS if name in {"segments", *names}):
            pending = {month for month in required_months if needs_build(name, month)}
            pending.update(*map(months_of_quarter, pending - {OTHER_MONTHS}))
            if OTHER_MONTHS in pending:
                selections[name] = _MonthSelection(
                    kept=[month for month in required_months if month not in pending]
                )
            elif pending:
                selections[name] = _MonthSelection(sorted(pending))
            if name == "segments":
                pending_segment_months = pending
        return selections

    def _inputs_as_before(self) -> Inputs:
        """Return the inputs with any explicit cost unit from the last financials build applied."""
        stamps = self.versions.stamps.get("financials", {}).values()
        stored_unit = next(
            filter(None, (stamp.settings.get("cost_unit") for stamp in stamps)), None
        )
        return (
            self.inputs.changed(cost_unit=stored_unit) if stored_unit else self.inputs
        )

    def _build(self, inputs: Inputs, selections: Mapping[str, _MonthSelection]) -> None:
        """Stage the facts, audit their feeds, and only then commit them (write-audit-publish)."""
        if missing_paths := inputs.absent(
            [feed for name in selections for feed in _FEEDS_BY_FACT[name]]
        ):
            raise StaleDataError(
                f"The {' and '.join(selections)} in {self.warehouse.folder.path} are missing or out of "
                f"date, and cannot be built without {', '.join(missing_paths)}"
            )
        inputs_by_fact = {
            name: inputs.changed(months=selection.months)
            for name, selection in selections.items()
        }
        with revising(self.warehouse.folder) as revision:

            def stage(name: str, rows: DataFrame) -> None:
                settings = inputs_by_fact[name].provenance(_FEEDS_BY_FACT[name])
                stage_fact(
                    revision,
                    self.warehouse,
                    name,
                    rows,
                    settings,
                    **asdict(selections[name]),
                )

            def read_segments_for(name: str) -> DataFrame:
                segments = revision.rows(self.warehouse.segments)
                months = selections[name].months
                return (
                    segments.filter(F.col("month").isin(*months))
                    if months
                    else segments
                )

            def finalize_fares(totals: DataFrame) -> None:
                fares = build_fares(
                    totals.filter(is_valid_period("quarter")),
                    read_segments_for("fares"),
                )
                audit = partial(inputs.audit_periods, feeds.TICKETS, totals)
                run_concurrently(self.spark, partial(stage, "fares", fares), audit)

            def finalize_financials(filings: DataFrame) -> None:
                stage(
                    "financials",
                    build_financials(filings, read_segments_for("financials")),
                )

            aggregators = {
                "fares": lambda source: materialize(
                    aggregate_quarterly_tickets(source.tickets(any_period=True))
                ),
                "segments": lambda source: stage(
                    "segments", build_segments(source.traffic())
                ),
                "financials": lambda source: materialize(
                    combine_filings(source.fuel(), source.costs())
                ),
            }
            finalizers = {"fares": finalize_fares, "financials": finalize_financials}
            names = [name for name in aggregators if name in selections]
            feeds_to_audit = [
                feed
                for name in names
                if name != "fares"
                for feed in _FEEDS_BY_FACT[name]
            ]
            aggregates = run_concurrently(
                self.spark,
                *(partial(aggregators[name], inputs_by_fact[name]) for name in names),
                *(partial(inputs.audit_periods, feed) for feed in feeds_to_audit),
            )
            to_finalize = [
                (name, df) for name, df in zip(names, aggregates) if name in finalizers
            ]
            run_concurrently(
                self.spark, *(partial(finalizers[name], df) for name, df in to_finalize)
            )

    def _read(self, name: str) -> DataFrame:
        self.ensure(name)
        return getattr(self.warehouse, name).read()


def stage_fact(
    revision: Revision,
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    settings: Callable[[str], Settings] = lambda month: {},
    months: Sequence[str] | None = None,
    kept: Sequence[str] = (),
) -> None:
    """Stage ``rows`` as the next version of a base fact. Segments must be staged first."""
    table = getattr(warehouse, name)
    upstream_tables = [] if name == "segments" else [warehouse.segments]
    loaded_months = revision.load(
        table, rows, upstream_tables, settings, months, kept, name in SUMMARY_TABLES
    )
    years = sorted({split_month(month)[0] for month in loaded_months})
    log.info("Stored %d %s rows for the years %s", table.rows_written, name, years)


def open_stored_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    carrier: str | None = None,
    *,
    strict: bool = False,
    cost_unit: float | None = None,
    month: str | None = None,
    received: Column | None = None,
    withdrawals: Withdrawals | None = None,
) -> StoredFacts:
    """Open the stored facts for one or all carriers, sourced from the raw tables in ``data_dir``.

    Rows withdrawn from the warehouse are filtered out of the inputs. If ``month`` is given, only
    its quarter is built, and only when needed. Callers that have already read the warehouse's
    ``withdrawals`` can pass them in.
    """
    warehouse = Warehouse(spark, warehouse_dir, carrier)
    months = months_of_quarter(month) if month else None
    inputs = RawTables(
        spark,
        data_dir,
        carrier,
        warehouse=warehouse,
        strict=strict,
        cost_unit=cost_unit,
        received=received,
        months=months,
        withdrawals=withdrawals or Withdrawals.read(warehouse.root),
    )
    return StoredFacts(inputs, warehouse, months)


def open_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    carrier: str | None = None,
) -> Facts:
    """Open the facts for a report, from the warehouse if given, otherwise from the raw tables.

    Covers all carriers unless ``carrier`` is set. If all-carrier facts are neither stored nor
    available from ``data_dir`` (e.g. after a close from CSV files), use the only stored carrier.
    """
    if not warehouse_dir:
        return Facts(RawTables(spark, data_dir, carrier))
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier)
    is_stored = facts.versions.of("segments", OTHER_MONTHS)
    if carrier or is_stored or feeds.TRAFFIC.is_in(spark, data_dir):
        return facts
    stored_carriers = list_stored_carriers(spark, warehouse_dir)
    if len(stored_carriers) != 1:
        raise ArgumentError(
            f"{data_dir} has no raw tables. Name a closed carrier out of {stored_carriers}."
        )
    return open_stored_facts(spark, data_dir, warehouse_dir, stored_carriers[0])
