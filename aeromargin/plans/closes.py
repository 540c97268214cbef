"""Definitions and incremental refresh of the tables derived from the facts.

Each table is computed from its sources independently per carrier-month. When a fact changes, only
the affected carrier-months are reallocated and refreshed in the stored reports. The economics and
the reports are published in one commit, so they are always consistent.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromargin import schemas
from aeromargin.operators.allocation import allocate
from aeromargin.operators.rankings import monthly_rankings
from aeromargin.operators.scenarios import shock_fuel, shock_load_factor
from aeromargin.operators.stage_length import monthly_curves, with_stage_length
from aeromargin.plans import BASELINE, SHOCKED
from aeromargin.policy import AllocationPolicy
from aeromargin.schemas import (
    BIGINT,
    BOOLEAN,
    CARRIER_MONTH,
    DOUBLE,
    INT,
    STRING,
    build_schema,
)
from aeromargin.session import run_concurrently
from aeromargin.sources.tables import Table
from aeromargin.sources.versions import (
    Revision,
    Settings,
    Versions,
    RefreshPlan,
    revising,
)
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BASE_FACTS = ("segments", "financials", "fares")

# Requested build settings, keyed by table name and then by month.
BuildRequests = Mapping[str, Mapping[str, Settings]]


@dataclass(frozen=True)
class DerivedTableSpec:
    """Derived table definition. ``build`` takes one DataFrame per source, then a month's settings."""

    schema: StructType
    sources: tuple[str, ...]
    build: Callable[..., DataFrame]


def _build_economics(segments: DataFrame, *facts: DataFrame, policy: dict) -> DataFrame:
    """Allocate route economics, including ``bin_no`` for the stage length curves.

    The bin is computed here because the fare join already co-locates each market's fleets.
    """
    return allocate(
        with_stage_length(segments), *facts, AllocationPolicy(**policy), ["bin_no"]
    )


def _build_scenario_economics(
    segments: DataFrame,
    financials: DataFrame,
    fares: DataFrame,
    policy: dict,
    pct: float | None,
) -> DataFrame:
    shocked_financials = shock_fuel(financials, None, pct or 0)
    routes = allocate(segments, shocked_financials, fares, AllocationPolicy(**policy))
    return routes.withColumn("scenario", F.lit(BASELINE if pct is None else SHOCKED))


def _find_unallocated_months(segments: DataFrame, financials: DataFrame) -> DataFrame:
    segment_counts = segments.groupBy(CARRIER_MONTH).agg(F.expr("count(*) AS segments"))
    return segment_counts.join(financials, CARRIER_MONTH, "left_anti")


_CARRIER_MONTH_SCHEMA = build_schema(carrier=STRING, month=STRING)
_ROUTE_FIELDS = dict.fromkeys(schemas.ROUTE, STRING)
_UNIT_METRIC_FIELDS = {"rasm": DOUBLE, "casm": DOUBLE}
_LOAD_FACTOR_SHOCK_FIELDS = dict.fromkeys(
    ["load_factor", "rpms", "revenue", "rasm", "total_cost", "margin"], DOUBLE
)

_TABLES_FROM_FACTS = {
    "economics": DerivedTableSpec(
        build_schema(schemas.PRICED_ECONOMICS, bin_no=INT), BASE_FACTS, _build_economics
    ),
    "scenario_economics": DerivedTableSpec(
        build_schema(schemas.ECONOMICS, scenario=STRING),
        BASE_FACTS,
        _build_scenario_economics,
    ),
    "unallocated_months": DerivedTableSpec(
        build_schema(_CARRIER_MONTH_SCHEMA, segments=BIGINT),
        ("segments", "financials"),
        _find_unallocated_months,
    ),
}
_TABLES_FROM_ECONOMICS = {
    "route_rankings": DerivedTableSpec(
        build_schema(
            _CARRIER_MONTH_SCHEMA,
            report=STRING,
            place=INT,
            **_ROUTE_FIELDS,
            **_UNIT_METRIC_FIELDS,
            margin=DOUBLE,
        ),
        ("economics",),
        monthly_rankings,
    ),
    "load_factor_shocks": DerivedTableSpec(
        build_schema(
            _CARRIER_MONTH_SCHEMA,
            **_ROUTE_FIELDS,
            lf_points=INT,
            **_LOAD_FACTOR_SHOCK_FIELDS,
        ),
        ("economics",),
        shock_load_factor,
    ),
    "stage_length_curves": DerivedTableSpec(
        build_schema(
            _CARRIER_MONTH_SCHEMA,
            bin_no=INT,
            stage_bin=STRING,
            asm_m=DOUBLE,
            **_UNIT_METRIC_FIELDS,
            routes=BIGINT,
        ),
        ("economics",),
        monthly_curves,
    ),
}
_DERIVED_TABLES = _TABLES_FROM_FACTS | _TABLES_FROM_ECONOMICS

# Tables with few rows per carrier-month, repartitioned to avoid small files. The others have market
# or route grain, and shuffling those by month would move more bytes than their files contain.
SUMMARY_TABLES = ("financials", "unallocated_months", "stage_length_curves")

_FACT_VERSION_FIELDS = {f"{fact}_version": INT for fact in BASE_FACTS}
_HISTORY_SCHEMA = build_schema(
    _CARRIER_MONTH_SCHEMA,
    close_no=INT,
    **_FACT_VERSION_FIELDS,
    has_financials=BOOLEAN,
    run=INT,
)


class CloseStore:
    """Manages the stored economics and reports for one warehouse scope.

    Attributes:
        history: audit table with one row per close of a carrier-month, including the version of
            each fact used. ``close_no`` is the sequence number of the close for that month.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.history = warehouse.table("closes", _HISTORY_SCHEMA, ["run"])

    def table(self, name: str) -> Table:
        """Return a fact table or derived table by name."""
        if name in BASE_FACTS:
            return getattr(self.warehouse, name)
        return self.warehouse.table(name, _DERIVED_TABLES[name].schema, ["month"])

    def update(
        self,
        months: Sequence[str] | None = None,
        orders: BuildRequests | None = None,
        redo: bool = False,
    ) -> Versions:
        """Run the build requests in ``orders`` and refresh the stored ``months`` (default: all).

        Existing partitions keep their settings unless a request overrides them. Requests that are
        already up to date are rebuilt only if ``redo`` is set. Returns the resulting versions.
        """
        warehouse_folder = self.warehouse.folder
        orders = orders or {}
        settings_by_table = {}
        versions = Versions.read(warehouse_folder)
        for name in _DERIVED_TABLES:
            version_stamps = {
                month: versions.of(name, month) for month in months or versions.months()
            }
            stored_settings = {
                month: stamp.settings
                for month, stamp in version_stamps.items()
                if stamp
            }
            settings_by_table[name] = {**stored_settings, **orders.get(name, {})}
        forced_tables = set(orders) if redo else set()

        def get_tables_to_refresh(
            names: Iterable[str], snapshot: Versions
        ) -> list[str]:
            return [
                name
                for name in names
                if name in forced_tables
                or any(snapshot.due(name, settings_by_table[name]))
            ]

        if not get_tables_to_refresh(_DERIVED_TABLES, versions):
            return versions
        with revising(warehouse_folder) as revision:

            def refresh_table(name: str) -> None:
                self._make(
                    revision, name, settings_by_table[name], name in forced_tables
                )

            for layer in (_TABLES_FROM_FACTS, _TABLES_FROM_ECONOMICS):
                names = get_tables_to_refresh(layer, revision.versions)
                run_concurrently(
                    warehouse_folder.spark,
                    *(partial(refresh_table, name) for name in names),
                )
        return revision.versions

    def read(self, *names: str, months: Sequence[str] | None = None) -> list[DataFrame]:
        """Refresh and read the named tables as a consistent snapshot, retrying on concurrent commits.

        A DataFrame's file listing is fixed when it is created. If a later commit replaces one of
        those files, the read fails rather than mixing old and new rows.
        """
        month_filter = F.col("month").isin(*months) if months else F.lit(True)
        # The warehouse's economics view omits the stage bins, which only the curves need.
        views = [
            self.warehouse.economics if n == "economics" else self.table(n)
            for n in names
        ]
        while True:
            versions = self.update(months)
            tables = [view.read().filter(month_filter) for view in views]
            if Versions.read(self.warehouse.folder) == versions:
                return tables

    def _make(
        self,
        revision: Revision,
        name: str,
        settings_by_month: Mapping[str, Settings],
        redo: bool,
    ) -> None:
        table = self.table(name)
        spec = _DERIVED_TABLES[name]
        sources = [self.table(source) for source in spec.sources]
        plan = revision.plan(table, sources, settings_by_month, redo)
        should_repartition = name in SUMMARY_TABLES
        tasks = [
            partial(
                revision.derive,
                table,
                sources,
                settings_by_month,
                plan,
                spec.build,
                should_repartition,
            )
        ]
        if name == "economics":
            close_no = revision.versions.next_version(name, plan.months)
            tasks.append(partial(self._record, revision, plan, close_no))
        run_concurrently(table.folder.spark, *tasks)
        log.info("Stored %d %s rows", table.rows_written, name)
        if plan.partly:
            log.info(
                "Of %s, only the stale carriers' %s were made anew", plan.partly, name
            )

    def _record(self, revision: Revision, plan: RefreshPlan, close_no: Column) -> None:
        """Append the carrier-months closed by ``plan`` to the history table."""
        financials = plan.of(revision.rows(self.warehouse.financials))
        closed_months = financials.selectExpr(*CARRIER_MONTH, "true AS has_financials")
        if plan.partly:
            combined = closed_months.unionByName(
                plan.stale.withColumn("has_financials", F.lit(False))
            )
            closed_months = (
                combined.groupBy(CARRIER_MONTH)
                .agg(F.max("has_financials"))
                .toDF(*combined.columns)
            )
        for fact, column in zip(BASE_FACTS, _FACT_VERSION_FIELDS):
            changes = revision.changes(self.table(fact))
            if changes is None:
                closed_months = closed_months.withColumn(column, F.lit(1))
            else:
                latest_versions = changes.groupBy(CARRIER_MONTH).agg(
                    F.max("version").alias(column)
                )
                closed_months = closed_months.join(
                    latest_versions, CARRIER_MONTH, "left"
                ).na.fill(1)
        audit_columns = {
            "close_no": close_no,
            "run": F.lit(len(self.history.partitions()) + 1),
        }
        self.history.replace_partitions(
            closed_months.withColumns(audit_columns), commit=revision.commit
        )
