"""Per-month versioning, lineage and change tracking for incremental table refreshes.

Each month of a table has a version record, and all records for a warehouse scope are stored in one
small file, so staleness checks need no Spark job. The table ``<name>_changes`` logs which carriers
changed in each version of a month, and only those carriers are recomputed downstream.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import StaleDataError
from aeromargin.operators.differences import find_changed_groups
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.schemas import CARRIER_MONTH, INT, SEGMENT_KEY, STRING, build_schema
from aeromargin.sources.commits import Commit, read_committed_metadata, committing
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table

# Fallback key for months without their own version record. It has no rows.
OTHER_MONTHS = "other"

_VERSIONS_FILE = "versions.json"
_CHANGE_LOG_SCHEMA = build_schema(carrier=STRING, month=STRING, version=INT)

Settings = Mapping[str, object]


@dataclass(frozen=True)
class MonthVersion:
    """The version record for one month of a table.

    Attributes:
        version: starts at 1 and is incremented whenever any of the month's rows change.
        whole_at: the version of the last full refresh (all carriers), which has no change log.
        rests_on: the version of the same month in each source table at build time.
        settings: all other build parameters, as JSON values.
    """

    version: int
    whole_at: int
    rests_on: Mapping[str, int]
    settings: Settings


@dataclass(frozen=True)
class Versions:
    """A snapshot of one scope's version records as of a commit, keyed by table and month."""

    stamps: dict[str, dict[str, MonthVersion]]

    @classmethod
    def read(cls, home: Folder) -> "Versions":
        """Read the latest committed version records."""
        records = json.loads(read_committed_metadata(home, _VERSIONS_FILE) or "{}")
        for months in records.values():
            months.update(
                {month: MonthVersion(**fields) for month, fields in months.items()}
            )
        return cls(records)

    def of(self, table: str, month: str) -> MonthVersion | None:
        """Return a month's version record, or ``None`` if the month has not been built."""
        months = self.stamps.get(table, {})
        return months.get(month) or months.get(OTHER_MONTHS)

    def months(self) -> list[str]:
        """List the months tracked for any table, plus ``OTHER_MONTHS``."""
        return sorted({OTHER_MONTHS}.union(*self.stamps.values()))

    def is_stale(self, table: str, month: str) -> bool:
        """Return whether any source has changed since the month was built."""
        source_versions = self.of(table, month).rests_on
        return any(
            self.of(source, month).version != source_versions[source]
            for source in source_versions
        )

    def due(
        self, table: str, settings_by_month: Mapping[str, Settings]
    ) -> tuple[list[str], list[str]]:
        """Return the requested months that need a full refresh and an incremental refresh."""
        full_months, incremental_months = [], []
        for month, settings in settings_by_month.items():
            record = self.of(table, month)
            if not record or _serialize_settings(
                record.settings
            ) != _serialize_settings(settings):
                full_months.append(month)
            elif any(
                self.of(name, month).whole_at > version
                for name, version in record.rests_on.items()
            ):
                full_months.append(month)
            elif self.is_stale(table, month):
                incremental_months.append(month)
        return full_months, incremental_months

    def next_version(self, table: str, months: Collection[str]) -> Column:
        """Build a column that maps each row's ``month`` to its next version number."""
        records = {month: self.of(table, month) for month in months}
        return _lookup_by_month(
            {
                month: record.version + 1 if record else 1
                for month, record in records.items()
            }
        )


@dataclass(frozen=True)
class RefreshPlan:
    """The months to refresh fully (``whole``) or only for the ``stale`` carriers (``partly``)."""

    whole: Sequence[str]
    partly: Sequence[str]
    stale: DataFrame | None

    @property
    def months(self) -> list[str]:
        """All months to refresh, fully or incrementally."""
        return [*self.whole, *self.partly]

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows covered by the plan, pruning all other months."""
        full_df = df.filter(_month_filter(self.whole))
        if not self.partly:
            return full_df
        incremental_df = df.filter(_month_filter(self.partly)).join(
            self.stale, CARRIER_MONTH, "left_semi"
        )
        return full_df.unionByName(incremental_df)


class Revision:
    """A transaction over month-partitioned tables. Later steps see earlier staged writes."""

    def __init__(self, commit: Commit):
        self.commit = commit
        self.versions = Versions.read(commit.home)
        self._staged: dict[str, tuple[Table, Sequence[str] | None]] = {}

    def rows(self, table: Table) -> DataFrame:
        """Read a table with this revision's staged changes applied."""
        if table.name not in self._staged:
            return table.read()
        staged, months = self._staged[table.name]
        if months is None or not table.is_complete():
            return staged.read()
        return staged.read().union(table.read().filter(~_month_filter(months)))

    def changes(self, table: Table) -> DataFrame | None:
        """Return the change log (``carrier``, ``month``, ``version``), or ``None`` if absent."""
        change_log = _get_change_log_table(table)
        return (
            self.rows(change_log)
            if change_log.name in self._staged or change_log.is_complete()
            else None
        )

    def load(
        self,
        table: Table,
        df: DataFrame,
        sources: Sequence[Table] = (),
        settings: Callable[[str], Settings] = lambda month: {},
        months: Sequence[str] | None = None,
        excluded_months: Collection[str] = (),
        regroup: bool = True,
    ) -> list[str]:
        """Overwrite ``months`` (by default, all but ``excluded_months``) with external data.

        The new rows are compared with the existing rows, and only changed months get a new version.
        Returns the months that have rows. For ``regroup``, see :meth:`Table.stage`.
        """
        if months or excluded_months:
            df = df.filter(
                _month_filter(months) if months else ~_month_filter(excluded_months)
            )
        key_cols = _get_key_columns(table)
        staged = table.stage(self.commit, df, regroup, key_cols)
        loaded_months = _list_months(staged)
        known_months = {*loaded_months, *_list_months(table), *self.versions.months()}
        target_months = months or sorted(known_months.difference(excluded_months))
        built_months = [
            month for month in target_months if self.versions.of(table.name, month)
        ]
        changed_months = []
        if built_months:
            old_df, new_df = (
                side.read().filter(_month_filter(built_months))
                for side in (table, staged)
            )
            changed_months = self._log(
                table,
                find_changed_groups(old_df, new_df, key_cols, CARRIER_MONTH),
                built_months,
            )
        self._publish(
            table, staged, target_months if months or excluded_months else None
        )
        self._stamp(
            table,
            sources,
            {month: settings(month) for month in target_months},
            changed_months,
        )
        return loaded_months

    def plan(
        self,
        table: Table,
        sources: Sequence[Table],
        settings_by_month: Mapping[str, Settings],
        force: bool,
    ) -> RefreshPlan:
        """Plan a refresh of the requested months. With ``force``, all are fully refreshed."""
        full_months, incremental_months = (
            (list(settings_by_month), [])
            if force
            else self.versions.due(table.name, settings_by_month)
        )
        if not incremental_months:
            return RefreshPlan(full_months, incremental_months, None)
        records = {
            month: self.versions.of(table.name, month) for month in incremental_months
        }
        change_dfs = []
        for source in sources:
            source_versions = {
                month: record.rests_on[source.name] for month, record in records.items()
            }
            if (log_df := self.changes(source)) is not None:
                change_dfs.append(
                    log_df.filter(
                        F.col("version") > _lookup_by_month(source_versions)
                    ).select(CARRIER_MONTH)
                )
        return RefreshPlan(
            full_months,
            incremental_months,
            broadcast_if_small(reduce(DataFrame.union, change_dfs).distinct()),
        )

    def derive(
        self,
        table: Table,
        sources: Sequence[Table],
        settings_by_month: Mapping[str, Settings],
        plan: RefreshPlan,
        build: Callable[..., DataFrame],
        regroup: bool = True,
    ) -> None:
        """Execute ``plan`` using ``build(*source_dfs, **settings)``, leaving other rows unchanged.

        The output for a carrier-month must depend only on that carrier-month's input rows.
        """
        months_by_settings = defaultdict(list)
        for month in plan.months:
            months_by_settings[_serialize_settings(settings_by_month[month])].append(
                month
            )
        source_dfs = [plan.of(self.rows(source)) for source in sources]
        output_dfs = [
            build(
                *(df.filter(_month_filter(months)) for df in source_dfs),
                **json.loads(settings),
            )
            for settings, months in months_by_settings.items()
        ]
        if plan.partly:
            existing_df = table.read().filter(_month_filter(plan.partly))
            output_dfs.append(existing_df.join(plan.stale, CARRIER_MONTH, "left_anti"))
            self._log(table, plan.stale, plan.partly)
        result_df = reduce(
            DataFrame.union, (df.select(table.schema.names) for df in output_dfs)
        )
        staged = table.stage(
            self.commit,
            result_df,
            regroup and len(plan.months) > 1,
            _get_key_columns(table),
        )
        self._publish(table, staged, plan.months)
        applied_settings = {month: settings_by_month[month] for month in plan.months}
        self._stamp(table, sources, applied_settings, plan.months, plan.whole)

    def _log(
        self, table: Table, keys_df: DataFrame, months: Sequence[str]
    ) -> list[str]:
        """Log the carrier-months in ``keys_df`` under their next version and return the months."""
        version = self.versions.next_version(table.name, months)
        change_log = _get_change_log_table(table)
        entries_df = keys_df.select(CARRIER_MONTH).distinct()
        staged = change_log.stage(
            self.commit, entries_df.withColumn("version", version)
        )
        change_log.publish(self.commit, staged.partitions())
        self._staged[change_log.name] = staged, []
        return _list_months(staged)

    def _publish(
        self, table: Table, staged: Table, months: Sequence[str] | None
    ) -> None:
        self._staged[table.name] = staged, months
        table.publish(self.commit, months and [f"month={month}" for month in months])

    def _stamp(
        self,
        table: Table,
        sources: Sequence[Table],
        settings_by_month: Mapping[str, Settings],
        changed_months: Collection[str],
        full_months: Collection[str] = (),
    ) -> None:
        records = dict(self.versions.stamps.get(table.name, {}))
        for month, settings in settings_by_month.items():
            previous = self.versions.of(table.name, month)
            version = previous.version + (month in changed_months) if previous else 1
            last_full_version = (
                previous.whole_at if previous and month not in full_months else version
            )
            source_versions = {
                source.name: self.versions.of(source.name, month).version
                for source in sources
            }
            records[month] = MonthVersion(
                version,
                last_full_version,
                source_versions,
                json.loads(_serialize_settings(settings)),
            )
        self.versions.stamps[table.name] = records


@contextmanager
def revising(home: Folder) -> Iterator[Revision]:
    """Yield a revision whose tables, change logs and versions are committed together on success.

    Raises ``StaleDataError`` if another revision was committed in the meantime, to avoid
    overwriting its version records.
    """
    with committing(home) as commit:
        revision = Revision(commit)
        initial_versions = deepcopy(revision.versions)
        yield revision
        if Versions.read(home) != initial_versions:
            raise StaleDataError(
                f"Another job has changed {home.path}. Run this one again."
            )
        commit.note(
            _VERSIONS_FILE, json.dumps(revision.versions.stamps, default=asdict)
        )


def _get_change_log_table(table: Table) -> Table:
    return Table(
        table.parent, f"{table.name}_changes", _CHANGE_LOG_SCHEMA, ["month", "version"]
    )


def _get_key_columns(table: Table) -> list[str]:
    return [name for name in SEGMENT_KEY if name in table.schema.names]


def _list_months(table: Table) -> list[str]:
    return sorted(
        {path.split("/")[0].removeprefix("month=") for path in table.partitions()}
    )


def _month_filter(months: Collection[str]) -> Column:
    return F.col("month").isin(list(months))


def _lookup_by_month(values_by_month: Mapping[str, int]) -> Column:
    lookup = F.map_from_arrays(
        F.lit(list(values_by_month)), F.lit(list(values_by_month.values()))
    )
    return F.try_element_at(lookup, "month")


def _serialize_settings(settings: Settings) -> str:
    return json.dumps(settings, sort_keys=True)
