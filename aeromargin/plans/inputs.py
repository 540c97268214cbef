"""Sources of cleaned input rows for a run: the four raw tables, or delivered CSV files."""

import hashlib
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import DataQualityError
from aeromargin.functions.periods import is_valid_period, split_month
from aeromargin.operators import conform
from aeromargin.operators.extracts import loads
from aeromargin.operators.extracts.lines import Extracts
from aeromargin.operators.extracts.vocabulary import FEED_FIELDS, STANDARD_VOCABULARY
from aeromargin.operators.financials import detect_unit
from aeromargin.session import get_conf_bytes
from aeromargin.sources import feeds
from aeromargin.sources.csv_folder import read_csv_folder
from aeromargin.sources.folders import Folder
from aeromargin.sources.landing import LandingTable
from aeromargin.sources.warehouse import Warehouse
from aeromargin.sources.withdrawn import Withdrawals

log = logging.getLogger(__name__)


class Inputs(ABC):
    """Cleaned rows from the four feeds, in the schemas produced by ``operators.conform``.

    The default implementations suit sources that are already validated and cannot be replayed.
    """

    spark: SparkSession

    @abstractmethod
    def traffic(self) -> DataFrame:
        """Return the cleaned traffic rows."""

    @abstractmethod
    def fuel(self) -> DataFrame:
        """Return the cleaned fuel rows."""

    @abstractmethod
    def costs(self) -> DataFrame:
        """Return the cleaned cost rows, in dollars."""

    @abstractmethod
    def tickets(self, any_period: bool = False) -> DataFrame:
        """Return the cleaned ticket rows. ``any_period`` retains invalid periods for auditing."""

    def changed(self, **options) -> "Inputs":
        """Return this source with options such as ``months`` overridden, if it supports them."""
        return self

    def absent(self, source_feeds: Sequence[feeds.Feed]) -> list[str]:
        """Return the paths of any missing feeds."""
        return []

    def state(self, source_feeds: Sequence[feeds.Feed]) -> str | None:
        """Return a fingerprint that changes whenever the feeds' rows may have changed."""
        return None

    def withdrawn_from(
        self, source_feeds: Sequence[feeds.Feed], month: str
    ) -> list[str]:
        """Return the withdrawals that affect the feeds' data for a month."""
        return []

    def provenance(
        self, source_feeds: Sequence[feeds.Feed]
    ) -> Callable[[str], Mapping[str, object]]:
        """Return a function giving the lineage to record per month for a fact built now."""
        return lambda month: {}

    def audit_periods(
        self, feed: feeds.Feed, ticket_totals: DataFrame | None = None
    ) -> None:
        """Report the feed's rows with an impossible period, and stop a strict run on them."""


@dataclass(frozen=True)
class RawTables(Inputs):
    """Cleaned rows from the raw tables in ``data_dir``. Tables are opened lazily.

    Attributes:
        carrier: filter to this carrier.
        warehouse: holds any landing tables for single-carrier reads, and the audit tables
            ``impossible_periods_<feed>``, which count the dropped rows per invalid period.
        strict: fail if an audit finds rows with an invalid period.
        cost_unit: multiplier that converts filed costs to dollars; detected if not given.
        received: a predicate on ``received_at``; other rows are treated as not yet delivered.
        months: read traffic and tickets only for the quarters containing these months, since
            their economics do not depend on other quarters.
        replaced: raw DataFrames that override the source tables, keyed by table name.
        withdrawals: rows to exclude.
    """

    spark: SparkSession
    data_dir: str
    carrier: str | None = None
    warehouse: Warehouse | None = None
    strict: bool = False
    cost_unit: float | None = None
    received: Column | None = None
    months: Sequence[str] | None = None
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    withdrawals: Withdrawals = Withdrawals()

    def traffic(self) -> DataFrame:
        raw = self._read(feeds.TRAFFIC, self.carrier, self._in_quarters(feeds.TRAFFIC))
        return conform.kept_traffic(raw, self.carrier)

    def fuel(self) -> DataFrame:
        return conform.kept_fuel(self._read(feeds.FUEL, self.carrier), self.carrier)

    def costs(self) -> DataFrame:
        if self.warehouse:
            for bucket, columns in conform.BUCKET_COLUMNS.items():
                log.info("%s costs come from %s", bucket.name, ", ".join(columns))
        # Cost unit detection uses the rows of all carriers.
        raw = self._read(feeds.COSTS, self.carrier if self.cost_unit else None)
        unit = self.cost_unit or detect_unit(raw).select("unit").scalar()
        return conform.clean_costs(raw, unit, self.carrier)

    def tickets(self, any_period: bool = False) -> DataFrame:
        period_filter = self._in_quarters(feeds.TICKETS)
        if any_period:
            period_filter |= ~is_valid_period("quarter")
        raw = self._read(feeds.TICKETS, self.carrier, period_filter)
        return conform.kept_tickets(raw, self.carrier, any_period)

    def changed(self, **options) -> "RawTables":
        return replace(self, **options)

    def absent(self, source_feeds: Sequence[feeds.Feed]) -> list[str]:
        missing_feeds = (
            feed for feed in source_feeds if not feed.is_in(self.spark, self.data_dir)
        )
        return [feed.path(self.data_dir) for feed in missing_feeds]

    def state(self, source_feeds: Sequence[feeds.Feed]) -> str:
        fingerprints = [
            Folder(self.spark, feed.path(self.data_dir)).fingerprint()
            for feed in source_feeds
        ]
        return hashlib.blake2b(
            f"{fingerprints} {self.received}".encode(), digest_size=12
        ).hexdigest()

    def withdrawn_from(
        self, source_feeds: Sequence[feeds.Feed], month: str
    ) -> list[str]:
        return self.withdrawals.bearing_on(source_feeds, self.carrier, month)

    def provenance(
        self, source_feeds: Sequence[feeds.Feed]
    ) -> Callable[[str], Mapping[str, object]]:
        common_settings = {
            "state": self.state(source_feeds),
            "cost_unit": self.cost_unit,
        }
        return lambda month: {
            **common_settings,
            "withdrawn": self.withdrawn_from(source_feeds, month),
        }

    def audit_periods(
        self, feed: feeds.Feed, ticket_totals: DataFrame | None = None
    ) -> None:
        """Count and report the feed's rows with an invalid period.

        Tickets are by far the largest feed, so they are audited from ``ticket_totals``, which
        must include invalid periods.
        """
        if ticket_totals is None:
            is_invalid = ~is_valid_period(feed.period_column)
            df = self._read(feed, self.carrier, is_invalid)
            count_expr = "count(*) AS count"
        else:
            df = ticket_totals
            count_expr = "sum(tickets) AS count"
        counts = (
            conform.find_invalid_periods(df, self.carrier)
            .groupBy("period")
            .agg(F.expr(count_expr))
        )
        warehouse = self.warehouse or Warehouse(self.spark)
        table = warehouse.table(f"impossible_periods_{feed.name}", counts.schema)
        observation = Observation()
        table.overwrite(
            counts.observe(observation, F.sum("count"), F.max_by("period", "count"))
        )
        total, most_common_period = observation.get.values()
        if not total:
            return
        message = (
            f"{feed.name} has {total} rows with an impossible period, most often {most_common_period}. "
            f"All such periods are in {table.folder.path}"
        )
        if self.strict:
            raise DataQualityError(message)
        log.warning(message)

    def _read(
        self, feed: feeds.Feed, carrier: str | None, period_filter: Column | None = None
    ) -> DataFrame:
        """Read the raw rows matching ``period_filter`` for ``carrier``, and possibly for others."""
        landing = (
            self.warehouse
            and carrier
            and LandingTable(self.warehouse.root, self.data_dir, feed)
        )
        if feed.name in self.replaced:
            raw = self.replaced[feed.name]
        elif landing and landing.is_current():
            raw = landing.rows_of(carrier)
        else:
            raw = feed.read(self.spark, self.data_dir)
        for condition in (self.received, period_filter):
            if condition is not None:
                raw = raw.filter(condition)
        return self.withdrawals.remaining(feed, raw)

    def _in_quarters(self, feed: feeds.Feed) -> Column:
        """Build a quarter filter on the raw columns so it is pushed down to the Parquet scan."""
        if self.months is None:
            return F.lit(True)
        predicates = []
        for year, months in groupby(
            sorted(map(split_month, self.months)), lambda year_month: year_month[0]
        ):
            quarters = sorted({(month + 2) // 3 for _, month in months})
            if feed.period_column == "quarter":
                period_filter = F.col("quarter").isin(quarters)
            else:
                period_filter = F.col("month").isin(
                    [3 * q - offset for q in quarters for offset in (2, 1, 0)]
                )
            predicates.append((F.col("year") == year) & period_filter)
        return reduce(or_, predicates, F.lit(False))


@dataclass(frozen=True)
class DeliveredFiles(Inputs):
    """Cleaned rows from delivered CSV files. ``typed`` maps a feed name to its accepted rows."""

    spark: SparkSession
    typed: Callable[[str], DataFrame]
    carrier: str | None = None

    @classmethod
    def of(cls, extracts: Extracts, carrier: str | None = None) -> "DeliveredFiles":
        """Create inputs from validated extract files."""
        lines = extracts.lines
        return cls(
            lines.sparkSession, lambda feed: loads.LINE_PARSERS[feed](lines), carrier
        )

    def traffic(self) -> DataFrame:
        return conform.kept_traffic(self.typed("traffic"), self.carrier)

    def fuel(self) -> DataFrame:
        return loads.kept_fuel(self.typed("fuel"), self.carrier)

    def costs(self) -> DataFrame:
        return conform.filter_by_carrier(self.typed("costs"), self.carrier)

    def tickets(self, any_period: bool = False) -> DataFrame:
        return loads.kept_tickets(self.typed("tickets"), self.carrier)


def open_extracts(
    spark: SparkSession,
    data_dir: str,
    aliases: Iterable[str] = (),
    feed: str | None = None,
    files: Sequence[str] = (),
    by_header: bool = False,
) -> Extracts:
    """Open the delivered files for one ``feed`` or for all feeds.

    Reads ``files`` if given, otherwise the ``extract_files`` table, falling back to the folder.
    If ``by_header`` is set or the files are unlabelled, each feed is inferred from the header.
    """
    vocabulary = STANDARD_VOCABULARY.with_aliases(aliases)
    if not files and feeds.EXTRACT_FILES.is_in(spark, data_dir):
        file_contents = feeds.EXTRACT_FILES.read(spark, data_dir)
        extracts = Extracts.from_texts(
            file_contents,
            get_parsing_parallelism(spark, data_dir),
            vocabulary,
            by_header,
        )
    else:
        is_labelled = (
            feed or not files and any(map(Folder(spark, data_dir).has, FEED_FIELDS))
        )
        csv_data = read_csv_folder(spark, data_dir, feed, files)
        extracts = Extracts.from_splits(
            *csv_data, vocabulary, by_header or not is_labelled
        )
    return extracts.of_feed(feed) if feed else extracts


def get_parsing_parallelism(spark: SparkSession, data_dir: str) -> int | None:
    """Return the core count if ``extract_files`` is too small to use every core, else None."""
    cores = spark.sparkContext.defaultParallelism
    threshold_bytes = cores * get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        cores
        if Folder(spark, feeds.EXTRACT_FILES.path(data_dir)).size() < threshold_bytes
        else None
    )
