"""The registry of withdrawn filings, shared by all scopes of a warehouse."""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions.codes import clean_carrier
from aeromargin.functions.periods import months_of_quarter
from aeromargin.operators.copies import build_duplicate_filter, deduplicate_rows
from aeromargin.schemas import DOUBLE
from aeromargin.session import materialize
from aeromargin.sources import feeds
from aeromargin.sources.folders import Folder

log = logging.getLogger(__name__)

# Special entry that withdraws the duplicates of every row submitted more than once.
COPIES = "copies"

_FILING_PATTERN = re.compile(
    r"(traffic|fuel):(.+):([1-9]\d{3})-(0[1-9]|1[0-2])|(tickets|costs):(.+):([1-9]\d{3})-Q([1-4])"
)


@dataclass(frozen=True)
class Filing:
    """One carrier's submission to one feed for a month or a quarter."""

    feed: feeds.Feed
    carrier: str
    year: int
    period: int

    @classmethod
    def parse(cls, text: str) -> "Filing":
        """Read ``feed:carrier:period``, such as ``fuel:WN:2023-07`` or ``costs:WN:2023-Q3``."""
        match = _FILING_PATTERN.fullmatch(text)
        if not match:
            raise ArgumentError(
                f"{text!r} is not like fuel:WN:2023-07 or costs:WN:2023-Q3."
            )
        feed, carrier, year, period = filter(None, match.groups())
        return cls(
            feeds.FILING_FEEDS[feed], carrier.strip().upper(), int(year), int(period)
        )

    @property
    def quarter(self) -> list[str]:
        """The months of the filing's quarter, whose facts the filing can affect."""
        month = self.period if self.feed.period_column == "month" else 3 * self.period
        return months_of_quarter(f"{self.year}-{month:02d}")

    @property
    def months(self) -> list[str]:
        """The months in the filing's reporting period."""
        is_monthly = self.feed.period_column == "month"
        return [f"{self.year}-{self.period:02d}"] if is_monthly else self.quarter

    def holds(self) -> Column:
        """Build a null-safe predicate that matches this filing's raw rows."""
        carrier = clean_carrier(self.feed.carrier_column)
        period = F.col(self.feed.period_column)
        in_period = F.col("year").eqNullSafe(self.year) & period.eqNullSafe(self.period)
        return in_period & carrier.eqNullSafe(self.carrier)


@dataclass(frozen=True)
class Withdrawals:
    """Withdrawal entries, each ``COPIES`` or a :class:`Filing`. Raw tables are never modified."""

    entries: tuple[str, ...] = ()
    screens: Mapping[str, DataFrame] | None = None

    @classmethod
    def read(cls, root: Folder) -> "Withdrawals":
        """Read all withdrawals registered in the warehouse at ``root``."""
        return cls(tuple(map(unquote, (root / "withdrawals").names())))

    @classmethod
    def checked(cls, entries: Iterable[str]) -> "Withdrawals":
        """Create an instance from ``entries``, raising ``ArgumentError`` if any is invalid."""
        entries = tuple(entries)
        for entry in set(entries) - {COPIES}:
            Filing.parse(entry)
        return cls(entries)

    def register(self, root: Folder) -> None:
        """Add the entries to a warehouse's registry, excluding their rows from future facts."""
        for entry in self.entries:
            (root / "withdrawals").mark(quote(entry, safe=""))

    @contextmanager
    def news(self, state_dir: Folder) -> Iterator["Withdrawals"]:
        """Yield the entries not yet applied to the running totals in ``state_dir``.

        They are marked as applied only if the block succeeds, so a failed run retries them.
        """
        applied_entries = Withdrawals.read(state_dir).entries
        pending = Withdrawals(
            tuple(entry for entry in self.entries if entry not in applied_entries)
        )
        yield pending
        pending.register(state_dir)

    def start_over_for_copies(self, state_dir: Folder) -> None:
        """Archive running totals that include withdrawn duplicates, which cannot be subtracted."""
        if self.drops_copies and not Withdrawals.read(state_dir).drops_copies:
            if state_dir.exists():
                log.warning(
                    "Copies have been withdrawn. Set aside %s",
                    state_dir.set_aside().path,
                )
            Withdrawals((COPIES,)).register(state_dir)

    @property
    def drops_copies(self) -> bool:
        """Whether rows submitted more than once are deduplicated."""
        return COPIES in self.entries

    def filings(self, *source_feeds: feeds.Feed) -> list[Filing]:
        """Return the withdrawn filings for the given feeds."""
        filings = (Filing.parse(entry) for entry in self.entries if entry != COPIES)
        return [filing for filing in filings if filing.feed in source_feeds]

    def covers(self, feed: feeds.Feed, month: Column | None = None) -> Column:
        """Build a predicate for withdrawn filings' totals, by cleaned ``carrier`` and ``month``."""
        month = F.col("month") if month is None else month
        conditions = (
            (F.col("carrier") == f.carrier) & month.isin(f.months)
            for f in self.filings(feed)
        )
        return reduce(or_, conditions, F.lit(False))

    def bearing_on(
        self, source_feeds: Sequence[feeds.Feed], carrier: str | None, month: str
    ) -> list[str]:
        """Return the entries that can affect the feeds' output for ``month`` and ``carrier``.

        Without a ``carrier``, all carriers are considered. The cost unit is inferred from all cost
        rows, so a withdrawn cost filing affects every carrier and month.
        """

        def is_relevant(filing: Filing) -> bool:
            matches_carrier = not carrier or filing.carrier == carrier.strip().upper()
            affects_output = (
                filing.feed == feeds.COSTS
                or matches_carrier
                and month in filing.quarter
            )
            return filing.feed in source_feeds and affects_output

        return [
            entry
            for entry in self.entries
            if entry == COPIES or is_relevant(Filing.parse(entry))
        ]

    def screened(self, tables: Mapping[str, DataFrame]) -> "Withdrawals":
        """Precompute duplicate filters for raw tables that a job reads several times."""
        if not self.drops_copies:
            return self
        duplicate_filters = {
            name: materialize(build_duplicate_filter(raw_df))
            for name, raw_df in tables.items()
        }
        return replace(self, screens=duplicate_filters)

    def remaining(self, feed: feeds.Feed, raw_df: DataFrame) -> DataFrame:
        """Filter the withdrawn rows out of a feed.

        Deduplication keeps the earliest received row or, in a stream, the first one processed.
        """
        if not self.entries:
            return raw_df
        valid_df = raw_df.filter(~self.is_wrong(feed))
        if raw_df.isStreaming and self.drops_copies:
            hashed_df = valid_df.withColumn("content", content_digest(feed))
            return hashed_df.dropDuplicates(["content"]).select(raw_df.columns)
        return self._counted(feed, valid_df).select(raw_df.columns)

    def withdrawn(self, feed: feeds.Feed, raw_df: DataFrame) -> DataFrame:
        """Return the withdrawn rows, each with a ``reason`` and the count of ``copies`` removed."""
        is_withdrawn = self.is_wrong(feed)
        audit_cols = {
            "reason": F.when(is_withdrawn, "withdrawn_filing").otherwise(
                "surplus_copy"
            ),
            "copies": F.col("copies") - (~is_withdrawn).cast("int"),
        }
        return self._counted(feed, raw_df).withColumns(audit_cols).filter("copies > 0")

    def is_wrong(self, feed: feeds.Feed) -> Column:
        """Build a null-safe predicate that matches the raw rows of withdrawn filings."""
        return reduce(
            or_, (filing.holds() for filing in self.filings(feed)), F.lit(False)
        )

    def _counted(self, feed: feeds.Feed, raw_df: DataFrame) -> DataFrame:
        if not self.drops_copies:
            return raw_df.selectExpr("*", "1L AS copies")
        return deduplicate_rows(raw_df, (self.screens or {}).get(feed.name))


def content_digest(feed: feeds.Feed) -> Column:
    """Build a 32-byte deduplication key: the SHA-256 of all columns except ``received_at``."""
    # Adding zero normalizes -0.0 to 0.0, consistent with how groupBy compares them.
    content_cols = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in feed.schema
        if field.name != "received_at"
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*content_cols)), 256))
