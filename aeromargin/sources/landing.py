"""Landing tables: raw feeds stored in the warehouse, sorted by normalized carrier code.

Raw codes vary in case and padding, so filtering on them requires a full scan. A landing table adds
the normalized code to the raw rows and sorts them by that code and by period. A single-carrier
filter is then pushed down to the Parquet scan, which skips other carriers' row groups.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions.codes import clean_carrier
from aeromargin.schemas import INT, STRING, build_schema
from aeromargin.sources.deliveries import FileLedger
from aeromargin.sources.feeds import Feed
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table

log = logging.getLogger(__name__)

_COVERS = "_COVERS"


class LandingTable:
    """A feed's landing table in the warehouse at ``root``. No raw rows are dropped or modified."""

    def __init__(self, root: Folder, data_dir: str, feed: Feed):
        self._home = root / "landing" / feed.name
        self._data_dir = data_dir
        self._feed = feed
        self._source = Folder(root.spark, feed.path(data_dir))
        schema = build_schema(feed.schema, clean_carrier=STRING, run=INT)
        self.table = Table(self._home, "rows", schema, ["run"])

    def update(self) -> None:
        """Incrementally load the feed's new files, or do a full reload if a loaded file changed."""
        fingerprint = self._source.fingerprint()
        ledger = FileLedger(self._home, self._data_dir, [self._feed])
        marker_dir = self._home / "landed"
        for run in (run for run in ledger.update() if not marker_dir.has(str(run))):
            raw_df = ledger.rows(self._feed, run)
            df = raw_df.withColumn(
                "clean_carrier", clean_carrier(self._feed.carrier_column)
            )
            sort_cols = ["clean_carrier", "year", self._feed.period_column]
            # Salt with the row hash so a skewed carrier-period can span several range partitions.
            run_df = df.repartitionByRange(*sort_cols, F.xxhash64(*raw_df.columns))
            run_df = run_df.withColumn("run", F.lit(run)).sortWithinPartitions(
                "run", *sort_cols
            )
            self.table.replace_partitions(run_df, regroup=False)
            marker_dir.mark(str(run))
            log.info("Landed %d rows of %s", self.table.rows_written, self._feed.name)
        self._home.mark(_COVERS, fingerprint)

    def is_current(self) -> bool:
        """Return whether the table is up to date with the feed's source files."""
        stored_fingerprint = self._home.note(_COVERS)
        if stored_fingerprint and stored_fingerprint != self._source.fingerprint():
            log.warning(
                "%s has changed since it was landed, and is read raw", self._feed.name
            )
            return False
        return bool(stored_fingerprint)

    def rows_of(self, carrier: str) -> DataFrame:
        """Return one carrier's raw rows, ignoring case and padding in the carrier code."""
        df = self.table.read().filter(F.col("clean_carrier") == carrier.strip().upper())
        return df.select(self._feed.schema.names)
