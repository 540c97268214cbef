"""The warehouse directory, where jobs store and share their tables."""

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeromargin import schemas
from aeromargin.session import scratch_dir
from aeromargin.sources.commits import Commit, committing
from aeromargin.sources.csv_tables import write_csv
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table


class Warehouse:
    """The tables for one scope: a single carrier or all carriers.

    Each scope has its own subdirectory, so a run for one carrier never overwrites another's facts.
    If ``root`` is omitted, tables are written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, carrier: str | None = None
    ):
        scope = "all_carriers"
        if carrier is not None:
            scope = f"carrier_{quote(carrier.strip().upper(), safe='')}"
        self.root = Folder(spark, root or scratch_dir(spark))
        self.folder = self.root / scope
        self.segments = self.table("segments", schemas.SEGMENTS, ["month"])
        self.financials = self.table("financials", schemas.FINANCIALS, ["month"])
        self.fares = self.table("fares", schemas.FARES, ["month"])
        self.economics = self.table("economics", schemas.PRICED_ECONOMICS, ["month"])

    def table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(self.folder, name, schema, partition_by)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the unpartitioned table ``name`` and read it back."""
        return self.table(name, df.schema).overwrite(df)

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        commit: Commit | None = None,
    ) -> str:
        """Export ``df`` to ``csv/<name>`` and return the path.

        The previous export stays in place until the new one is complete.
        """
        with committing(self.folder, commit) as active_commit:
            write_csv(df, (active_commit.staged / "csv" / name).path, partition_by)
            active_commit.replace(f"csv/{name}")
        return (self.folder / "csv" / name).path

    def export_report(
        self,
        name: str,
        df: DataFrame,
        order_by: str,
        partition_by: Sequence[str] = (),
        commit: Commit | None = None,
    ) -> None:
        """Export a small report as one CSV file, sorting by ``order_by`` and dropping that column.

        With ``partition_by``, one file is written per partition, each in its own directory.
        """
        df = df.repartition(*partition_by or [1]).sortWithinPartitions(
            *partition_by, order_by
        )
        self.export_csv(name, df.drop(order_by), partition_by, commit)


def list_stored_carriers(spark: SparkSession, root: str) -> list[str]:
    """List the carriers that have their own segments table under ``root``."""
    scopes = (
        path.split("/")[0] for path in Folder(spark, root).matches("carrier_*/segments")
    )
    return [unquote(scope.removeprefix("carrier_")) for scope in scopes]
