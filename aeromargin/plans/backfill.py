"""Resumable backfill of a carrier's economics history."""

import logging
from collections.abc import Callable
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.plans import DEFAULT_CARRIER
from aeromargin.plans.facts import BASE_FACTS, StoredFacts, open_stored_facts
from aeromargin.policy import AllocationPolicy
from aeromargin.schemas import ECONOMICS, INT, build_schema
from aeromargin.session import create_small_dataframe, scratch_dir
from aeromargin.sources.commits import committing
from aeromargin.sources.versions import Versions

log = logging.getLogger(__name__)


class Backfill:
    """Backfills the ``economics_history`` table and tracks which months are complete.

    A month's completion marker is written after its rows and records its fact versions. If the
    marker is missing or the facts have since changed, :meth:`read` excludes the month even if it
    has data files, and the next run overwrites it. Without a ``policy``, each month uses the
    policy it was closed with.
    """

    def __init__(self, facts: StoredFacts, policy: AllocationPolicy | None = None):
        self.facts = facts
        self.policy = policy
        schema = build_schema(ECONOMICS, run_no=INT)
        self.table = facts.warehouse.table("economics_history", schema, ["month"])
        progress_dir = facts.warehouse.folder / "economics_history_progress"
        self._complete_months = progress_dir / "months"
        self._runs = progress_dir / "runs"

    def run(
        self, should_stop: Callable[[str], bool] = lambda month: False
    ) -> list[str]:
        """Allocate the pending months, oldest first, and return those that were completed.

        Months are committed in yearly batches to limit the work lost to an interruption. The run
        ends before the first month for which ``should_stop`` is true.
        """
        run_no = len(self._runs.names()) + 1
        self._runs.mark(f"run-{run_no}")
        months_to_process = list(
            takewhile(lambda month: not should_stop(month), self.pending())
        )
        versions = self.facts.versions
        for year, months_in_year in groupby(
            months_to_process, key=lambda month: month[:4]
        ):
            months = list(months_in_year)
            economics = self.facts.allocate_months(months, self.policy)
            with committing(self.table.parent) as commit:
                self.table.stage(commit, economics.withColumn("run_no", F.lit(run_no)))
                self.table.publish(commit, [f"month={month}" for month in months])
            for month in months:
                self._complete_months.mark(
                    month, _format_fact_versions(versions, month)
                )
            log.info(
                "Backfill run %d completed %d months of %s", run_no, len(months), year
            )
        return months_to_process

    def pending(self) -> list[str]:
        """Return the incomplete months that have, or previously had, financials."""
        completed_months = self._complete()
        months = {
            row.month
            for row in self.facts.financials.select("month").distinct().collect()
        }
        return sorted(
            months.union(self._complete_months.names()).difference(completed_months)
        )

    def read(self) -> DataFrame:
        """Read the stored rows for the completed months."""
        completed_months = self._complete()
        if not completed_months:
            return create_small_dataframe(self.facts.spark, [], self.table.schema)
        return self.table.read().filter(F.col("month").isin(completed_months))

    def _complete(self) -> list[str]:
        self.facts.ensure(*BASE_FACTS)
        versions = self.facts.versions
        markers = self._complete_months
        return [
            month
            for month in markers.names()
            if markers.note(month) == _format_fact_versions(versions, month)
        ]


def economics_backfill_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    pause_at: str = "2023-01",
    policy: AllocationPolicy | None = None,
) -> DataFrame:
    """Backfill a carrier's economics history in two runs: stop before ``pause_at``, then resume.

    The second run relies only on state persisted in the warehouse. ``run_no`` identifies the run
    that wrote each row.
    """
    warehouse_dir = warehouse_dir or scratch_dir(spark)

    def create_backfill() -> Backfill:
        return Backfill(
            open_stored_facts(spark, data_dir, warehouse_dir, carrier), policy
        )

    create_backfill().run(should_stop=lambda month: month >= pause_at)
    resumed = create_backfill()
    resumed.run()
    return resumed.read().drop("carrier")


def _format_fact_versions(versions: Versions, month: str) -> str:
    return ", ".join(
        f"{fact} {versions.of(fact, month).version}" for fact in BASE_FACTS
    )
