"""Feeds used as the static side of a stream-static join."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from aeromargin.operators.fares import expand_to_month_keys
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.plans.inputs import Inputs, RawTables
from aeromargin.schemas import MARKET_QUARTER
from aeromargin.sources.deliveries import FileLedger
from aeromargin.sources.feeds import Feed
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from aeromargin.sources.withdrawn import Withdrawals


class StaticFeeds:
    """Tracks static ``feeds`` and the totals per market and quarter computed by ``aggregate``.

    The totals are stored in a table, so each micro-batch reads only the quarters it needs.
    """

    def __init__(
        self,
        state_dir: Folder,
        data_dir: str,
        feeds: Sequence[Feed],
        aggregate: Callable[[Inputs], DataFrame],
        withdrawals: Withdrawals = Withdrawals(),
    ):
        self._folder = state_dir / "at_rest"
        self._watched = feeds
        self._summarise = aggregate
        self._raw = RawTables(state_dir.spark, data_dir, withdrawals=withdrawals)
        schema = aggregate(self._raw).schema
        self.totals = Table(
            self._folder, "totals", schema, ["year", "quarter"], by_carrier=True
        )

    def follow(self, recompute: Callable[[Inputs | None], None]) -> None:
        """Apply new files and withdrawals, calling ``recompute`` to update the affected results.

        The callback receives the added or withdrawn rows. It receives ``None`` when a full refresh
        is needed: on the first run and after a file is overwritten. An interrupted run passes the
        same rows again on retry. The stream's checkpoint is never modified.
        """
        ledger = FileLedger(self._folder, self._raw.data_dir, self._watched)
        applied_dir = self._folder / "applied"
        withdrawals = self._raw.withdrawals
        for run_id in (
            run_id for run_id in ledger.update() if not applied_dir.has(str(run_id))
        ):
            if run_id:
                dfs_by_feed = {
                    feed.name: ledger.rows(feed, run_id) for feed in self._watched
                }
                new_inputs = self._raw.changed(replaced=dfs_by_feed)
                self._sum_again(new_inputs)
                recompute(new_inputs)
            else:
                self.totals.overwrite(self._summarise(self._raw))
                recompute(None)
                withdrawals.register(self._folder)
            applied_dir.mark(str(run_id))
        with withdrawals.news(self._folder) as pending:
            if pending.filings(*self._watched):
                withdrawn_inputs = self._rows_under(pending)
                self._sum_again(withdrawn_inputs)
                recompute(withdrawn_inputs)

    def _rows_under(self, withdrawals: Withdrawals) -> Inputs:
        spark = self._raw.spark
        data_dir = self._raw.data_dir
        dfs_by_feed = {
            feed.name: feed.read(spark, data_dir).filter(withdrawals.is_wrong(feed))
            for feed in self._watched
        }
        return RawTables(spark, data_dir, replaced=dfs_by_feed)

    def _sum_again(self, changed_inputs: Inputs) -> None:
        affected_keys_df = broadcast_if_small(
            self._summarise(changed_inputs).select(MARKET_QUARTER)
        )
        months = [
            row.month
            for row in expand_to_month_keys(affected_keys_df)
            .select("month")
            .distinct()
            .collect()
        ]
        totals_df = self._summarise(self._raw.changed(months=months))
        self.totals.merge(
            totals_df.join(affected_keys_df, MARKET_QUARTER, "left_semi"),
            affected_keys_df,
        )
