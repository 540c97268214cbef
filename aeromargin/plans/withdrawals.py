"""Job for withdrawing duplicate and incorrect filings from a completed close."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aeromargin.plans import DEFAULT_CARRIER, DEFAULT_MONTH
from aeromargin.plans.facts import open_stored_facts
from aeromargin.plans.memo import Memo, rewrite_memos
from aeromargin.policy import COSTS
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.session import run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.warehouse import list_stored_carriers
from aeromargin.sources.withdrawn import COPIES, Withdrawals


def filing_withdrawal(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    withdraw: tuple[str, ...] = (COPIES, "fuel:WN:2023-07", "costs:WN:2023-Q3"),
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Withdraw filings from a warehouse and recompute everything downstream of them.

    Refreshes the all-carrier close, each per-carrier close, and their reports and memos, including
    the memo for ``carrier`` and ``month``. Withdrawals accumulate across runs and apply to all
    later loads; the raw tables are never modified. Excluded rows are saved to ``withdrawn_<feed>``.
    ``prior_margin`` is a route's margin before any withdrawal. The warehouse's streaming jobs and
    late-data merges pick up the withdrawals on their next run.
    """
    withdrawals = Withdrawals.checked(withdraw)
    initial_facts = open_stored_facts(spark, data_dir, warehouse_dir)
    warehouse = initial_facts.warehouse
    root = initial_facts.warehouse.root
    margins = initial_facts.economics.selectExpr(*SEGMENT_KEY, "margin AS prior_margin")
    snapshot = warehouse.table("margins_before_withdrawals", margins.schema)
    snapshot_tasks = (
        [] if snapshot.is_complete() else [partial(snapshot.overwrite, margins)]
    )
    run_concurrently(spark, Memo(initial_facts, carrier, month).write, *snapshot_tasks)
    withdrawals.register(root)
    raw_by_feed = {
        feed.name: feed.read(spark, data_dir) for feed in feeds.FILING_FEEDS.values()
    }
    all_withdrawals = Withdrawals.read(root).screened(raw_by_feed)

    def save_withdrawn_rows(feed: feeds.Feed) -> None:
        warehouse.save(
            f"withdrawn_{feed.name}",
            all_withdrawals.withdrawn(feed, raw_by_feed[feed.name]),
        )

    def refresh_closes() -> None:
        for carrier_code in (None, *list_stored_carriers(spark, root.path)):
            facts = open_stored_facts(
                spark, data_dir, root.path, carrier_code, withdrawals=all_withdrawals
            )
            facts.refresh()
            rewrite_memos(facts)

    run_concurrently(
        spark,
        refresh_closes,
        *(partial(save_withdrawn_rows, feed) for feed in feeds.FILING_FEEDS.values()),
    )
    metric_columns = ["asms", "rpms", "revenue", *COSTS, "total_cost", "margin"]
    economics = open_stored_facts(spark, data_dir, root.path).economics
    return economics.select(*SEGMENT_KEY, *metric_columns).join(
        snapshot.read(), SEGMENT_KEY, "left"
    )
