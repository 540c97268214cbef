"""After a withdrawal, streaming and late-data jobs match a full rebuild from the remaining rows."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aeromargin import schemas
from aeromargin.plans.late_deliveries import fares_late_refresh, segments_late_upsert
from aeromargin.sources import feeds
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from aeromargin.sources.withdrawn import COPIES, Withdrawals, content_digest
from aeromargin.streaming import jobs
from tests.builders import (
    utc_timestamp,
    cost,
    list_data_files,
    append_data_file,
    frame,
    fuel,
    segment,
    make_segments_df,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql_spec

# Pairs of (job, name of the SQL spec that defines its expected output).
JOBS = [
    (jobs.stream_segments, "stream_segments"),
    (jobs.stream_fares, "stream_fares"),
    (jobs.stream_financials, "stream_financials"),
    (jobs.stream_route_economics, "stream_route_economics"),
    (segments_late_upsert, "all_carrier_segments"),
    (fares_late_refresh, "all_carrier_fares"),
]
parametrize_jobs = pytest.mark.parametrize(
    "job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS]
)

VALID_ROWS = {
    "traffic": [
        traffic(month=1),
        traffic(),
        traffic(carrier="ZZ"),
        traffic(carrier="ZZ", month=8),
    ],
    "tickets": [ticket(quarter=1), ticket()],
    "fuel": [fuel(month=1), fuel(month=8), fuel(carrier="ZZ")],
    "costs": [cost(quarter=1), cost()],
}
ERRONEOUS_ROWS = {
    "traffic": [traffic(carrier=" wn", month=8, passengers=300.0)],
    "tickets": [ticket(reporting_carrier="zz")],
    "fuel": [fuel()],
    "costs": [cost(carrier="ZZ")],
}
ERRONEOUS_FILINGS = [
    "traffic:WN:2023-08",
    "tickets:ZZ:2023-Q3",
    "fuel:WN:2023-07",
    "costs:ZZ:2023-Q3",
]


class Filer:
    """Simulate deliveries and withdrawals, tracking the rows expected to remain."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.warehouse = str(folder / "warehouse")
        self.counting = {feed_name: [] for feed_name in VALID_ROWS}

    def send(self, rows_by_feed: dict, counts: bool = True) -> None:
        for feed_name, rows in rows_by_feed.items():
            append_data_file(self.folder / "raw", feed_name, *rows)
            self.counting[feed_name] += rows * counts

    def withdraw(self, *entries: str) -> None:
        Withdrawals.checked(entries).register(Folder(self.spark, self.warehouse))

    def run(self, job):
        result_df = job(self.spark, str(self.folder / "raw"), self.warehouse)
        return result_df.drop("change_type", "refreshed")

    def assert_current(self, job, spec_name: str) -> None:
        remaining_dir = write_tables(self.folder / "remaining", **self.counting)
        assert_matches_sql_spec(self.run(job), remaining_dir, spec_name)

    def untouched(self) -> tuple:
        january_files = {
            path for path in list_data_files(self.warehouse) if "month=2023-01" in path
        }
        checkpoint_files = Path(self.warehouse).glob(
            "all_carriers/live/*/checkpoint/metadata"
        )
        return january_files, [
            metadata_file.read_text() for metadata_file in checkpoint_files
        ]


@pytest.fixture
def filer(spark, tmp_path) -> Filer:
    simulator = Filer(spark, tmp_path)
    simulator.send(VALID_ROWS)
    return simulator


@parametrize_jobs
def test_withdrawn_filing_is_deleted_in_place_and_ignored_on_redelivery(
    filer, job, sql
):
    filer.send(ERRONEOUS_ROWS, counts=False)
    filer.run(job)
    snapshot_before = filer.untouched()
    filer.withdraw(*ERRONEOUS_FILINGS)
    filer.assert_current(job, sql)

    # New rows for the same keys must not restore withdrawn data from stream state or stored aggregates.
    filer.send(ERRONEOUS_ROWS, counts=False)
    filer.send(
        {"traffic": [traffic(carrier="ZZ")], "costs": [cost()], "tickets": [ticket()]}
    )
    filer.assert_current(job, sql)
    assert filer.untouched() == snapshot_before


@parametrize_jobs
def test_withdrawing_duplicates_deduplicates_across_runs(filer, job, sql):
    filer.send(VALID_ROWS, counts=False)
    filer.run(job)
    filer.withdraw(COPIES)
    filer.assert_current(job, sql)
    checkpoint_metadata = filer.untouched()[1]

    late_arrival = {"received_at": utc_timestamp("2031-01-01")}
    filer.send(
        {
            name: [row | late_arrival for row in rows]
            for name, rows in VALID_ROWS.items()
        },
        counts=False,
    )
    filer.assert_current(job, sql)
    assert filer.untouched()[1] == checkpoint_metadata


def test_interrupted_withdrawal_completes_on_next_run(filer, monkeypatch):
    def interrupt_merge(*_):
        raise InterruptedError

    filer.send(ERRONEOUS_ROWS, counts=False)
    filer.run(fares_late_refresh)
    filer.withdraw(*ERRONEOUS_FILINGS)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "merge", interrupt_merge)
        filer.run(fares_late_refresh)
    filer.assert_current(fares_late_refresh, "all_carrier_fares")


def test_content_digest_matches_group_by_deduplication(spark):
    seat_cases = [
        {"seats": value} for value in (0.0, -0.0, None, math.nan, math.nan, math.inf)
    ]
    string_cases = [
        {"remarks": ""},
        {"origin": "AA", "dest": "ABBB"},
        {"origin": None},
        {"dest": None},
    ]
    rows = [
        traffic(**row)
        for row in (
            *seat_cases,
            *string_cases,
            {},
            {"received_at": utc_timestamp("2031-01-01")},
        )
    ]
    raw_df = frame(spark, feeds.TRAFFIC.schema, rows)
    assert raw_df.select(content_digest(feeds.TRAFFIC)).distinct().count() == 9
    assert Withdrawals((COPIES,)).remaining(feeds.TRAFFIC, raw_df).count() == 9


def test_delete_rewrites_only_affected_partitions_and_keeps_null_predicate_rows(
    spark, warehouse_dir
):
    table = Table(Folder(spark, warehouse_dir), "segments", schemas.SEGMENTS, ["month"])
    table.delete(F.lit(True))
    deleted_row = segment(month="2023-08", pax=0)
    retained_row = segment(month="2023-01")
    table.overwrite(
        make_segments_df(
            spark, segment(pax=0), segment(pax=None), deleted_row, retained_row
        )
    )
    january_files = list_data_files(f"{table.folder.path}/month=2023-01")
    table.delete(F.col("pax") == 0)
    assert values(table.read(), "month", "pax") == [("2023-01", 800), ("2023-07", None)]
    assert january_files <= list_data_files(table.folder.path)
