"""Tests for incremental file streams and their recovery from failed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from aeromargin.sources import feeds
from aeromargin.sources.tables import Table
from aeromargin.streaming import jobs
from tests.builders import (
    utc_timestamp,
    cost,
    list_data_files,
    append_data_file,
    extract,
    fuel,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql_spec, assert_same_rows


@pytest.fixture
def fail_once_after(monkeypatch):
    """Make the next call to a ``Table`` method complete, then raise before the batch commits."""

    def inject_failure(method_name: str) -> None:
        original = getattr(Table, method_name)

        def call_then_fail(self, *args, **kwargs):
            original(self, *args, **kwargs)
            monkeypatch.setattr(Table, method_name, original)
            raise OSError("stopped for the test")

        monkeypatch.setattr(Table, method_name, call_then_fail)

    return inject_failure


def test_economics_stream_handles_new_rows_reversals_and_failed_batch(
    spark, tmp_path, warehouse_dir, fail_once_after
):
    raw_dir = tmp_path / "raw"
    append_data_file(raw_dir, "tickets", ticket())
    append_data_file(raw_dir, "fuel", fuel(), fuel(month=1))
    append_data_file(raw_dir, "costs", cost())
    data_dir = append_data_file(
        raw_dir, "traffic", traffic(), traffic(dest="CCC"), traffic(month=1)
    )
    assert jobs.stream_route_economics(spark, data_dir, warehouse_dir).count() == 3

    append_data_file(
        raw_dir, "traffic", traffic(month=8), traffic(month=1, seats=-1000.0)
    )
    fail_once_after("merge")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        jobs.stream_route_economics(spark, data_dir, warehouse_dir)
    economics_df = jobs.stream_route_economics(spark, data_dir, warehouse_dir)
    assert values(economics_df, "month") == ["2023-07", "2023-07", "2023-08"]
    assert_matches_sql_spec(economics_df, data_dir, "stream_route_economics")


@pytest.mark.parametrize(
    ("job", "write"),
    [
        (jobs.stream_segments, "merge"),
        (jobs.stream_fares, "merge"),
        (jobs.stream_financials, "merge"),
        (jobs.stream_ticket_dedup, "replace_partitions"),
        (jobs.stream_arrival_monitor, "merge"),
        (jobs.stream_close_readiness, "merge"),
    ],
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, warehouse_dir, fail_once_after, job, write
):
    initial_rows = {
        "traffic": traffic(),
        "tickets": ticket(),
        "fuel": fuel(),
        "costs": cost(),
    }
    for feed, row in initial_rows.items():
        data_dir = append_data_file(tmp_path / "raw", feed, row)
    job(spark, data_dir, warehouse_dir)
    for feed in ["tickets"] if job is jobs.stream_fares else initial_rows:
        append_data_file(
            tmp_path / "raw",
            feed,
            initial_rows[feed],
            initial_rows[feed] | {"year": 2022},
        )
    fail_once_after(write)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, warehouse_dir)
    assert_matches_sql_spec(job(spark, data_dir, warehouse_dir), data_dir, job.__name__)


def test_overwritten_single_file_source_is_reprocessed(spark, tmp_path, warehouse_dir):
    for rows in ([traffic()], [traffic(), traffic(dest="NEW")]):
        data_dir = write_tables(tmp_path / "raw", traffic=rows)
        segments_df = jobs.stream_segments(spark, data_dir, warehouse_dir)
    assert values(segments_df, "dest", "source_rows") == [("BBB", 1), ("NEW", 1)]


def test_fares_are_recomputed_when_static_traffic_changes(
    spark, tmp_path, warehouse_dir
):
    append_data_file(
        tmp_path / "raw", "tickets", ticket(passengers="600", market_fare="60000")
    )
    for row in (traffic(), traffic(month=8, passengers=400.0)):
        fares_df = jobs.stream_fares(
            spark, append_data_file(tmp_path / "raw", "traffic", row), warehouse_dir
        )
    assert_same_rows(
        fares_df.select(
            "month", "yield_est", "avg_fare", "pax", "confidence", "quarter_tickets"
        ),
        [
            ("2023-07", 0.1, 100, 400, "medium", 1),
            ("2023-08", 0.1, 100, 200, "medium", 1),
            ("2023-09", 0.125, 100, 200, "low", 1),
        ],
    )


def test_static_traffic_reversal_excludes_month_from_fare_allocation(
    spark, tmp_path, warehouse_dir
):
    raw_dir = tmp_path / "raw"
    append_data_file(raw_dir, "tickets", ticket(), ticket(quarter=1))
    jobs.stream_fares(
        spark,
        append_data_file(raw_dir, "traffic", traffic(), traffic(month=1)),
        warehouse_dir,
    )
    january_files = list_data_files(
        f"{warehouse_dir}/all_carriers/live/fares/fares/month=2023-01"
    )
    data_dir = append_data_file(
        raw_dir, "traffic", traffic(seats=-1000.0, passengers=-800.0)
    )
    assert_matches_sql_spec(
        jobs.stream_fares(spark, data_dir, warehouse_dir), data_dir, "stream_fares"
    )
    assert january_files and january_files <= list_data_files(warehouse_dir)


def test_new_filing_in_static_input_recomputes_only_its_quarter(
    spark, tmp_path, warehouse_dir
):
    raw_dir = tmp_path / "raw"
    stream_dir = Path(warehouse_dir, "all_carriers/live/economics")
    append_data_file(raw_dir, "tickets", ticket())
    append_data_file(raw_dir, "fuel", fuel(month=1))
    append_data_file(raw_dir, "costs", cost(quarter=1))
    data_dir = append_data_file(raw_dir, "traffic", traffic(), traffic(month=1))

    def run_and_snapshot() -> tuple:
        economics_df = jobs.stream_route_economics(spark, data_dir, warehouse_dir)
        assert_matches_sql_spec(economics_df, data_dir, "stream_route_economics")
        checkpoint_metadata = (stream_dir / "checkpoint/metadata").read_text()
        return checkpoint_metadata, list_data_files(
            stream_dir / "economics/month=2023-01"
        )

    initial_metadata, january_files = run_and_snapshot()
    append_data_file(raw_dir, "fuel", fuel())
    append_data_file(raw_dir, "tickets", ticket(market_fare="700"))
    assert run_and_snapshot() == (initial_metadata, january_files)
    append_data_file(raw_dir, "costs", cost(carrier="ZZ", tot_dir_maint="2e9"))
    assert run_and_snapshot()[0] == initial_metadata


def test_fuel_and_cost_filings_are_processed_independently(
    spark, tmp_path, warehouse_dir
):
    (tmp_path / feeds.COSTS.file_name).mkdir()
    data_dir = append_data_file(tmp_path, "fuel", fuel())
    columns = ("month", "has_fuel", "has_costs")
    fuel_only_df = jobs.stream_financials(spark, data_dir, warehouse_dir)
    assert values(fuel_only_df, *columns) == [("2023-07", True, False)]
    append_data_file(tmp_path, "costs", cost())
    with_costs_df = jobs.stream_financials(spark, data_dir, warehouse_dir)
    assert values(with_costs_df, *columns)[:2] == [
        ("2023-07", True, True),
        ("2023-08", False, True),
    ]


def test_ticket_resent_years_later_is_deduplicated(spark, tmp_path, warehouse_dir):
    data_dir = append_data_file(
        tmp_path, "tickets", ticket(), ticket(), ticket(market_fare="300")
    )
    assert jobs.stream_ticket_dedup(spark, data_dir, warehouse_dir).count() == 2
    append_data_file(
        tmp_path,
        "tickets",
        ticket(received_at=utc_timestamp("2031-01-01")),
        ticket(mkt_id=2),
    )
    assert values(
        jobs.stream_ticket_dedup(spark, data_dir, warehouse_dir), "mkt_id"
    ) == [1, 1, 2]


def test_extract_is_loaded_once_when_batch_is_replayed(
    spark, tmp_path, warehouse_dir, fail_once_after
):
    # Synthetic CSV whose last line has an invalid month.
    csv_text = "Year,Month,Carrier,TSGallons,TSCost\n2023,7,WN,1,3\n2023,77,WN,1,3"
    data_dir = append_data_file(
        tmp_path, "extracts", extract(1, "fuel", csv_text), extract(2, "fuel", csv_text)
    )
    fail_once_after("replace_partitions")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        jobs.stream_extract_folder(spark, data_dir, warehouse_dir)
    ledger_df = jobs.stream_extract_folder(spark, data_dir, warehouse_dir)
    assert values(ledger_df, "file_id", "loaded_lines", "quarantined_lines") == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    fuel_df = spark.read.parquet(f"{warehouse_dir}/all_carriers/live/extracts/fuel")
    assert values(fuel_df, "file_id", "fuel_expense") == [(1, 3), (2, 3)]


def test_single_file_source_is_ingested_once_across_multiple_batches(
    spark, tmp_path, warehouse_dir
):
    rows = [
        traffic(received_at=utc_timestamp(f"{year}-09-01"))
        for year in (2023, 2024, 2025)
    ]
    data_dir = write_tables(tmp_path / "raw", traffic=rows)
    for _ in range(2):
        assert values(
            jobs.stream_segments(spark, data_dir, warehouse_dir), "source_rows"
        ) == [3]
    commits_dir = Path(warehouse_dir, "all_carriers/live/segments/checkpoint/commits")
    assert len(list(commits_dir.glob("[0-9]"))) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
