"""Tests for incremental table maintenance: backfills, late deliveries and dashboard releases."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromargin.errors import DataQualityError
from aeromargin.operators import rollups
from aeromargin.plans.backfill import Backfill
from aeromargin.plans.dashboard import Dashboard
from aeromargin.plans.facts import open_facts, open_stored_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.plans.late_deliveries import (
    IncrementalFacts,
    fares_late_refresh,
    segments_late_upsert,
)
from aeromargin.plans.tie_outs import economics_restatement
from aeromargin.sources import feeds
from aeromargin.sources.folders import Folder
from aeromargin.sources.warehouse import Warehouse
from tests.builders import (
    FEEDS,
    utc_timestamp,
    list_data_files,
    append_data_file,
    make_economics_df,
    frame,
    fuel,
    route,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql_spec


def test_backfill_rewrites_partial_month_and_skips_completed_months(
    spark, tmp_path, warehouse_dir
):
    months = [{"month": month} for month in (6, 7, 8)]
    rows_by_feed = {
        "traffic": [traffic(**m) for m in months],
        "fuel": [fuel(**m) for m in months],
    }
    backfill = Backfill(
        open_stored_facts(
            spark, write_tables(tmp_path, **rows_by_feed), warehouse_dir, "WN"
        )
    )
    assert backfill.read().isEmpty()
    assert backfill.run(should_stop=lambda month: month == "2023-07") == ["2023-06"]
    june_files = list_data_files(backfill.table.folder.path)

    uncommitted_df = make_economics_df(spark, route(dest="HALF-WRITTEN")).withColumn(
        "run_no", F.lit(1)
    )
    backfill.table.replace_partitions(uncommitted_df)
    assert values(backfill.read(), "month") == ["2023-06"]

    assert backfill.run() == ["2023-07", "2023-08"]
    assert values(backfill.read(), "run_no", "dest") == [
        (1, "BBB"),
        (2, "BBB"),
        (2, "BBB"),
    ]
    final_files = list_data_files(backfill.table.folder.path)
    assert june_files <= final_files
    assert (
        backfill.run() == []
        and list_data_files(backfill.table.folder.path) == final_files
    )


def test_incremental_load_matches_full_rebuild_after_interruption_and_replay(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    initial_rows = {
        "traffic": [traffic(), traffic(dest="REV"), traffic(month=1)],
        "tickets": [ticket()],
    }
    late_rows = {
        "traffic": [
            traffic(month=8),
            traffic(distance=900.0),
            traffic(dest="REV", seats=-1e3),
        ]
    }
    facts = IncrementalFacts(Folder(spark, warehouse_dir))
    facts.refresh_fares(
        "first", RawTables(spark, write_tables(tmp_path / "first", **initial_rows))
    )
    january_files = list_data_files(f"{facts.segments.folder.path}/month=2023-01")

    original_mark = Folder.mark

    def fail_before_marking_applied(self, name, note=""):
        if name.startswith("traffic-"):
            raise InterruptedError
        original_mark(self, name, note)

    late_inputs = RawTables(spark, write_tables(tmp_path / "late", **late_rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", fail_before_marking_applied)
        facts.refresh_fares("late/1", late_inputs)
    facts.refresh_fares("late/1", late_inputs)
    files_before_replay = list_data_files(warehouse_dir)
    facts.refresh_fares("late/1", late_inputs)
    assert (
        list_data_files(warehouse_dir) == files_before_replay
        and january_files <= files_before_replay
    )

    all_rows = initial_rows | {
        "traffic": initial_rows["traffic"] + late_rows["traffic"]
    }
    rebuilt = open_facts(spark, write_tables(tmp_path / "everything", **all_rows))
    assert_same_rows(
        facts.segments.read().select(rebuilt.segments.columns), rebuilt.segments
    )
    assert_same_rows(facts.fares.read().select(rebuilt.fares.columns), rebuilt.fares)


def test_upsert_merges_only_rows_added_since_last_run(spark, tmp_path, warehouse_dir):
    def run_upsert(*new_rows):
        segments_df = segments_late_upsert(
            spark, append_data_file(tmp_path, "traffic", *new_rows), warehouse_dir
        )
        return values(segments_df, "dest", "pax", "change_type")

    assert run_upsert(traffic()) == [("BBB", 800, "unchanged")]
    expected_after_insert = [("BBB", 800, "unchanged"), ("CCC", 800, "inserted")]
    assert (
        run_upsert(traffic(dest="CCC", received_at=utc_timestamp("2023-10-01")))
        == expected_after_insert
    )
    assert run_upsert() == expected_after_insert
    expected_after_update = [("BBB", 1600, "updated"), ("CCC", 800, "unchanged")]
    assert (
        run_upsert(traffic(received_at=utc_timestamp("2025-01-01")))
        == expected_after_update
    )


def test_new_ticket_or_traffic_file_with_older_timestamp_is_merged(
    spark, tmp_path, warehouse_dir
):
    raw_dir = tmp_path / "raw"
    backdated = {"received_at": utc_timestamp("2024-05-31")}
    append_data_file(raw_dir, "tickets", ticket())
    data_dir = append_data_file(
        raw_dir,
        "traffic",
        traffic(),
        traffic(month=8, received_at=utc_timestamp("2024-06-01")),
    )
    fares_late_refresh(spark, data_dir, warehouse_dir)
    for feed, row in (("tickets", ticket(dest="CCC")), ("traffic", traffic(month=9))):
        fares_df = fares_late_refresh(
            spark, append_data_file(raw_dir, feed, row | backdated), warehouse_dir
        )
        assert_same_rows(fares_df.drop("refreshed"), open_facts(spark, data_dir).fares)
        assert values(fares_df.filter("refreshed"), "dest") == [row["dest"]] * 3


def test_overwritten_source_file_triggers_full_reload(
    spark, tmp_path, warehouse_dir, job_log
):
    for rows in (
        [traffic(), traffic(dest="GONE")],
        [traffic(), traffic(), traffic(dest="NEW")],
    ):
        data_dir = write_tables(tmp_path / "raw", traffic=rows)
        segments_df = segments_late_upsert(spark, data_dir, warehouse_dir)
    assert values(segments_df, "dest", "pax") == [("BBB", 1600), ("NEW", 800)]
    assert "A merged file has changed" in job_log.text


def test_failed_release_preserves_previous_dashboard(spark, warehouse_dir, monkeypatch):
    dashboard = Dashboard(Warehouse(spark, warehouse_dir))
    airports_df = frame(spark, feeds.AIRPORTS.schema, [])
    dashboard.publish(make_economics_df(spark, route()), airports_df)

    original_heatmap = rollups.heatmap
    updated_df = make_economics_df(spark, route(revenue=5000.0))
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="2023-07"
    ):
        patch.setattr(
            rollups,
            "heatmap",
            lambda *args: original_heatmap(*args).withColumn("margin", F.lit(1.0)),
        )
        dashboard.publish(updated_df, airports_df)
    assert values(dashboard.read("rankings"), "margin") == [200, 200]
    failures_df = spark.read.parquet(
        f"{warehouse_dir}/all_carriers/failed_dashboard_totals"
    )
    assert values(failures_df, "dataset", "carrier") == [("heatmap", "WN")]

    dashboard.publish(updated_df, airports_df)
    assert values(dashboard.read("heatmap"), "margin") == [4200]


def test_restatement_matches_diff_of_two_full_builds(spark, awkward_dir, tmp_path):
    def compute_monthly_totals(data_dir):
        route_metrics = defaultdict(list)
        for row in run_sql_spec(data_dir, "all_carrier_economics"):
            metrics = (1, row["revenue"], row["total_cost"], row["margin"])
            route_metrics[row["carrier"], row["month"]].append(metrics)
        return {
            key: [sum(column) for column in zip(*rows)]
            for key, rows in route_metrics.items()
        }

    cutoff_filter = [("received_at", "<", utc_timestamp("2024-03-01"))]
    on_time_rows = {
        feed: pq.read_table(
            FEEDS[feed].path(awkward_dir), filters=cutoff_filter
        ).to_pylist()
        for feed in ("traffic", "tickets", "fuel", "costs")
    }
    close_totals = compute_monthly_totals(write_tables(tmp_path, **on_time_rows))
    final_totals = compute_monthly_totals(awkward_dir)
    expected = []
    for key in {*close_totals, *final_totals}:
        before, after = (
            totals.get(key, [0, None, None, None])
            for totals in (close_totals, final_totals)
        )
        if key in close_totals and key in final_totals:
            has_changed = any(
                abs(old - new) > 0.5 for old, new in zip(before[:3], after[:3])
            )
            status = "restated" if has_changed else "same"
        else:
            status = "added" if key in final_totals else "removed"
        expected.append(
            (*key, *(value for pair in zip(before, after) for value in pair), status)
        )

    assert {"removed", "restated"} <= {row[-1] for row in expected}
    assert_same_rows(economics_restatement(spark, awkward_dir), expected)
