"""Tests for the writes, logging and validation errors of the close, memo and scenario jobs."""

import csv
from pathlib import Path

import pytest

from aeromargin.errors import DataQualityError
from aeromargin.plans import (
    industry,
    memo,
    monthly_close,
    quality,
    reports,
    scenarios,
    tie_outs,
)
from aeromargin.plans.facts import open_stored_facts
from aeromargin.policy import AllocationPolicy
from aeromargin.sources import feeds
from tests.builders import (
    cost,
    list_data_files,
    fuel,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql_spec, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    flights = [
        traffic(),
        traffic(dest="CCC", passengers=1100.0),
        traffic(month=8),
        traffic(month=11),
        traffic(month=13),
        traffic(carrier="ZZ", passengers=0.0),
    ]
    filings = {"fuel": [fuel(), fuel(month=8)], "costs": [cost(), cost(carrier="ZZ")]}
    raw_dir = tmp_path_factory.mktemp("close")
    return write_tables(raw_dir, traffic=flights, tickets=[ticket()], **filings)


@pytest.fixture(scope="module")
def closed_dir(spark, data_dir, tmp_path_factory) -> str:
    """Run the July monthly close and return the warehouse directory."""
    warehouse_dir = str(tmp_path_factory.mktemp("closed"))
    monthly_close.route_economics(spark, data_dir, warehouse_dir)
    return warehouse_dir


def read_report(warehouse_dir: str, name: str) -> list[dict]:
    (file,) = Path(warehouse_dir, "carrier_WN", "csv", name).glob("*.csv")
    return list(csv.DictReader(file.read_text().splitlines()))


def test_invalid_periods_are_reported_and_fail_in_strict_mode(
    spark, data_dir, warehouse_dir, job_log
):
    with pytest.raises(
        DataQualityError, match="1 rows with an impossible.*month 13 of 2023"
    ):
        monthly_close.fact_segments(spark, data_dir, warehouse_dir, strict=True)
    report_path = f"{warehouse_dir}/carrier_WN/impossible_periods_t100_traffic"
    assert list_data_files(warehouse_dir) == list_data_files(report_path)
    assert values(spark.read.parquet(report_path), "period", "count") == [
        ("month 13 of 2023", 1)
    ]

    monthly_close.fact_segments(spark, data_dir, warehouse_dir)
    assert "t100_traffic has 1 rows with an impossible period" in job_log.text
    assert "Stored 4 segments rows for the years [2023]" in job_log.text
    assert (
        monthly_close.fact_segments(spark, data_dir, carrier="zz", strict=True).count()
        == 1
    )


def test_explicit_cost_unit_overrides_inferred_unit(spark, data_dir, job_log):
    costs = monthly_close.monthly_operating_costs(spark, data_dir, cost_unit=1.0)
    assert values(costs, "labor_expense") == [10, 10, 10]
    assert "maintenance costs come from tot_dir_maint" in job_log.text


def test_second_month_close_uses_only_stored_facts(spark, closed_dir, tmp_path):
    july_files = list_data_files(f"{closed_dir}/carrier_WN/economics/month=2023-07")
    fuel_only = AllocationPolicy()
    august_df = monthly_close.route_economics(
        spark,
        str(tmp_path / "no-raw-data"),
        closed_dir,
        month="2023-08",
        policy=fuel_only,
    )
    assert values(august_df, "month", "total_cost") == [("2023-08", 12_000)]
    assert july_files and july_files <= list_data_files(closed_dir)


def test_missing_financials_are_logged_and_fail_in_strict_mode(
    spark, data_dir, closed_dir, job_log
):
    assert monthly_close.route_economics(
        spark, data_dir, closed_dir, month="2023-11"
    ).isEmpty()
    assert "2023-11 has no financials" in job_log.text
    with pytest.raises(DataQualityError, match="2023-11 has no financials"):
        monthly_close.route_economics(
            spark, data_dir, closed_dir, month="2023-11", strict=True
        )
    curve = memo.stage_length_curve(spark, data_dir, closed_dir, month="2023-11")
    assert values(curve, "routes") == [0] * 8


def test_segment_quality_gate_reports_failed_rule(spark, data_dir, closed_dir):
    with pytest.raises(DataQualityError, match="asms_cover_rpms$"):
        monthly_close.segment_quality_checks(spark, data_dir, closed_dir, gate=True)


def test_memo_reports_are_sorted_and_overwritten_on_rerun(spark, data_dir, closed_dir):
    memo.memo_tables(spark, data_dir, closed_dir, places=1)
    memo.memo_tables(spark, data_dir, closed_dir)
    assert [row["dest"] for row in read_report(closed_dir, "top_routes")] == [
        "CCC",
        "BBB",
    ]
    assert [row["dest"] for row in read_report(closed_dir, "bottom_routes")] == [
        "BBB",
        "CCC",
    ]
    curve = read_report(closed_dir, "stage_length_curve")
    assert [row["routes"] for row in curve] == list("02000000")
    assert (curve[0]["stage_bin"], curve[0]["rasm"]) == ("<250", "")


def test_shocks_are_idempotent_and_leave_baseline_unchanged(
    spark, data_dir, closed_dir, job_log
):
    baseline_files = list_data_files(f"{closed_dir}/carrier_WN/financials")
    for _ in range(2):
        shocked = scenarios.fuel_shock_financials(spark, data_dir, closed_dir, pct=-25)
        assert values(shocked, "fuel_expense") == [9000, 12_000]
    deltas = scenarios.fuel_scenario(spark, data_dir, closed_dir)
    assert values(deltas, "delta_rasm", "delta_margin") == [(0, -600), (0, -600)]
    assert len(read_report(closed_dir, "top_routes_shocked")) == 2
    assert "The baseline run" in job_log.text and "routes=2" in job_log.text
    assert list_data_files(f"{closed_dir}/carrier_WN/financials") == baseline_files


def test_shocked_month_can_be_reverted_to_baseline(spark, data_dir, closed_dir):
    def run_scenario(scenario):
        stored = scenarios.shocked_month_replace(
            spark, data_dir, closed_dir, pct=50, scenario=scenario
        )
        august_files = list_data_files(
            f"{closed_dir}/carrier_WN/scenario_economics/month=2023-08"
        )
        return (
            values(stored.filter("dest = 'CCC'"), "scenario", "fuel_cost"),
            august_files,
        )

    shocked, august_files = run_scenario("shocked")
    assert shocked == [("shocked", 9000)]
    assert run_scenario("baseline") == ([("baseline", 6000)], august_files)


def test_reports_run_from_stored_warehouse(
    spark, data_dir, warehouse_dir, tmp_path, job_log
):
    industry.all_carrier_economics(spark, data_dir, warehouse_dir)
    assert (
        "1 flown carrier-months left out" in job_log.text and "2023-11" in job_log.text
    )

    missing_dir = str(tmp_path / "no-raw-data")
    jobs = (
        reports.fleet_economics,
        scenarios.load_factor_shock,
        tie_outs.fare_coverage_report,
    )
    for job in jobs:
        assert_matches_sql_spec(
            job(spark, missing_dir, warehouse_dir), data_dir, job.__name__
        )
    with pytest.raises(DataQualityError, match="2023-07, 2023-11$"):
        tie_outs.cost_reconciliation(spark, missing_dir, warehouse_dir, gate=True)
    failures = spark.read.parquet(f"{warehouse_dir}/all_carriers/failed_reconciliation")
    assert set(values(failures, "carrier", "month")) == {
        ("WN", "2023-11"),
        ("ZZ", "2023-07"),
    }


def test_quality_gate_writes_all_failures_without_truncation(
    spark, tmp_path, warehouse_dir
):
    unmatched = [
        traffic(carrier=f"C{i}", month=month) for i in range(70) for month in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "raw", traffic=[*unmatched, traffic()], fuel=[fuel()]
    )
    with pytest.raises(
        DataQualityError, match="^840 .*2023-01, 2023-02, 2023-03$"
    ) as exc_info:
        tie_outs.cost_reconciliation(spark, data_dir, warehouse_dir, gate=True)
    path = f"{warehouse_dir}/all_carriers/failed_reconciliation"
    assert path in str(exc_info.value)
    assert spark.read.parquet(path).select("carrier", "month").distinct().count() == 210


def test_monthly_job_builds_its_quarter_and_later_jobs_backfill(
    spark, data_dir, warehouse_dir
):
    def list_stored_months(facts) -> list[str]:
        return values(
            facts.warehouse.segments.read().select("month").distinct(), "month"
        )

    for target_dir in (None, warehouse_dir):
        facts = open_stored_facts(spark, data_dir, target_dir, "WN", month="2023-07")
        facts.store_month("2023-07")
        assert list_stored_months(facts) == ["2023-07", "2023-08"]
    q3_files = list_data_files(facts.warehouse.segments.folder.path)
    monthly_close.route_economics(spark, data_dir, warehouse_dir, month="2023-02")
    assert q3_files == list_data_files(facts.warehouse.segments.folder.path)
    checks = monthly_close.segment_quality_checks(spark, data_dir, warehouse_dir)
    assert values(checks, "checked_rows") == [4, 4]


def test_close_rerun_clears_month_after_filings_are_removed(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(tmp_path / "raw", traffic=[traffic()], fuel=[fuel()])
    assert memo.memo_tables(spark, data_dir, warehouse_dir).count() == 2
    write_tables(tmp_path / "raw", traffic=[traffic()])
    monthly_close.fact_financials(spark, data_dir, warehouse_dir)
    assert monthly_close.route_economics(spark, data_dir, warehouse_dir).isEmpty()
    assert not list_data_files(f"{warehouse_dir}/carrier_WN/economics")
    assert memo.memo_tables(spark, data_dir, warehouse_dir).isEmpty()
    assert read_report(warehouse_dir, "top_routes") == []
    assert [
        row["routes"] for row in read_report(warehouse_dir, "stage_length_curve")
    ] == ["0"] * 8


def test_allocates_all_valid_configs_and_logs_invalid_configs(spark, tmp_path, job_log):
    settings = [
        {
            "config_name": f"c{i}",
            "cost_bucket": "labor",
            "setting": "departures",
            "amount": i,
        }
        for i in range(10)
    ]
    settings.append(settings[0] | {"config_name": "typo", "setting": "block_hrs"})
    data_dir = write_tables(
        tmp_path, traffic=[traffic()], costs=[cost()], settings=settings
    )
    labor = values(
        scenarios.configured_allocation(spark, data_dir), "config_name", "labor_cost"
    )
    assert labor == [(f"c{i}", 10_000 * i) for i in range(10)]
    assert "{'config_name': 'typo', 'unknown': 'labor.block_hrs'}" in job_log.text


def test_union_of_quarantined_and_clean_traffic_equals_input(
    spark, awkward_dir, warehouse_dir
):
    quality.traffic_row_quarantine(spark, awkward_dir, warehouse_dir)
    quarantined_df, clean_df = (
        spark.read.parquet(f"{warehouse_dir}/all_carriers/{name}").drop("reasons")
        for name in ("traffic_quarantine", "clean_traffic")
    )
    assert_same_rows(
        quarantined_df.unionByName(clean_df), feeds.TRAFFIC.read(spark, awkward_dir)
    )
