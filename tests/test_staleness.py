"""Tests for incrementally refreshing stale results after fact rebuilds and filing withdrawals."""

import csv
import math
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aeromargin.errors import ArgumentError, StaleDataError
from aeromargin.operators import differences
from aeromargin.operators.differences import find_changed_groups, changed_keys
from aeromargin.plans import closes, industry, memo, monthly_close, scenarios, tie_outs
from aeromargin.plans.backfill import Backfill
from aeromargin.plans.facts import BASE_FACTS, open_stored_facts
from aeromargin.plans.refresh import stale_close_refresh, store_reports
from aeromargin.plans.withdrawals import filing_withdrawal
from aeromargin.policy import AllocationPolicy
from aeromargin.schemas import ROUTE, SEGMENT_KEY
from aeromargin.sources.tables import Table
from aeromargin.sources.versions import revising
from aeromargin.sources.warehouse import Warehouse
from tests.builders import (
    FEEDS,
    utc_timestamp,
    cost,
    list_data_files,
    fuel,
    segment,
    make_segments_df,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql_spec, assert_same_rows, run_sql_spec

FILING_ROWS = {
    "traffic": [traffic(month=1), traffic(), traffic(month=8), traffic(carrier="ZZ")],
    "fuel": [fuel(month=1), fuel(), fuel(month=8), fuel(carrier="ZZ")],
    "costs": [cost(aircraft_type="B737-700")],
    "tickets": [ticket(), ticket(mkt_id=2, market_fare="500")],
}


@pytest.fixture
def file(tmp_path):
    """Return a function that writes the raw tables to a fixed directory, with per-table overrides."""
    return lambda **overrides: write_tables(tmp_path / "raw", **FILING_ROWS | overrides)


def top_routes(warehouse_dir: str, report_name: str = "top_routes") -> list[dict]:
    (report_path,) = Path(warehouse_dir, "carrier_WN/csv", report_name).glob("*.csv")
    return list(csv.DictReader(report_path.read_text().splitlines()))


def test_change_detection_ignores_rounding_differences(spark):
    cases = {
        "same": ([{}], [{"asms": 5e5 + 1e-5, "block_hours": 10 + 1e-9}]),
        "nulls": ([{"rpms": None, "fleet_type": None, "asms": math.nan}],) * 2,
        "tiny": ([{"rpms": 0.0}], [{"rpms": 1e-10}]),
        "twins": ([{}, {"pax": 1}], [{"pax": 1}, {}]),
        "CHANGED": ([{}], [{"asms": 5e5 + 0.01}]),
        "EMPTIED": ([{"rpms": 0.0}], [{"rpms": None}]),
        "ENDLESS": ([{}], [{"rpms": math.inf}]),
        "GAINED": ([], [{}, {}]),
        "LOST": ([{}], []),
        "SWAPPED": ([{"pax": 1}, {"departures": 1}], [{"pax": 1, "departures": 1}, {}]),
    }
    old_df, new_df = (
        make_segments_df(
            spark,
            *(segment(dest=key, **row) for key in cases for row in cases[key][side]),
        )
        for side in (0, 1)
    )
    assert values(changed_keys(old_df, new_df, SEGMENT_KEY), "dest") == [
        *filter(str.isupper, cases)
    ]
    changed_df = find_changed_groups(old_df, new_df, SEGMENT_KEY, ["dest"])
    assert values(changed_df, "dest") == [*filter(str.isupper, cases)]


def test_row_level_diff_runs_only_for_groups_with_inconclusive_aggregates(
    spark, monkeypatch
):
    cases = {
        "same": ([1.0, 2.0], [1.0, 2.0]),
        "close": ([1.0, 2.0], [1.0 + 9e-10, 2.0]),
        "MOVED": ([1.0, 2.0], [1.0, 3.0]),
        "SHORTER": ([1.0, 2.0], [1.0]),
        "BARELY": ([1.0, 2.0], [1.0 + 2e-9, 2.0]),
        "TRADED": ([1.0, 2.0], [2.0, 1.0]),
    }
    compared_carriers = set()

    def changed_keys_spy(old_df, new_df, key_cols):
        compared_carriers.update(values(old_df, "carrier"))
        return changed_keys(old_df, new_df, key_cols)

    def build_df(side: int):
        records = (
            (key, *pair) for key in cases for pair in zip("AB", cases[key][side])
        )
        rows = (
            segment(carrier=key, fleet_type=None, dest=dest, asms=asms)
            for key, dest, asms in records
        )
        return make_segments_df(spark, *rows)

    monkeypatch.setattr(differences, "changed_keys", changed_keys_spy)
    changed_df = find_changed_groups(
        build_df(0), build_df(1), SEGMENT_KEY, ["carrier", "fleet_type"]
    )
    assert values(changed_df, "carrier") == sorted(filter(str.isupper, cases))
    assert compared_carriers == {"close", "BARELY", "TRADED"}


def test_refresh_matches_diff_of_full_closes_and_is_idempotent(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    def run_spec_by_month(data_dir: str, spec_name: str) -> dict[tuple, list[dict]]:
        rows_by_carrier_month = defaultdict(list)
        for row in run_sql_spec(data_dir, spec_name):
            rows_by_carrier_month[row["carrier"], row["month"]].append(row)
        return rows_by_carrier_month

    def metrics_differ(before: list[dict], after: list[dict]) -> bool:
        old_metrics, new_metrics = (
            {
                (*map(row.get, ROUTE), column): value
                for row in rows
                for column, value in row.items()
                if isinstance(value, (int, float))
            }
            for rows in (before, after)
        )
        return old_metrics != pytest.approx(new_metrics, rel=1e-9, abs=1e-9)

    cutoff_filter = [("received_at", "<", utc_timestamp("2024-03-01"))]
    on_time_rows = {
        name: pq.read_table(
            FEEDS[name].path(awkward_dir), filters=cutoff_filter
        ).to_pylist()
        for name in FILING_ROWS
    }
    data_dirs = write_tables(tmp_path / "early", **on_time_rows), awkward_dir
    facts = [
        [run_spec_by_month(folder, f"all_carrier_{fact}") for folder in data_dirs]
        for fact in BASE_FACTS
    ]
    old_routes, new_routes = (
        run_spec_by_month(folder, "staged_routes") for folder in data_dirs
    )
    ranks = run_spec_by_month(awkward_dir, "monthly_route_rankings")
    shocks = run_spec_by_month(awkward_dir, "load_factor_shock")
    expected = []
    for key in {*old_routes, *new_routes}:
        change_flags = [
            metrics_differ(before[key], after[key]) for before, after in facts
        ]
        expected.append(
            (*key, *change_flags, 1 + any(change_flags), len(new_routes[key]))
            + (sum(row["margin"] for row in new_routes[key]),)
            + (sum(row["margin"] for row in ranks[key] if row["report"] == "top"),)
            + (sum(row["bin_no"] is not None for row in new_routes[key]),)
            + (sum(row["margin"] for row in shocks[key] if row["lf_points"] == 2),)
        )
    assert len(Counter(row[2:6] for row in expected)) > 4 and any(
        not row[6] for row in expected
    )

    job_args = (spark, awkward_dir, warehouse_dir)
    files_per_run = []
    for _ in range(2):
        assert_same_rows(
            stale_close_refresh(*job_args, closed_at="2024-03-01T00:00:00Z"), expected
        )
        files_per_run.append(list_data_files(f"{warehouse_dir}/all_carriers/economics"))
    assert files_per_run[0] == files_per_run[1]
    economics_df, rankings_df, _, shocks_df = store_reports(
        open_stored_facts(*job_args)
    )
    assert_matches_sql_spec(
        economics_df.drop("yield_est"), awkward_dir, "all_carrier_economics"
    )
    assert_matches_sql_spec(rankings_df, awkward_dir, "monthly_route_rankings")
    assert_matches_sql_spec(shocks_df, awkward_dir, "load_factor_shock")


def test_refresh_reallocates_only_stale_carrier_months_and_commits_atomically(
    spark, file, warehouse_dir, monkeypatch
):
    job_args = (spark, file(), warehouse_dir)
    tables_dir = f"{warehouse_dir}/all_carriers"
    store_reports(open_stored_facts(*job_args))
    file(fuel=[*FILING_ROWS["fuel"][:3], fuel(carrier="ZZ", sdomt_cost=24_000.0)])
    industry.all_carrier_financials(*job_args)
    files_before = list_data_files(warehouse_dir)
    original_allocate = closes.allocate
    allocated_keys = []

    def fail_build(economics_df, **settings):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped for the test"
    ):
        failing_table = replace(
            closes._DERIVED_TABLES["route_rankings"], build=fail_build
        )
        patched.setitem(closes._DERIVED_TABLES, "route_rankings", failing_table)
        scenarios.load_factor_shock(*job_args)
    assert list_data_files(warehouse_dir) == files_before

    def allocate_spy(segments_df, *args):
        allocated_keys.extend(values(segments_df, "carrier", "month"))
        return original_allocate(segments_df, *args)

    monkeypatch.setattr(closes, "allocate", allocate_spy)
    assert_matches_sql_spec(
        scenarios.load_factor_shock(*job_args), job_args[1], "load_factor_shock"
    )
    assert allocated_keys == [("ZZ", "2023-07")]
    assert all(
        "month=2023-07" in path
        for path in files_before - list_data_files(warehouse_dir)
    )
    rankings_df = spark.read.parquet(f"{tables_dir}/route_rankings").filter(
        "carrier = 'ZZ'"
    )
    assert values(rankings_df, "margin") == [26_000, 26_000]
    history_df = spark.read.parquet(f"{tables_dir}/closes").filter("month = '2023-07'")
    close_versions = values(
        history_df, "carrier", "close_no", "segments_version", "financials_version"
    )
    assert close_versions == [("WN", 1, 1, 1), ("ZZ", 1, 1, 1), ("ZZ", 2, 1, 2)]

    industry.all_carrier_economics(*job_args, policy=AllocationPolicy())
    rankings_df = spark.read.parquet(f"{tables_dir}/route_rankings").filter(
        "month = '2023-08'"
    )
    assert values(rankings_df, "margin") == [400 - 12_000] * 2


def test_segment_rebuild_refreshes_downstream_results_or_raises_stale_data_error(
    spark, file, warehouse_dir, tmp_path
):
    job_args = (spark, file(), warehouse_dir)
    memo.memo_tables(*job_args)
    file(traffic=[traffic(distance=900.0), traffic(month=9, passengers=100.0)])
    monthly_close.fact_segments(*job_args)
    with pytest.raises(StaleDataError, match="financials and fares .* out of date"):
        memo.stage_length_curve(spark, str(tmp_path / "no-raw-data"), warehouse_dir)
    for job in (memo.stage_length_curve, memo.memo_tables):
        assert_matches_sql_spec(job(*job_args), job_args[1], job.__name__)


def test_multi_table_read_stays_consistent_during_concurrent_rebuild(
    spark, file, warehouse_dir, monkeypatch
):
    facts = open_stored_facts(spark, file(), warehouse_dir, "WN", month="2023-07")
    facts.store_month("2023-07")
    original_read = Table.read

    def rebuild_after_economics_read(table):
        df = original_read(table)
        if table.name == "economics":
            monkeypatch.setattr(Table, "read", original_read)
            file(traffic=[traffic(distance=900.0)])
            facts.rebuild(*BASE_FACTS)
        return df

    monkeypatch.setattr(Table, "read", rebuild_after_economics_read)
    economics_df, segments_df = facts.closed(
        "economics", "segments", months=["2023-07"]
    )
    assert values(economics_df, "asms") == values(segments_df, "asms") == [900_000]


def test_concurrent_revisions_reject_second_commit(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    with pytest.raises(StaleDataError, match="Another job"), revising(
        warehouse.folder
    ) as stale_revision:
        stale_revision.load(warehouse.segments, make_segments_df(spark, segment(pax=1)))
        with revising(warehouse.folder) as concurrent_revision:
            concurrent_revision.load(
                warehouse.segments, make_segments_df(spark, segment(pax=2))
            )
    assert values(warehouse.segments.read(), "pax") == [2]


def test_rebuild_preserves_shocks_cost_unit_and_backfill_run_history(
    spark, file, warehouse_dir
):
    job_args = (spark, file(), warehouse_dir)
    monthly_close.fact_financials(*job_args, cost_unit=1.0)
    scenarios.shocked_month_replace(*job_args, month="2023-01", pct=50)
    backfill = Backfill(open_stored_facts(*job_args, "WN"))
    backfill.run()

    traffic_rows = [traffic(month=1, dest="CCC"), traffic()]
    file(traffic=traffic_rows, fuel=[fuel(month=1, sdomt_cost=24_000.0), fuel()])
    monthly_close.fact_segments(*job_args)
    assert_same_rows(
        scenarios.shocked_month_replace(*job_args).select(
            "month", "fuel_cost", "labor_cost"
        ),
        [("2023-01", 36_000, 0), ("2023-07", 13_200, 10)],
    )
    assert backfill.read().isEmpty() and len(backfill.run()) == 3
    assert values(backfill.read(), "run_no", "fuel_cost") == [(2, 12_000), (2, 24_000)]


def test_refresh_closes_new_month_and_preserves_explicit_cost_unit(
    spark, file, warehouse_dir
):
    industry.all_carrier_economics(
        spark, file(traffic=[traffic()]), warehouse_dir, cost_unit=1.0
    )
    data_dir = file(traffic=[traffic(), traffic(month=1)])
    refreshed_df = stale_close_refresh(spark, data_dir, warehouse_dir)
    assert_same_rows(
        refreshed_df.select("month", "segments_changed", "close_no", "margin"),
        [("2023-01", True, 2, 38_000), ("2023-07", False, 1, 800 - 12_020)],
    )


def test_shocked_memo_preserves_baseline_and_does_not_compound_shocks(
    spark, file, warehouse_dir
):
    job_args = (spark, file(), warehouse_dir)
    memo.memo_tables(*job_args)
    baseline = list_data_files(warehouse_dir), top_routes(warehouse_dir)
    with pytest.raises(ArgumentError, match="No fuel shock is stored"):
        memo.memo_tables(*job_args, scenario="shocked")
    for pct, expected_cost in ((50, 18_000), (-25, 9000)):
        top_df = memo.shocked_memo(*job_args, pct=pct).filter("report = 'top'")
        assert values(top_df, "fuel_cost", "baseline_place", "baseline_casm") == [
            (expected_cost, 1, 0.064)
        ]
        (csv_row,) = top_routes(warehouse_dir, "shocked_top_routes")
        assert (
            float(csv_row["fuel_cost"]) == expected_cost
            and csv_row.keys() == baseline[1][0].keys()
        )
    assert (
        baseline[0] <= list_data_files(warehouse_dir)
        and top_routes(warehouse_dir) == baseline[1]
    )
    assert values(memo.shocked_memo(*job_args, month="2023-09"), "routes") == [0] * 8


def test_jobs_match_sql_spec_on_remaining_rows_after_withdrawal(
    spark, file, warehouse_dir, tmp_path
):
    job_args = (spark, file(tickets=FILING_ROWS["tickets"] * 2), warehouse_dir)
    memo.memo_tables(*job_args)
    filing_withdrawal(*job_args)
    assert top_routes(warehouse_dir) == []

    remaining_rows = FILING_ROWS | {
        "fuel": [row for row in FILING_ROWS["fuel"] if row != fuel()],
        "costs": [],
    }
    remaining_dir = write_tables(tmp_path / "remaining", **remaining_rows)
    for job in (
        industry.all_carrier_economics,
        memo.memo_tables,
        memo.stage_length_curve,
        scenarios.load_factor_shock,
        scenarios.shocked_month_replace,
        tie_outs.fleet_direct_costing,
        tie_outs.margin_sampling_error,
    ):
        assert_matches_sql_spec(job(*job_args), remaining_dir, job.__name__)


def test_direct_costing_does_not_use_stale_financials(spark, file, warehouse_dir):
    industry.all_carrier_financials(spark, file(), warehouse_dir)
    data_dir = file(costs=[cost(aircraft_type="B737-700", pilot_fly_ops="45")])
    direct_costs_df = tie_outs.fleet_direct_costing(spark, data_dir, warehouse_dir)
    assert_matches_sql_spec(direct_costs_df, data_dir, "fleet_direct_costing")
