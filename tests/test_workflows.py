"""End-to-end workflow tests on user-supplied files and a stored close. All data is synthetic."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aeromargin.errors import ArgumentError, DataQualityError, MissingColumnError
from aeromargin.functions.classes import STAGE_LABELS
from aeromargin.plans import (
    backfill,
    dashboard,
    extracts,
    memo,
    monthly_close,
    reports,
    scenarios,
    tie_outs,
)
from aeromargin.plans.intake import flat_folder_intake
from aeromargin.plans.review import csv_close_review
from aeromargin.plans.supplied import allocate_fact_files, review_fact_files
from aeromargin.plans.withdrawals import filing_withdrawal
from aeromargin.policy import AllocationPolicy
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.sources.warehouse import Warehouse
from tests.builders import (
    FEEDS,
    cost,
    list_data_files,
    extract,
    fuel,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql_spec

TRAFFIC_HEADER = (
    "YEAR,MONTH,CARRIER,ORIGIN,DEST,AIRCRAFT_TYPE,"
    "DEPARTURES_PERFORMED,RAMP_TO_RAMP,SEATS,PASSENGERS,DISTANCE"
)
# Two routes: BBB has 25% of the block hours and 75% of the departures.
FILES = {
    "traffic": f"{TRAFFIC_HEADER}\n2023,7,WN,AAA,BBB,X,30,600,1000,800,500\n"
    "2023,7,WN,AAA,CCC,X,10,1800,1000,800,500\n2023,7,ZZ,AAA,CCC,X,1,1,1,1,1\n2023,13,WN,,,,,,,,\n",
    "fuel": "Year,Month,Carrier,TSGallons,TSCost\n2023,7,WN,100,4000\n",
    "costs": "Year,Quarter,Carrier,Wages,Maint,Station\n2023,3,WN,24,12,6\n",
    "tickets": "Year,Quarter,Origin,Dest,Carrier,Pax,MktFare\n2023,3,AAA,BBB,WN,400,40000\n",
}
# Allocate all labor by departures, half of maintenance by block hours, and no station cost.
WEIGHTS = {"labor": {"departures": 1.0}, "maintenance": {"block_hours": 0.5}}


@pytest.fixture
def flat_dir(tmp_path) -> Path:
    csv_dir = tmp_path / "flat"
    csv_dir.mkdir()
    for index, csv_text in enumerate(FILES.values()):
        (csv_dir / f"{index}.csv").write_text(csv_text)
    return csv_dir


def test_csv_close_propagates_policy_to_downstream_jobs(spark, flat_dir, warehouse_dir):
    job_args = (spark, str(flat_dir), warehouse_dir)
    close_df = extracts.csv_month_close(
        *job_args, policy=AllocationPolicy(weights=WEIGHTS)
    )
    expected_margins = [
        ("BBB", 40_000 - 1000 - 6000 - 500),
        ("CCC", 50_000 - 3000 - 2000 - 1500),
    ]
    assert values(close_df, "dest", "margin") == expected_margins

    ratios = values(
        tie_outs.cost_reconciliation(*job_args), "cost_bucket", "allocated_ratio"
    )
    assert ratios == [
        ("fuel", 1),
        ("labor", 1),
        ("maintenance", 0.5),
        ("station_other", 0),
    ]
    deltas_df = scenarios.fuel_scenario(*job_args)
    assert values(deltas_df, "dest", "margin_b") == expected_margins
    assert values(deltas_df, "dest", "delta_margin") == [("BBB", -100), ("CCC", -300)]
    shocked_df = scenarios.load_factor_shock(*job_args, points=(2,))
    assert values(shocked_df, "margin") == pytest.approx([32_500 + 1000, 43_500 + 1250])
    assert values(reports.network_summary(*job_args), "carrier", "routes") == [
        ("WN", 2)
    ]
    manifest_df = dashboard.dashboard_publish(*job_args)
    assert manifest_df.filter("dataset = 'heatmap'").first().margin == pytest.approx(
        76_000
    )
    restored_df = scenarios.shocked_month_replace(*job_args, scenario="baseline")
    assert values(restored_df, "dest", "margin") == expected_margins
    assert (
        values(backfill.economics_backfill_restart(*job_args), "dest", "margin")
        == expected_margins
    )

    extracts.csv_month_close(*job_args, carrier="ZZ")
    with pytest.raises(ArgumentError, match="WN.*ZZ"):
        reports.network_summary(*job_args)
    assert reports.network_summary(*job_args, carrier="WN").count() == 1


def test_csv_close_reads_only_specified_files(spark, flat_dir):
    (flat_dir / "resent.csv").write_text(FILES["fuel"])
    close_df = extracts.csv_month_close(
        spark, str(flat_dir), files=("0.csv", f"{flat_dir}/1.csv")
    )
    assert values(close_df, "dest", "total_cost") == [("BBB", 1000), ("CCC", 3000)]


def test_review_returns_five_scenarios_and_lists_unreconciled_buckets(
    spark, tmp_path, warehouse_dir
):
    settings = [
        {
            "config_name": "drifting",
            "cost_bucket": bucket,
            "setting": driver,
            "amount": weight,
        }
        for bucket, weights in WEIGHTS.items()
        for driver, weight in weights.items()
    ]
    extract_rows = [
        extract(file_id, *file) for file_id, file in enumerate(FILES.items())
    ]
    data_dir = write_tables(tmp_path / "raw", extracts=extract_rows, settings=settings)
    expected = [
        (
            "2023-07",
            fuel_pct,
            lf_points,
            2,
            revenue,
            fuel_cost,
            8000,
            2000,
            0,
            revenue - fuel_cost - 10_000,
        )
        + (revenue / 1e6, (fuel_cost + 10_000) / 1e6, "maintenance,station_other")
        for fuel_pct, lf_points, revenue, fuel_cost in [
            (0, 0, 90_000, 4000),
            (-10, 0, 90_000, 3600),
            (10, 0, 90_000, 4400),
            (0, -2, 87_750, 4000),
            (0, 2, 92_250, 4000),
        ]
    ]
    for _ in range(2):
        assert_same_rows(csv_close_review(spark, data_dir, warehouse_dir), expected)
    assert (
        spark.read.parquet(f"{warehouse_dir}/carrier_WN/scenario_routes").count() == 10
    )
    assert spark.read.parquet(f"{warehouse_dir}/carrier_WN/reconciliation").count() == 4
    assert (
        dashboard.Dashboard(Warehouse(spark, warehouse_dir, "WN"))
        .read("rankings")
        .count()
        == 4
    )
    assert csv_close_review(spark, data_dir, configuration="absent").isEmpty()


def test_review_rejects_policy_file_with_unknown_weight(
    spark, flat_dir, tmp_path, job_log
):
    (tmp_path / "typo.json").write_text(
        json.dumps({"labor": {"weights": {"hours": 1}}})
    )
    assert csv_close_review(
        spark, str(flat_dir), configuration=f"{tmp_path}/typo.json"
    ).isEmpty()
    assert "labor.hours" in job_log.text


def test_intake_reports_status_of_every_file_and_feeds_monthly_close(
    spark, flat_dir, warehouse_dir
):
    invalid_files = {
        "notes.txt": FILES["fuel"],
        "_draft.csv": FILES["fuel"],
        "empty.CSV": "",
        "names.csv": "first,last\na,b\n",
        "both.csv": "Year,Month,Quarter,Carrier,TSGallons,TSCost,Wages,Maint,Station\n1,2,3\n",
    }
    for file_name, content in invalid_files.items():
        (flat_dir / file_name).write_text(content)
    report_df = flat_folder_intake(spark, str(flat_dir), warehouse_dir).drop("file_id")
    assert values(report_df, *report_df.columns) == [
        ("0.csv", "loaded", "traffic", 3, 1),
        ("1.csv", "loaded", "fuel", 1, 0),
        ("2.csv", "loaded", "costs", 1, 0),
        ("3.csv", "loaded", "tickets", 1, 0),
        ("_draft.csv", "hidden_name", None, 0, 0),
        ("both.csv", "ambiguous", None, 0, 0),
        ("empty.CSV", "no_header", None, 0, 0),
        ("names.csv", "unknown_layout", None, 0, 0),
        ("notes.txt", "not_csv", None, 0, 0),
    ]
    assert (
        spark.read.parquet(f"{warehouse_dir}/all_carriers/intake_quarantine").count()
        == 6
    )
    close_df = extracts.csv_month_close(spark, warehouse_dir, from_intake=True)
    assert values(close_df, "revenue") == [40_000, 50_000]
    assert sum(values(close_df, "total_cost")) == pytest.approx(18_000)


def test_intake_ignores_feed_labels_in_extracts_table(spark, tmp_path):
    extract_rows = [
        extract(1, "costs", FILES["fuel"]),
        extract(2, "fuel", "", file_name="2.csv "),
    ]
    report_df = flat_folder_intake(spark, write_tables(tmp_path, extracts=extract_rows))
    assert values(report_df, "status", "detected_feed") == [
        ("loaded", "fuel"),
        ("not_csv", None),
    ]


@pytest.fixture
def facts_dir(tmp_path) -> str:
    fact_files = {
        "fact_segments.csv": ",Dest,origin,month,fleet_type,departures,block_hours,ASMs,RPMs,pax\n"
        "0,007, A ,2023-07,1E3,3.0,,1000,800,8\n1,BBB,AAA,2023-07,X,1,5,,,\n"
        "2,BBB,AAA,2023-08,X,1,5,1000,400,4\n3,BBB,AAA,2023-09,X,1,5,1,1,1\n",
        "fact_financials.csv": "month,fuel_expense,labor_expense,maint_expense,station_other\n"
        "2023-07,100,,50,80\n2023-08,10,10,10,10\n",
        "fact_fares.csv": "month,origin,dest,yield_est,note\n2023-07, A ,007,0.5,x\n"
        "2023-08,AAA,BBB,,y\n",
    }
    for file_name, content in fact_files.items():
        (tmp_path / file_name).write_text(content)
    return str(tmp_path)


def test_fact_file_allocation_handles_missing_values(
    spark, facts_dir, warehouse_dir, job_log
):
    economics_df = allocate_fact_files(spark, facts_dir, warehouse_dir)
    columns = ("month", "origin", "dest", "revenue", "labor_cost", "total_cost", "casm")
    assert values(economics_df, *columns) == [
        ("2023-07", " A ", "007", 400, None, 70, 0.07),
        ("2023-07", "AAA", "BBB", 0, None, 160, None),
        ("2023-08", "AAA", "BBB", 50, 10, 40, 0.04),
    ]
    csv_files = Path(warehouse_dir, "carrier_WN/csv/supplied_economics").glob("*.csv")
    exported_rows = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(row["labor_cost"] for row in exported_rows) == ["", "", "10.0"]
    assert "Wrote 3 economics rows" in job_log.text
    assert allocate_fact_files(spark, facts_dir, month="2023-08").count() == 1


def test_fact_file_allocation_raises_on_missing_required_column(spark, facts_dir):
    with pytest.raises(MissingColumnError, match="yield_est"):
        allocate_fact_files(spark, facts_dir, fares=f"{facts_dir}/fact_segments.csv")


def test_full_review_runs_from_fact_files_alone(spark, facts_dir, warehouse_dir):
    def read_review_csv(table: str) -> list[dict]:
        (file,) = Path(warehouse_dir, "carrier_WN/csv/review").glob(f"{table}/*.csv")
        return list(csv.DictReader(file.read_text().splitlines()))

    job_args = (spark, facts_dir, warehouse_dir)
    expected = [
        ("2023-07", "baseline", 2, 0.4, 0.07, 170, 170, 1, 0.001, 2, 1, 0),
        ("2023-07", "shocked", 2, 0.4, 0.07, 160, 160, 1, 0.001, 2, 1, 0),
        ("2023-08", "baseline", 1, 0.05, 0.04, 10, 10, 1, 0.001, 1, 0, 0),
        ("2023-08", "shocked", 1, 0.05, 0.041, 9, 9, 1, 0.001, 1, 0, 0),
    ]
    for _ in range(2):
        assert_same_rows(review_fact_files(*job_args), expected)
    july_partition = "for_month=2023-07/scenario=shocked"
    bottom_routes = read_review_csv(f"bottom_routes/{july_partition}")
    assert [row["dest"] for row in bottom_routes] == ["BBB", "007"] and len(
        bottom_routes[0]
    ) == 19
    assert [row["dest"] for row in read_review_csv(f"top_ten/{july_partition}")] == [
        "007",
        "BBB",
    ]
    assert [
        row["stage_bin"]
        for row in read_review_csv(f"stage_length_curve/{july_partition}")
    ] == [*STAGE_LABELS]
    deltas = read_review_csv("top_ten_deltas/for_month=2023-07")
    assert [row["delta_margin"] for row in deltas] == ["0.0", "-10.0"]
    checks_df = spark.read.parquet(f"{warehouse_dir}/carrier_WN/segment_checks")
    assert "2023-09" in values(checks_df, "month")

    assert values(monthly_close.segment_quality_checks(*job_args), "failed_rows") == [
        0,
        1,
    ]
    assert values(scenarios.fuel_scenario(*job_args), "delta_margin") == [-10, 0]
    assert values(memo.memo_tables(*job_args), "margin") == [-160, -160, 330, 330]
    shocked_df = memo.memo_tables(*job_args, scenario="shocked")
    assert values(shocked_df, "margin") == pytest.approx([-170, -170, 330, 330])


def test_review_enforces_optional_quality_gate_and_rejects_malformed_months(
    spark, facts_dir, warehouse_dir
):
    with pytest.raises(DataQualityError, match="asms_cover_rpms$"):
        review_fact_files(spark, facts_dir, gate=True)
    Path(facts_dir, "named.csv").write_text(
        "month,origin,dest,yield_est\nJuly,AAA,BBB,1\n"
    )
    with pytest.raises(ArgumentError, match="July"):
        review_fact_files(spark, facts_dir, warehouse_dir, fares="named.csv")
    assert not list_data_files(warehouse_dir)


def test_withdrawal_matches_full_close_of_remaining_rows(spark, awkward_dir, tmp_path):
    def read_remaining_rows(
        feed: str, period_col: str = "year", withdrawn_period: int = 0
    ) -> list[dict]:
        rows = pq.read_table(FEEDS[feed].path(awkward_dir)).to_pylist()
        deduplicated_rows = {
            repr(row | {"received_at": None}): row for row in rows
        }.values()
        withdrawn_key = ("WN", 2023, withdrawn_period)
        return [
            row
            for row in deduplicated_rows
            if (
                (row.get("carrier") or "").strip().upper(),
                row["year"],
                row[period_col],
            )
            != withdrawn_key
        ]

    def get_segment_key(row: dict) -> tuple:
        return tuple(row[column] for column in SEGMENT_KEY)

    remaining_rows = {
        feed: read_remaining_rows(feed) for feed in ("traffic", "tickets")
    }
    remaining_rows |= {
        "fuel": read_remaining_rows("fuel", "month", 7),
        "costs": read_remaining_rows("costs", "quarter", 3),
    }
    rebuilt_close = run_sql_spec(
        write_tables(tmp_path, **remaining_rows), "all_carrier_economics"
    )
    original_close = run_sql_spec(awkward_dir, "all_carrier_economics")
    prior_margins = {get_segment_key(row): row["margin"] for row in original_close}
    result_df = filing_withdrawal(spark, awkward_dir)
    expected = [
        (*map(row.get, result_df.columns[:-1]), prior_margins.get(get_segment_key(row)))
        for row in rebuilt_close
    ]
    assert_same_rows(result_df, expected)


def test_withdrawals_accumulate_clear_memo_and_preserve_other_quarters(
    spark, tmp_path, warehouse_dir
):
    flights = [traffic(month=1), traffic(), traffic(month=8)]
    fuel_rows = [fuel(month=1), fuel(), fuel(month=8), fuel(month=8)]
    data_dir = write_tables(
        tmp_path / "raw", traffic=flights, fuel=fuel_rows, costs=[cost()]
    )

    def run_withdrawal(*entries: str) -> list[tuple]:
        economics_df = filing_withdrawal(
            spark, data_dir, warehouse_dir, withdraw=entries
        )
        return values(economics_df, "month", "total_cost", "prior_margin")

    january_row = ("2023-01", 12_000, 38_000)
    assert run_withdrawal("fuel:wn:2023-07", "costs:WN:2023-Q3") == [
        january_row,
        ("2023-08", 24_000, 6000),
    ]
    january_files = list_data_files(
        f"{warehouse_dir}/all_carriers/economics/month=2023-01"
    )
    assert run_withdrawal("copies", "fuel:WN:2023-07") == [
        january_row,
        ("2023-08", 12_000, 6000),
    ]
    assert january_files <= list_data_files(f"{warehouse_dir}/all_carriers/economics")
    assert spark.read.csv(
        f"{warehouse_dir}/all_carriers/csv/top_routes", header=True
    ).isEmpty()
    withdrawn_df = spark.read.parquet(
        f"{warehouse_dir}/all_carriers/withdrawn_p12a_fuel"
    )
    expected_reasons = [(7, "withdrawn_filing", 1), (8, "surplus_copy", 1)]
    assert values(withdrawn_df, "month", "reason", "copies") == expected_reasons
    with pytest.raises(ArgumentError, match="fuel:WN:2023-Q3"):
        run_withdrawal("fuel:WN:2023-Q3")
