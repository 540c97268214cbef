"""Tests for CSV ingestion from a table and from directories. All file contents are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest

from aeromargin.operators.extracts.vocabulary import STANDARD_VOCABULARY
from aeromargin.plans import extracts
from aeromargin.plans.inputs import open_extracts
from aeromargin.plans.trace.loading import delivered_cells
from aeromargin.sources import feeds
from tests.builders import extract, values, write_tables
from tests.comparison import assert_matches_sql_spec

FUEL_HEADER = "Year,Month,Carrier,TSGallons,TSCost"


def make_large_fuel_csv(num_lines: int) -> str:
    """Build a fuel CSV where cost equals the line number and every 1000th line is malformed."""
    body = (
        f"2023,7,WN,1,{line_no}" if line_no % 1000 else 'a"b'
        for line_no in range(2, num_lines + 1)
    )
    return "\r\n".join([FUEL_HEADER, *body])


def assert_numbered_in_order(lines_df, num_lines: int) -> None:
    assert values(lines_df.filter("reason = 'malformed'"), "line_no") == [
        *range(1000, num_lines + 1, 1000)
    ]
    valid_df = lines_df.filter("reason IS NULL")
    assert (
        valid_df.filter("int(texts[4]) = line_no").count()
        == num_lines - 1 - num_lines // 1000
    )


def test_long_text_preserves_line_numbers_across_blocks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, extracts=[extract(1, "fuel", make_large_fuel_csv(6001))]
    )
    assert_numbered_in_order(open_extracts(spark, data_dir).lines, 6001)


def test_large_file_preserves_line_numbers_across_splits(spark, tmp_path, setting):
    (tmp_path / "fuel").mkdir()
    (tmp_path / "fuel" / "big one.csv").write_bytes(
        make_large_fuel_csv(6001).encode("utf-8-sig")
    )
    with setting("spark.sql.files.maxPartitionBytes", "16k"):
        lines_df = open_extracts(spark, str(tmp_path)).lines
        assert lines_df.rdd.getNumPartitions() > 5
        assert_numbered_in_order(lines_df, 6001)


def test_handles_empty_compressed_nested_and_unexpected_files(
    spark, tmp_path, warehouse_dir
):
    landing_dir = tmp_path / "landing zone"
    for subdir in ("fuel", "fuel/été #2", "fule", "."):
        (landing_dir / subdir).mkdir(parents=True, exist_ok=True)
        (landing_dir / subdir / "july.csv.gz").write_bytes(
            gzip.compress(make_large_fuel_csv(3).encode())
        )
    (landing_dir / "fuel" / "empty.CSV").touch()
    for invalid_name in ("a.csv.bak", "b.txt", "été #2/_c.csv"):
        (landing_dir / "fuel" / invalid_name).write_text(make_large_fuel_csv(3))
    assert values(
        extracts.csv_fuel_load(spark, str(landing_dir)), "fuel_expense", "files"
    ) == [(10, 2)]
    quarantine_df = extracts.extract_quarantine(spark, str(landing_dir), warehouse_dir)
    assert values(quarantine_df, "feed", "reason") == [
        (None, "unknown_feed"),
        ("fuel", "hidden_name"),
        ("fuel", "no_header"),
        ("fuel", "not_csv"),
        ("fuel", "not_csv"),
        ("fule", "unknown_feed"),
    ]


@pytest.mark.parametrize(("source", "files"), [(".", 2), ("july.csv", 1)])
def test_single_feed_load_accepts_flat_directory_or_file(
    spark, tmp_path, source, files
):
    for name in ("july.csv", "july again.csv"):
        (tmp_path / name).write_text(make_large_fuel_csv(2))
    assert values(extracts.csv_fuel_load(spark, str(tmp_path / source)), "files") == [
        files
    ]


def test_month_close_from_files_matches_table_source(
    spark, awkward_dir, tmp_path, job_log
):
    for file in pq.read_table(feeds.EXTRACT_FILES.path(awkward_dir)).to_pylist():
        feed_dir = tmp_path / str(file["feed"])
        feed_dir.mkdir(exist_ok=True)
        (feed_dir / f"file{file['file_id']}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    economics_df = extracts.csv_month_close(spark, str(tmp_path))
    assert not economics_df.isEmpty()
    assert_matches_sql_spec(economics_df, awkward_dir, "csv_month_close")
    for message in ("refused files", "refused lines", "segments rows", "fares rows"):
        assert message in job_log.text


def test_lines_are_split_into_cells_or_kept_raw_if_malformed(spark, tmp_path):
    (tmp_path / "any.csv").write_text('a,"b,c"\n\nx"y,z\n', encoding="utf-8-sig")
    cells_df = delivered_cells(spark, str(tmp_path / "any.csv"))
    assert values(cells_df, "line_no", "column_no", "cell", "badly_quoted") == [
        (1, 1, "a", False),
        (1, 2, "b,c", False),
        (3, 0, 'x"y,z', True),
    ]


def test_rejected_file_report_lists_candidate_column_names(
    spark, awkward_dir, warehouse_dir
):
    extracts.csv_fuel_load(spark, awkward_dir, warehouse_dir)
    rejected_df = spark.read.parquet(f"{warehouse_dir}/all_carriers/refused_fuel_files")
    missing_fields = rejected_df.filter("file_id = -10").first().lacks
    assert missing_fields.startswith(
        "carrier (tried CARRIER, UNIQUECARRIER, AIRLINEID); cost (tried STDOM"
    )


def test_records_column_mapping_and_unit_per_cost_file(
    spark, awkward_dir, warehouse_dir
):
    extracts.csv_cost_load(spark, awkward_dir, warehouse_dir)
    files_df = spark.read.parquet(f"{warehouse_dir}/all_carriers/cost_files").filter(
        "file_id < 0"
    )
    assert values(files_df, "file_id", "unit", "buckets.chosen") == [
        (-12, 1000, [["WAGES"], ["MAINT"], ["STATION"]]),
        (
            -11,
            1,
            [["GROUND_PERSONNEL", "OTHER_FLT"], ["REPAIRS"], ["GROUND_PERSONNEL"]],
        ),
    ]


def test_aliases_resolve_missing_fields_and_override_bucket_columns(spark, tmp_path):
    text = (
        "Year,Quarter,Unique Carrier,Wages,Maint,Tot Air Op Expenses,Landing Fees\n"
        "2023,3,WN,3,6,900,9"
    )
    data_dir = write_tables(tmp_path, extracts=[extract(1, "costs", text)])
    assert extracts.csv_cost_load(spark, data_dir).isEmpty()
    aliases = ("costs.carrier=UNIQUE_CARRIER", "costs.station_other=LANDING_FEES")
    costs_df = extracts.csv_cost_load(spark, data_dir, aliases=aliases)
    assert values(costs_df, "labor_expense", "station_other") == [(1000, 3000)] * 3


@pytest.mark.parametrize(
    "alias", ["fuel.labor=PAY", "cargo.year=YR", "fuel.cost=it's", "COST"]
)
def test_rejects_malformed_alias(alias):
    with pytest.raises(ValueError, match="feed.field=NAME"):
        STANDARD_VOCABULARY.with_aliases([alias])
