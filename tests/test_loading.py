"""Tests for how much raw data a load scans and what it publishes when validation fails."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aeromargin.errors import DataQualityError
from aeromargin.plans import monthly_close
from aeromargin.plans.facts import BASE_FACTS, open_stored_facts
from aeromargin.plans.intake import feed_landing
from aeromargin.plans.trace.loading import delivered_cells
from aeromargin.sources import feeds
from tests.builders import (
    cost,
    list_data_files,
    append_data_file,
    fuel,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql_spec


def test_tickets_are_audited_and_aggregated_in_single_scan(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    tickets = [
        ticket(),
        ticket(quarter=5),
        ticket(quarter=5, origin=None),
        ticket(year=None),
    ]
    data_dir = write_tables(tmp_path / "raw", traffic=[traffic()], tickets=tickets)
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = feeds.Feed.read

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_and_count(feed, *args):
        df = original_read(feed, *args)
        return df.mapInArrow(count_rows, df.schema) if feed == feeds.TICKETS else df

    monkeypatch.setattr(feeds.Feed, "read", read_and_count)
    fares_df = monthly_close.fact_fares(spark, data_dir, warehouse_dir)
    assert_matches_sql_spec(fares_df, data_dir, "fact_fares")
    assert rows_scanned.value == len(tickets)
    audit_df = spark.read.parquet(
        f"{warehouse_dir}/carrier_WN/impossible_periods_db1b_tickets"
    )
    assert values(audit_df, "period", "count") == [
        ("quarter 3 of null", 1),
        ("quarter 5 of 2023", 2),
    ]


def test_strict_mode_publishes_no_facts_when_audit_fails(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(tmp_path / "raw", traffic=[traffic()], tickets=[ticket()])
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, "WN", strict=True, month="2023-07"
    )
    facts.rebuild(*BASE_FACTS)
    versions_before = facts.versions
    tickets = [ticket(passengers="9"), ticket(year=2019, quarter=0)]
    write_tables(tmp_path / "raw", traffic=[traffic(passengers=1.0)], tickets=tickets)
    with pytest.raises(DataQualityError, match="quarter 0 of 2019"):
        facts.rebuild(*BASE_FACTS)
    assert facts.versions == versions_before
    assert (
        values(facts.segments, "pax") == [800] and max(values(facts.fares, "pax")) == 2
    )


def test_landing_table_is_clustered_by_carrier_and_supports_filter_pushdown(
    spark, awkward_dir, warehouse_dir, setting, capsys
):
    with (
        setting("spark.sql.shuffle.partitions", "12"),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        feed_landing(spark, awkward_dir, warehouse_dir)
    with setting("spark.sql.maxMetadataStringLength", "2000"):
        open_stored_facts(
            spark, awkward_dir, warehouse_dir, " wn"
        ).inputs.tickets().explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "EqualTo(clean_carrier,WN)" in pushed_filters

    files = list_data_files(f"{warehouse_dir}/landing/db1b_tickets/rows")
    carriers_per_file = [
        pq.ParquetFile(file).read()["clean_carrier"].drop_null().to_pylist()
        for file in files
    ]
    assert carriers_per_file == list(map(sorted, carriers_per_file))
    carrier_sets = list(map(set, carriers_per_file))
    assert len(files) == 12 and carrier_sets.count({"WN"}) >= 2
    assert sum(carriers > {"WN"} for carriers in carrier_sets) <= 2
    economics_df = monthly_close.route_economics(spark, awkward_dir, warehouse_dir)
    assert_matches_sql_spec(economics_df, awkward_dir, "route_economics")


def test_landing_table_is_bypassed_when_stale_and_loaded_incrementally(
    spark, tmp_path, warehouse_dir
):
    initial_rows = {
        "traffic": traffic(),
        "tickets": ticket(),
        "fuel": fuel(),
        "costs": cost(),
    }
    for feed, row in initial_rows.items():
        data_dir = append_data_file(tmp_path / "raw", feed, row)

    def read_traffic() -> tuple[bool, list[str]]:
        df = open_stored_facts(spark, data_dir, warehouse_dir, "WN").inputs.traffic()
        return all("/landing/" in file for file in df.inputFiles()), values(df, "dest")

    feed_landing(spark, data_dir, warehouse_dir)
    initial_files = list_data_files(f"{warehouse_dir}/landing/t100_traffic/rows")
    assert read_traffic() == (True, ["BBB"])
    append_data_file(tmp_path / "raw", "traffic", traffic(carrier="wn\t", dest="NEW"))
    assert read_traffic() == (False, ["BBB", "NEW"])
    feed_landing(spark, data_dir, warehouse_dir)
    assert read_traffic() == (True, ["BBB", "NEW"]) and initial_files < list_data_files(
        warehouse_dir
    )


def test_line_numbers_survive_split_size_change_without_checkpointing_lines(
    spark, tmp_path, setting
):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part*"))

    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 30_001))
        )
    files_before = list_checkpoint_files()
    with setting("spark.sql.files.maxPartitionBytes", "50000"):
        cells_df = delivered_cells(spark, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files() - files_before)
        < 10_000
    )
    assert cells_df.filter("line_no = int(cell)").count() == 60_000
