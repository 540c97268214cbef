"""Tests for reading raw tables, storing facts, and exporting CSV files."""

import csv
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromargin import schemas
from aeromargin.errors import MissingColumnError
from aeromargin.sources import feeds
from aeromargin.sources.commits import read_committed_metadata, committing
from aeromargin.sources.csv_tables import read_csv, read_fact_csv, write_csv
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import MIN_BUCKETS, Table
from aeromargin.sources.warehouse import Warehouse
from tests.builders import (
    arrow,
    list_data_files,
    segment,
    make_segments_df,
    traffic,
    values,
)
from tests.comparison import assert_same_rows

JULY, AUGUST = segment(), segment(month="2023-08")


@pytest.fixture
def table(spark, warehouse_dir) -> Table:
    segments_table = Warehouse(spark, warehouse_dir).segments
    segments_table.overwrite(
        make_segments_df(spark, JULY, JULY | {"dest": "CCC"}, AUGUST)
    )
    return segments_table


def make_segment_keys_df(spark, *rows):
    return make_segments_df(spark, *rows).select(schemas.SEGMENT_KEY)


def test_read_fails_on_missing_required_column(spark, tmp_path):
    arrow_table = arrow(feeds.TRAFFIC.schema, [traffic()])
    path = feeds.TRAFFIC.path(str(tmp_path))
    pq.write_table(arrow_table.drop_columns(["remarks"]), path)
    assert values(feeds.TRAFFIC.read(spark, str(tmp_path)), "remarks") == [None]
    pq.write_table(arrow_table.drop_columns(["seats", "distance"]), path)
    with pytest.raises(MissingColumnError, match="seats, distance"):
        feeds.TRAFFIC.read(spark, str(tmp_path))


def test_each_carrier_has_a_folder_inside_the_warehouse(spark, warehouse_dir):
    folders = {
        Warehouse(spark, warehouse_dir, c).folder.path
        for c in (None, "WN", " wn", "../x")
    }
    assert len(folders) == 3
    assert {Path(folder).parent for folder in folders} == {Path(warehouse_dir)}


def test_replace_partitions_does_not_rewrite_other_months(spark, table):
    august_files = list_data_files(f"{table.folder.path}/month=2023-08")
    table.replace_partitions(make_segments_df(spark, JULY | {"pax": 1}))
    assert values(table.read(), "month", "pax") == [("2023-07", 1), ("2023-08", 800)]
    assert august_files <= list_data_files(table.folder.path)


def test_merge_inserts_updates_and_deletes_idempotently(spark, table):
    august_files = list_data_files(f"{table.folder.path}/month=2023-08")
    upserts = [JULY | {"pax": 1}, JULY | {"dest": "NEW"}]
    for _ in range(2):
        table.merge(
            make_segments_df(spark, *upserts),
            make_segment_keys_df(spark, *upserts, JULY | {"dest": "CCC"}),
        )
        assert_same_rows(table.read(), make_segments_df(spark, *upserts, AUGUST))
    assert august_files <= list_data_files(table.folder.path)
    assert not list_data_files(Path(table.folder.path).parent / "staging")


def test_single_carrier_upsert_rewrites_only_its_bucket(spark, warehouse_dir):
    root_folder = Folder(spark, warehouse_dir)
    table = Table(root_folder, "live", schemas.SEGMENTS, ["month"], by_carrier=True)
    rows = [segment(carrier=f"C{i}") for i in range(40)]
    table.overwrite(make_segments_df(spark, *rows))
    files_before = list_data_files(table.folder.path)
    table.upsert(make_segments_df(spark, rows[0] | {"pax": 1}), schemas.SEGMENT_KEY)
    assert (
        len(files_before) == MIN_BUCKETS
        and len(files_before - list_data_files(table.folder.path)) == 1
    )
    assert_same_rows(
        table.read(), make_segments_df(spark, rows[0] | {"pax": 1}, *rows[1:])
    )
    assert 1 <= table.read_around(make_segment_keys_df(spark, rows[0])).count() < 20


def test_merge_can_empty_and_repopulate_partition(spark, table):
    table.merge(make_segments_df(spark), make_segment_keys_df(spark, AUGUST))
    assert values(table.read(), "month") == ["2023-07", "2023-07"]
    assert spark.read.parquet(table.folder.path).count() == 2
    table.merge(make_segments_df(spark, AUGUST), make_segment_keys_df(spark, AUGUST))
    assert spark.read.parquet(table.folder.path).count() == 3


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_merge_recovers_from_interrupted_partition_swap(
    spark, table, monkeypatch, moves
):
    original_move_to = Folder.move_to
    allowed_moves = iter(range(moves))

    def move_or_fail(self, target):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move_to(self, target)

    updates = [JULY | {"dest": "CCC", "pax": 1}, AUGUST | {"dest": "NEW"}]
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Folder, "move_to", move_or_fail)
        table.merge(
            make_segments_df(spark, *updates), make_segment_keys_df(spark, *updates)
        )

    for pax in (2, 3):
        table.merge(
            make_segments_df(spark, JULY | {"pax": pax}),
            make_segment_keys_df(spark, JULY),
        )
    table.merge(make_segments_df(spark, AUGUST), make_segment_keys_df(spark, AUGUST))
    stored_rows = values(table.read(), "dest", "pax")
    assert stored_rows == [("BBB", 3), ("BBB", 800), ("CCC", 1), ("NEW", 800)]


def test_market_bucketing_splits_carrier_and_keeps_initial_bucket_count(
    spark, warehouse_dir
):
    def open_live_table(num_buckets: int) -> Table:
        root_folder = Folder(spark, warehouse_dir)
        return Table(
            root_folder,
            "live",
            schemas.SEGMENTS,
            ["month"],
            by_market=True,
            buckets=num_buckets,
        )

    rows = [segment(dest=f"{i:03d}") for i in range(200)]
    open_live_table(9).overwrite(make_segments_df(spark, *rows))
    files_before = list_data_files(f"{warehouse_dir}/live")
    open_live_table(2).upsert(
        make_segments_df(spark, rows[0] | {"pax": 1}), schemas.SEGMENT_KEY
    )
    assert (
        len(files_before) == 9
        and len(files_before - list_data_files(warehouse_dir)) == 1
    )
    assert_same_rows(
        open_live_table(2).read(),
        make_segments_df(spark, rows[0] | {"pax": 1}, *rows[1:]),
    )


def test_failed_write_preserves_existing_table_and_export(spark, table, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    rows_before = table.read().collect()
    export_path = warehouse.export_csv("segments", table.read())
    error_expr = F.expr("if(dest = 'CCC', raise_error('stopped for the test'), 0L)")
    failing_df = table.read().withColumn("pax", error_expr)
    for write in (table.overwrite, table.replace_partitions):
        with pytest.raises(Exception, match="stopped for the test"):
            write(failing_df)
    with pytest.raises(Exception, match="stopped for the test"):
        warehouse.export_csv("segments", failing_df)
    assert_same_rows(
        spark.read.parquet(table.folder.path).select(table.schema.names), rows_before
    )
    assert_same_rows(read_fact_csv(spark, export_path, "segments"), rows_before)
    assert not (warehouse.folder / "staging").names()
    assert values(table.overwrite(table.read().filter("dest = 'CCC'")), "dest") == [
        "CCC"
    ]


@pytest.mark.parametrize("moves", range(5))
def test_reader_sees_complete_commit_after_interrupted_publish(
    spark, table, monkeypatch, moves
):
    original_move_to = Folder.move_to
    allowed_moves = iter(range(moves))
    other_table = Table(table.parent, "other", schemas.SEGMENTS)

    def move_or_fail(self, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped for the test")
        original_move_to(self, target)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patched.setattr(Folder, "move_to", move_or_fail)
        with committing(table.parent) as commit:
            for target_table, partitions in (
                (table, ["month=2023-07", "month=2023-08"]),
                (other_table, None),
            ):
                target_table.stage(commit, make_segments_df(spark, JULY | {"pax": 1}))
                target_table.publish(commit, partitions)
            commit.note("state", "new")
    assert values(table.read(), "pax") == values(other_table.read(), "pax") == [1]
    assert read_committed_metadata(table.parent, "state") == "new"


def test_fingerprint_detects_same_size_rewrite_and_rename(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    file = tmp_path / "inner" / "part"
    fingerprints = []
    file.parent.mkdir()
    for mtime, text in enumerate(["100.0", "200.0"]):
        file.write_text(text)
        os.utime(file, (mtime, mtime))
        fingerprints += [folder.fingerprint(), folder.fingerprint()]
    file.rename(file.with_name("other"))
    assert len({*fingerprints, folder.fingerprint()}) == 3


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_multiple_splits(spark, tmp_path, setting, ending):
    rng = random.Random(0)
    fragments = ["a", "é", ",", '"', "\n", "\r\n", "\r", " ", "no,note\n1,"]
    notes = ["".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in range(600)]
    notes += [
        *["plain"] * 900,
        "spans,several,splits\n" * 200,
        *["a, b"] * 300,
        "last\n",
    ]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("No", "Note"), *enumerate(notes)]
        )
    schema = schemas.build_schema(no=schemas.BIGINT, note=schemas.STRING)
    with setting("spark.sql.files.maxPartitionBytes", "1000"):
        df = read_csv(spark, str(tmp_path / "notes.csv"), schema)
    actual_rows = df.select("*", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual_rows) == list(enumerate(notes))
    assert len({row[2] for row in actual_rows}) > 8


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (['a,b\n1,"open\n2,x\n'], "never closed"),
        (['a,b\n1,5" nail\n2,x\n3,7" nail\n'], "stray quote"),
        (['a,b\n1,"x\ny"\n', "b,a\nx,2\n"], "same header"),
        (['a,b\r1,"x\ry"\r'], "line feeds"),
        (['a,b\njunk,"x\ny"\n'], "MALFORMED_RECORD"),
    ],
)
def test_malformed_csv_raises_instead_of_misaligning_rows(
    spark, tmp_path, texts, complaint
):
    # These files are deliberately malformed.
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    schema = schemas.build_schema(a=schemas.BIGINT, b=schemas.STRING)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), schema).collect()


def test_csv_round_trip_preserves_edge_case_codes_and_numeric_precision(
    spark, tmp_path
):
    codes = ["007", "1E3", " A ", 'a,"b"', "\\", "#x", "NULL", "NaN", "\té"]
    codes += ["l\nf", "c\r\nr", "c\r"]
    rows = [
        segment(carrier=code, origin=code, block_hours=0.1 + 0.2, rpms=None)
        for code in codes
    ]
    original_df = make_segments_df(spark, *rows)
    write_csv(original_df.repartition(2), str(tmp_path / "segments"))
    round_trip_df = read_fact_csv(spark, str(tmp_path / "segments"), "segments")
    assert sorted(round_trip_df.collect()) == sorted(original_df.collect())


def test_fares_csv_with_partial_schema_is_accepted_when_carrier_is_given(
    spark, tmp_path
):
    path = tmp_path / "fares.csv"
    path.write_text(
        "month,dest,origin,Yield_Est,avg_fare,pax,note\n2023-07,007,AAA,0.15,,12,x\n"
    )
    fares_df = read_fact_csv(spark, str(path), "fares", carrier="WN")
    assert [*fares_df.first()] == [
        "WN",
        "2023-07",
        "AAA",
        "007",
        0.15,
        None,
        12,
        None,
        None,
    ]
    with pytest.raises(MissingColumnError, match="carrier"):
        read_fact_csv(spark, str(path), "fares")
