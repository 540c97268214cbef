"""Tests for query plans and for code paths triggered only by large or skewed data."""

import random
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aeromargin import session
from aeromargin.errors import AeromarginError
from aeromargin.operators import fare_spread, ordering, skew
from aeromargin.operators.joins import (
    broadcast_if_small,
    join_summary,
    materialize_and_measure,
)
from aeromargin.operators.ordering import with_running_totals
from aeromargin.operators.rankings import rank_routes
from aeromargin.operators.segments import build_segments
from aeromargin.operators.stage_length import monthly_curves
from aeromargin.plans import markets, network, reports, scenarios
from aeromargin.plans.facts import open_facts, open_stored_facts
from aeromargin.plans.inputs import DeliveredFiles, RawTables, open_extracts
from aeromargin.schemas import BIGINT, DOUBLE, STRING, build_schema
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from tests.builders import frame
from tests.comparison import assert_matches_sql_spec, assert_same_rows
from tests.shuffles import measure_shuffle

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def small_keys_count_as_hot(monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 40 END AS key"
    return spark.range(4000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_summary_matches_plain_join_above_broadcast_threshold(
    spark, setting, skewed, how
):
    summary_df = spark.range(30).selectExpr("id AS key", "id * 10 AS total")
    with setting(BROADCAST_THRESHOLD_KEY, "100b"):
        joined_df = join_summary(skewed, summary_df, ["key"], how)
        assert_same_rows(joined_df, skewed.join(summary_df, "key", how))


@pytest.mark.parametrize("partitions", [1, 8])
def test_hot_key_is_distributed_across_partitions(spark, setting, skewed, partitions):
    skewed = skewed.coalesce(partitions)
    summary_df = spark.range(40).selectExpr("id AS key")
    with (
        setting(BROADCAST_THRESHOLD_KEY, "-1"),
        setting("spark.sql.shuffle.partitions", "16"),
        setting("spark.sql.adaptive.enabled", "false"),
        setting("spark.sql.maxSinglePartitionBytes", "1b"),
    ):
        joined_df = join_summary(skewed, summary_df, ["key"])
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(rows_per_partition.values()) < 1200


@pytest.mark.parametrize(("limit", "broadcast"), [("1MB", True), ("100b", False)])
def test_keys_are_broadcast_only_within_threshold(
    spark, setting, plan_of, skewed, limit, broadcast
):
    with setting(BROADCAST_THRESHOLD_KEY, limit):
        keys_df = broadcast_if_small(
            spark.range(10**6).selectExpr("id % 30 AS key").distinct()
        )
        assert (
            "Broadcast" in plan_of(skewed.join(keys_df, "key", "left_semi"))
        ) == broadcast


def test_size_estimate_includes_string_and_array_contents(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "array_repeat(id, 100) AS many"
    )
    assert materialize_and_measure(wide_df)[1] >= 10 * (1000 + 800)
    assert materialize_and_measure(wide_df.limit(0))[1] == 0


def test_sliced_running_totals_match_single_window_per_group(spark, setting):
    rng = random.Random(2)
    groups = rng.choices(["hot", "warm", *"abcdefgh"], [40, 10, *[1] * 8], k=3000)
    rows = [
        {"g": g, "id": i, "x": float(rng.randint(-5, 5))} for i, g in enumerate(groups)
    ]
    rows = frame(spark, build_schema(g=STRING, id=BIGINT, x=DOUBLE), rows)
    order_by = [F.desc("x"), "id"]
    group_window = Window.partitionBy("g")
    expected_df = rows.select(
        "*",
        F.row_number().over(group_window.orderBy(order_by)),
        F.count("*").over(group_window),
        F.sum("x").over(group_window.orderBy(order_by)),
        F.sum("x").over(group_window),
    )
    with setting("spark.sql.shuffle.partitions", "5"):
        actual_df = with_running_totals(rows, ["g"], order_by, {"n": "1", "x": "x"})
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "job",
    [
        markets.market_fare_percentiles,
        markets.fare_outliers,
        reports.profit_concentration,
        scenarios.fuel_shock_rank_shifts,
    ],
)
def test_ordered_results_are_exact_when_hot_groups_are_sliced(
    spark, awkward_dir, monkeypatch, job
):
    slice_offsets_spy = Mock(wraps=ordering._slice_offsets)
    monkeypatch.setattr(ordering, "_slice_offsets", slice_offsets_spy)
    monkeypatch.setattr(skew, "PIECES_PER_PARTITION", 64)
    assert_matches_sql_spec(job(spark, awkward_dir), awkward_dir, job.__name__)
    assert slice_offsets_spy.called


@pytest.mark.parametrize(
    "job",
    [network.hub_rank, network.hub_reach_costs, network.network_components],
)
def test_salted_joins_match_sql_spec_with_broadcast_disabled(
    spark, setting, small_dir, monkeypatch, job
):
    monkeypatch.setattr(skew, "PIECES_PER_PARTITION", 16)
    with setting(BROADCAST_THRESHOLD_KEY, "-1"):
        assert_matches_sql_spec(job(spark, small_dir), small_dir, job.__name__)


def test_allocation_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, plan_of):
    plan = plan_of(open_facts(spark, small_dir).economics)
    assert not [node for node in ("Python", "Cartesian", "NestedLoop") if node in plan]


def test_traffic_scan_pushes_down_quarter_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(
        build_segments(RawTables(spark, small_dir, months=["2023-08"]).traffic())
    )
    assert "EqualTo(year,2023)" in plan and "In(month, [7,8,9])" in plan
    assert "remarks" not in plan


def test_single_month_allocation_prunes_partitions(
    spark, small_dir, warehouse_dir, plan_of
):
    plan = plan_of(
        open_stored_facts(spark, small_dir, warehouse_dir).allocate_months(["2023-07"])
    )
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) == 2 and all(
        "2023-07" in line for line in partition_filters
    )


def test_route_level_report_is_written_without_shuffle(spark, small_dir, warehouse_dir):
    facts = open_stored_facts(spark, small_dir, warehouse_dir, month="2023-07")
    route_count = facts.economics.count()
    report_requests = {
        "load_factor_shocks": dict.fromkeys(facts.months, {"points": [-2, 2]})
    }
    assert (
        measure_shuffle(
            spark, lambda: facts.close.update(facts.months, report_requests)
        ).rows
        == 0
    )
    assert facts.close.table("load_factor_shocks").read().count() == 2 * route_count > 0


def test_monthly_curves_reuse_stored_bins_and_compute_missing_bins(
    spark, awkward_dir, warehouse_dir
):
    facts = open_stored_facts(spark, awkward_dir, warehouse_dir, month="2023-07")
    unbinned_df = facts.economics
    binned_df = facts.close.table("economics").read()
    assert "bin_no" not in unbinned_df.columns
    shuffle_counts = [
        measure_shuffle(spark, monthly_curves(df).collect).rows
        for df in (unbinned_df, binned_df)
    ]
    assert shuffle_counts[1] < shuffle_counts[0] - unbinned_df.count() / 2
    partially_binned_df = binned_df.withColumn(
        "bin_no", F.expr("if(month = '2023-08', NULL, bin_no)")
    )
    assert_same_rows(monthly_curves(partially_binned_df), monthly_curves(unbinned_df))


def test_read_around_prunes_to_batch_quarters(spark, small_dir, warehouse_dir, plan_of):
    totals_df = open_facts(spark, small_dir).ticket_totals
    root_folder = Folder(spark, warehouse_dir)
    table = Table(
        root_folder, "at_rest", totals_df.schema, ["year", "quarter"], by_carrier=True
    )
    table.overwrite(totals_df)
    pruned_df = table.read_around(
        totals_df.filter("carrier = 'WN' AND year = 2023 AND quarter = 3")
    )
    (partition_filter,) = (
        line for line in plan_of(pruned_df).splitlines() if "PartitionFilters" in line
    )
    assert "year=2023/quarter=3/carrier_bucket=" in partition_filter
    assert pruned_df.select("year", "quarter").distinct().collect() == [(2023, 3)]


def test_tickets_are_scanned_once_for_percentiles_and_twice_for_outliers(
    spark, small_dir
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tickets_df = RawTables(spark, small_dir).tickets()
    instrumented_df = tickets_df.mapInArrow(count_rows, tickets_df.schema)
    row_count = tickets_df.count()
    fare_spread.compute_fare_percentiles(instrumented_df).collect()
    assert rows_scanned.value == row_count
    fare_spread.find_fare_outliers(instrumented_df, 4.0, 10).collect()
    assert rows_scanned.value == 3 * row_count


def test_csv_close_reads_only_valid_rows_for_requested_feed_and_carrier(
    spark, small_dir, plan_of
):
    extracts = open_extracts(spark, small_dir).stored("WN")
    plan = plan_of(DeliveredFiles.of(extracts).traffic())
    (partition_filter,) = (
        line for line in plan.splitlines() if "PartitionFilters" in line
    )
    assert "= traffic" in partition_filter and "isnull(reason" in partition_filter
    assert DeliveredFiles.of(extracts).tickets().select(
        "carrier"
    ).distinct().collect() == [("WN",)]


def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(rank_routes(open_facts(spark, small_dir).economics, 20))
    assert "row_number(), 20, Partial" in plan


def test_materialize_avoids_slowdown_in_iterative_self_joins(spark):
    df = spark.range(3)
    for _ in range(40):
        df = session.materialize(df.join(df, "id"))
    assert df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(AeromarginError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.scratch_dir(spark)
