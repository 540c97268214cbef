"""Tests for approximate aggregates and sampling, compared with exact results."""

import math
from collections import Counter, defaultdict

from aeromargin.operators import estimates
from aeromargin.plans import markets, reports
from aeromargin.plans.inputs import RawTables
from tests.builders import values
from tests.comparison import run_sql_spec


def group_rows(rows: list[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def assert_within_one_percent_of_rank(
    estimate: float, rows: list, column: str, percentile: int
):
    sorted_values = sorted(row[column] for row in rows)
    min_rank = max(math.floor(len(sorted_values) * (percentile - 1) / 100), 1)
    max_rank = min(
        math.ceil(len(sorted_values) * (percentile + 1) / 100), len(sorted_values)
    )
    # The exact values come from another engine, so allow for floating-point rounding.
    allowed = sorted_values[min_rank - 1 : max_rank]
    assert any(math.isclose(estimate, value, rel_tol=1e-12) for value in allowed)


def test_approx_fare_quantiles(spark, medium_dir):
    exact = group_rows(
        run_sql_spec(medium_dir, "priced_tickets"), "carrier", "year", "quarter"
    )
    actual = markets.approx_fare_quantiles(spark, medium_dir).collect()
    assert len(actual) == 5 * len(exact)
    for row in actual:
        tickets = exact[row.carrier, row.year, row.quarter]
        assert row.tickets == len(tickets)
        assert_within_one_percent_of_rank(row.fare, tickets, "fare", row.percentile)


def test_approx_unit_cost_bands(spark, awkward_dir):
    binned_routes = [
        row for row in run_sql_spec(awkward_dir, "staged_routes") if row["stage_bin"]
    ]
    exact = group_rows(binned_routes, "month", "stage_bin")
    actual = reports.approx_unit_cost_bands(spark, awkward_dir).collect()
    assert len(actual) == 3 * len(exact)
    for row in actual:
        routes = exact[row.month, row.stage_bin]
        assert row.routes == len(routes)
        for measure in ("casm", "rasm"):
            assert_within_one_percent_of_rank(
                row[measure], routes, measure, row.percentile
            )


def test_approx_distinct_itineraries_and_markets(spark, medium_dir):
    exact = defaultdict(list)
    for row in run_sql_spec(medium_dir, "kept_tickets"):
        for period in (f"{row['year']}-Q{row['quarter']}", str(row["year"]), "all"):
            exact[row["carrier"], period].append(
                (row["itin_id"], (row["origin"], row["dest"]))
            )
    actual = markets.approx_distinct_itineraries(spark, medium_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        tickets = exact[row.carrier, row.period]
        assert row.tickets == len(tickets)
        for estimate, keys in zip((row.itineraries, row.markets), zip(*tickets)):
            assert math.isclose(estimate, len(set(keys)), rel_tol=0.03, abs_tol=1)


def test_sample_keeps_complete_itineraries_and_estimates_revenue(
    spark, medium_dir, warehouse_dir
):
    tickets = run_sql_spec(medium_dir, "kept_tickets")
    actual = markets.ticket_sample_estimate(spark, medium_dir, warehouse_dir).collect()
    sample_df = spark.read.parquet(f"{warehouse_dir}/all_carriers/ticket_sample")
    sample_counts = Counter(values(sample_df, "itin_id"))
    total_counts = Counter(row["itin_id"] for row in tickets)
    assert all(
        total_counts[itin_id] == count for itin_id, count in sample_counts.items()
    )
    assert 0.09 < len(sample_counts) / len(total_counts) < 0.11

    exact = group_rows(tickets, "carrier", "year")
    assert len(actual) == len(exact)
    for row in actual:
        group = exact[row.carrier, row.year]
        sample = [
            ticket["revenue"] for ticket in group if ticket["itin_id"] in sample_counts
        ]
        assert (row.tickets, row.sampled_tickets) == (len(group), len(sample))
        assert math.isclose(row.revenue_estimate, 10 * sum(sample))


def test_sample_is_independent_of_row_order(spark, awkward_dir):
    tickets_df = RawTables(spark, awkward_dir).tickets()
    baseline_ids, shuffled_ids, reseeded_ids = (
        values(estimates.sample_itineraries(df, 0.1, seed), "mkt_id")
        for df, seed in (
            (tickets_df, 0),
            (tickets_df.repartition(7), 0),
            (tickets_df, 1),
        )
    )
    assert baseline_ids == shuffled_ids != reseeded_ids
