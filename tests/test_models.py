"""Tests for fitted models against exact solutions, on held-out data and on tiny training sets."""

import uuid
from collections import Counter

import numpy as np
import pytest

from aeromargin.models import burn_rates, clusters, fare_model, forecast, loss_risk
from aeromargin.operators import conform
from aeromargin.plans import learning
from aeromargin.policy import AllocationPolicy
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.sources import feeds
from tests.builders import (
    cost,
    make_economics_df,
    frame,
    fuel,
    route,
    segment,
    make_segments_df,
    ticket,
    traffic,
    values,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql_spec


def columns(rows, *names: str) -> list[np.ndarray]:
    return [np.array([row[name] for row in rows], dtype=float) for name in names]


def read_stored_policy(spark, path: str) -> AllocationPolicy:
    settings_df = spark.read.parquet(path)
    assert settings_df.dtypes == frame(spark, feeds.SETTINGS.schema, []).dtypes
    return AllocationPolicy.from_settings(settings_df.drop("config_name").collect())


def test_allocation_fit_recovers_true_weights(spark, tmp_path, warehouse_dir):
    flights, costs = [], []
    for entity_id, (minutes, departures) in enumerate(
        [(100.0, 6.0), (300.0, 3.0), (600.0, 1.0)]
    ):
        labor = str(0.6 * minutes / 1000 + 0.4 * departures / 10)
        traffic_fields = {"ramp_to_ramp": minutes, "departures_performed": departures}
        flights.append(traffic(entity_id=entity_id, **traffic_fields))
        cost_fields = {
            "pilot_fly_ops": labor,
            "oth_flt_fly_ops": "",
            "benefits_fly_ops": "",
        }
        costs.append(cost(entity_id=entity_id, **cost_fields))
    data_dir = write_tables(tmp_path / "raw", traffic=flights, costs=costs)
    learning.allocation_weight_fit(spark, data_dir, warehouse_dir)
    policy = read_stored_policy(spark, f"{warehouse_dir}/all_carriers/learned_weights")
    assert policy.weights["labor"] == pytest.approx(
        {"block_hours": 0.6, "departures": 0.4}
    )


def test_burn_rates_match_dense_least_squares_fit(spark, awkward_dir, warehouse_dir):
    gallons, hours = {}, {}
    for row in run_sql_spec(awkward_dir, "kept_fuel"):
        key = row["carrier"], row["entity_id"], row["month"]
        gallons[key] = gallons.get(key, 0) + row["fuel_gallons"]
    for row in run_sql_spec(awkward_dir, "kept_traffic"):
        key = row["carrier"], row["entity_id"], row["month"]
        if gallons.get(key, 0) > 0 and (row["ramp_to_ramp"] or 0) > 0:
            hours.setdefault(key, Counter())[row["fleet_type"]] += (
                row["ramp_to_ramp"] / 60
            )
    fleets = sorted(set().union(*hours.values()))
    design = np.array(
        [[fleet_hours[fleet] for fleet in fleets] for fleet_hours in hours.values()]
    )
    rates = np.linalg.lstsq(design, [gallons[key] for key in hours])[0].tolist()
    expected = zip(
        fleets, (design > 0).sum(axis=0).tolist(), design.sum(axis=0).tolist(), rates
    )

    assert_same_rows(
        learning.burn_rate_fit(spark, awkward_dir, warehouse_dir), list(expected)
    )
    policy = read_stored_policy(
        spark, f"{warehouse_dir}/all_carriers/learned_burn_rates"
    )
    assert policy.burn_rates == pytest.approx(dict(zip(fleets, rates)))


def fitted_rates(spark, design: np.ndarray, gallons) -> tuple[list[float], int]:
    """Fit burn rates to an entity-by-fleet hours matrix and return them with the Spark job count."""
    flights = [
        traffic(
            entity_id=entity_id,
            aircraft_type=f"{fleet:03}",
            ramp_to_ramp=60.0 * design[entity_id, fleet],
        )
        for entity_id, fleet in zip(*np.nonzero(design))
    ]
    filings = [
        fuel(entity_id=entity_id, sdomt_gallons=entity_gallons)
        for entity_id, entity_gallons in enumerate(gallons)
    ]
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "burn rates")
    rates_df = burn_rates.fit_burn_rates(
        conform.kept_traffic(frame(spark, feeds.TRAFFIC.schema, flights)),
        conform.kept_fuel(frame(spark, feeds.FUEL.schema, filings)),
    )
    sc.setJobGroup("", "")
    rates = [rate for _, rate in values(rates_df, "fleet_type", "gallons_per_hour")]
    return rates, len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_collinear_fleets_get_minimum_norm_rates(spark):
    design = np.array([[1, 2, 0], [2, 4, 1], [0, 0, 3], [3, 6, 2]])
    gallons = [50, 130, 80, 220]
    rates, _ = fitted_rates(spark, design, gallons)
    assert rates == pytest.approx(np.linalg.lstsq(design, gallons)[0], rel=1e-9)


def test_six_hundred_fleets_are_fitted_in_one_pass(spark):
    rng = np.random.default_rng(1)
    design = rng.uniform(1, 9, (1500, 600)) * (rng.random((1500, 600)) < 0.01)
    gallons = design @ rng.uniform(500, 900, 600) + rng.uniform(1, 50, 1500)
    rates, num_jobs = fitted_rates(spark, design, gallons)
    assert rates == pytest.approx(np.linalg.lstsq(design, gallons)[0], rel=1e-9)
    assert 0 < num_jobs <= 6


def test_fare_model_beats_flat_baseline_and_predicts_same_after_reload(
    spark, medium_dir, warehouse_dir
):
    predictions = learning.market_fare_model(spark, medium_dir, warehouse_dir).collect()
    assert all(0 < row.predicted_fare < np.inf for row in predictions)
    assert all(row.held_out == (min(row.origin, row.dest) < "D") for row in predictions)
    labeled = [row for row in predictions if row.actual_fare]
    baseline_fare = np.median([row.actual_fare for row in labeled if not row.held_out])
    held_out = [row for row in labeled if row.held_out]
    actual, predicted = columns(held_out, "actual_fare", "predicted_fare")
    assert np.median(abs(predicted / actual - 1)) < 0.8 * np.median(
        abs(baseline_fare / actual - 1)
    )
    rescored_df = learning.market_fare_model(
        spark, medium_dir, warehouse_dir, refit=False
    )
    assert_same_rows(rescored_df, predictions)


def test_fare_model_excludes_held_out_tickets_from_training(spark, tmp_path):
    data_dir = write_tables(tmp_path, traffic=[traffic()], tickets=[ticket()])
    (row,) = learning.market_fare_model(spark, data_dir).collect()
    assert (row.held_out, row.actual_fare, row.predicted_fare) == (
        True,
        150,
        pytest.approx(62.5),
    )


def test_single_labeled_market_sets_yield_for_all_markets(spark):
    segments_df = make_segments_df(spark, segment(), segment(carrier="ZZ", rpms=8e5))
    tickets_df = conform.kept_tickets(frame(spark, feeds.TICKETS.schema, [ticket()]))
    markets_df = fare_model.market_quarters(segments_df, tickets_df)
    predictions_df = fare_model.predict(markets_df, fare_model.fit(markets_df))
    assert values(predictions_df, "predicted_fare") == pytest.approx([150, 300])


def test_calibration_replaces_yield_burn_rate_and_block_hour_fallbacks(spark, tmp_path):
    flights, filings = [], []
    for entity_id in range(40):
        hours = {"SMALL": 1.0 + entity_id, "LARGE": 5.0}
        entity_key = {"carrier": "ZZ", "entity_id": entity_id}
        for fleet, block_hours in hours.items():
            flights.append(
                traffic(
                    **entity_key, aircraft_type=fleet, ramp_to_ramp=60 * block_hours
                )
            )
        filings.append(
            fuel(
                **entity_key, sdomt_gallons=100 * hours["SMALL"] + 300 * hours["LARGE"]
            )
        )
    rare_fleet = {"carrier": "YY", "aircraft_type": "RARE"}
    flights += [
        traffic(**rare_fleet),
        traffic(**rare_fleet, distance=1000.0, ramp_to_ramp=1200.0),
    ]
    flights += [
        traffic(aircraft_type="SMALL"),
        traffic(dest="CCC", aircraft_type="LARGE"),
        traffic(
            dest="DDD",
            aircraft_type="RARE",
            distance=750.0,
            ramp_to_ramp=None,
            passengers=0,
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        traffic=flights,
        fuel=[*filings, fuel(sdomt_gallons=None)],
        tickets=[ticket()],
    )
    economics_df = learning.calibrated_economics(spark, data_dir).filter(
        "carrier = 'WN'"
    )
    small, large, rare = rows = economics_df.orderBy("dest").collect()
    assert [row.yield_source for row in rows] == ["tickets", "model", "flat"]
    assert large.revenue == pytest.approx(800 * 150)
    assert large.fuel_cost == pytest.approx(3 * small.fuel_cost)
    assert rare.block_hours == rare.imputed_block_hours == pytest.approx(15)
    assert 100 < rare.burn_rate < 300
    assert sum(row.total_cost for row in rows) == pytest.approx(12_000)


def test_calibration_preserves_all_routes_and_ticketed_revenue(spark, awkward_dir):
    def get_segment_key(row) -> tuple:
        return tuple(row[name] for name in SEGMENT_KEY)

    baseline = {
        get_segment_key(row): row
        for row in run_sql_spec(awkward_dir, "all_carrier_economics")
    }
    calibrated = learning.calibrated_economics(spark, awkward_dir).collect()
    assert sorted(map(get_segment_key, calibrated)) == sorted(baseline)
    for row in calibrated:
        expected = baseline[get_segment_key(row)]
        assert row.block_hours - row.imputed_block_hours == pytest.approx(
            expected["block_hours"]
        )
        assert row.yield_source == "model" or row.revenue == pytest.approx(
            expected["revenue"]
        )


def test_forecast_beats_naive_last_month_baseline(spark, medium_dir):
    rows = learning.passenger_forecast(spark, medium_dir).collect()
    monthly_pax = {
        (row["carrier"], row["origin"], row["dest"], row["month"]): row["pax"]
        for row in run_sql_spec(medium_dir, "market_traffic")
    }
    active_markets = {
        key[:3]
        for key in monthly_pax
        if all(
            monthly_pax.get((*key[:3], f"2023-0{month}"), 0) > 0 for month in (7, 8, 9)
        )
    }
    results = [
        (r.carrier, r.origin, r.dest, r.month, r.last_pax, r.actual_pax) for r in rows
    ]
    assert sorted(results) == [
        (
            *market,
            month,
            monthly_pax[(*market, "2023-09")],
            monthly_pax.get((*market, month), 0),
        )
        for market in sorted(active_markets)
        for month in ("2023-10", "2023-11", "2023-12")
    ]
    baseline, actual, predicted = columns(
        rows, "last_pax", "actual_pax", "forecast_pax"
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert abs(predicted - actual).sum() < 0.9 * abs(baseline - actual).sum()


def test_forecast_predicts_seasonal_gap_without_future_leakage(spark):
    summer_months = [f"{year}-0{month}" for year in (2022, 2023) for month in (7, 8, 9)]
    seasonal_rows = [segment(dest="SUMMER", month=month) for month in summer_months]
    new_market_rows = [
        segment(dest="YOUNG", month=month, pax=100) for month in summer_months[3:]
    ]
    future_rows = [
        segment(dest=dest, month="2023-10", pax=9999) for dest in ("SUMMER", "YOUNG")
    ]
    forecast_df = forecast.forecast_passengers(
        make_segments_df(spark, *seasonal_rows, *new_market_rows, *future_rows),
        "2023-09",
    )
    assert (
        values(forecast_df, "dest", "forecast_pax")
        == [("SUMMER", 0)] * 3 + [("YOUNG", 100)] * 3
    )


def test_forecast_uses_third_year_of_history(spark):
    def forecast_october(autumn_2020_pax: int) -> float:
        months = [
            f"{year}-{month:02}" for year in range(2020, 2024) for month in range(1, 13)
        ]
        autumn_months = ("2020-09", "2020-10", "2020-11")
        rows = [
            segment(month=month, pax=autumn_2020_pax if month in autumn_months else 100)
            for month in months
        ]
        forecast_df = forecast.forecast_passengers(
            make_segments_df(spark, *rows), "2023-09"
        )
        return forecast_df.filter("month = '2023-10'").first().forecast_pax

    assert forecast_october(100) == pytest.approx(100)
    assert forecast_october(800) == pytest.approx((4 * 100 + 2 * 100 + 800) / 7)


def test_loss_risk_is_accurate_and_predicts_same_after_reload(
    spark, medium_dir, warehouse_dir
):
    rows = learning.loss_risk_model(spark, medium_dir, warehouse_dir).collect()
    labeled = [row for row in rows if row.actual_loss is not None]
    labels, probs = columns(labeled, "actual_loss", "loss_probability")
    assert 0 <= probs.min() and probs.max() <= 1
    assert (
        np.sign(probs[labels == 1][:, None] - probs[labels == 0]).mean() + 1
    ) / 2 > 0.8
    assert ((probs - labels) ** 2).mean() < labels.var()
    assert_same_rows(
        learning.loss_risk_model(spark, medium_dir, warehouse_dir, refit=False), rows
    )


def predict_loss_probabilities(spark, *rows) -> dict[str, float]:
    as_of_quarter = loss_risk.quarter_index("2023-09")
    features_df = loss_risk.with_features_and_label(
        loss_risk.aggregate_quarterly_margins(make_economics_df(spark, *rows)),
        as_of_quarter,
    )
    scores_df = loss_risk.score(features_df, loss_risk.fit(features_df), as_of_quarter)
    return dict(values(scores_df, "dest", "loss_probability"))


def test_loss_risk_trains_on_history_without_future_leakage(spark):
    current_rows = [route(dest="GOOD"), route(dest="POOR", revenue=100.0)]
    history_rows = [
        *current_rows,
        *(row | {"month": "2023-04"} for row in current_rows),
    ]
    probs = predict_loss_probabilities(spark, *history_rows)
    assert probs["GOOD"] < 0.5 < probs["POOR"]
    future_row = route(dest="GOOD", month="2023-10", revenue=0.0)
    assert predict_loss_probabilities(
        spark, *history_rows, future_row
    ) == pytest.approx(probs)


def test_loss_risk_is_constant_until_both_classes_are_observed(spark):
    current_rows = [route(dest="GOOD"), route(dest="POOR", revenue=100.0)]
    assert predict_loss_probabilities(spark, *current_rows) == {
        "GOOD": 0.5,
        "POOR": 0.5,
    }
    single_class_probs = predict_loss_probabilities(
        spark, *current_rows, route(dest="GOOD", month="2023-04")
    )
    assert single_class_probs == pytest.approx({"GOOD": 1 / 3, "POOR": 1 / 3})


def test_loss_risk_requires_quarter_end_month(spark, small_dir):
    with pytest.raises(ValueError, match="2023-07 does not end a quarter"):
        learning.loss_risk_model(spark, small_dir, as_of="2023-07")


def test_clusters_are_compact_and_centroids_are_stored(
    spark, medium_dir, warehouse_dir
):
    rows = learning.route_clusters(spark, medium_dir, warehouse_dir).collect()
    stage_length, load_factor, departures, months, labels = columns(
        rows, "stage_length", "load_factor", "departures", "months_flown", "cluster_no"
    )
    features = np.column_stack(
        [np.log(stage_length), load_factor, np.log(departures), months]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.95
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() < 0.4 * (
        features**2
    ).sum()
    centroids_df = spark.read.parquet(f"{warehouse_dir}/all_carriers/cluster_centres")
    assert sum(values(centroids_df, "markets")) == len(rows)


def test_identical_markets_share_one_cluster(spark):
    rows = [segment(dest=dest, fleet_type=fleet) for dest in "ABC" for fleet in "XY"]
    profiles_df = clusters.market_profiles(
        make_segments_df(spark, *rows, segment(dest="NO PAX", pax=0))
    )
    clustered_df = clusters.assign_clusters(profiles_df, 6)
    assert (
        values(clustered_df, "departures", "months_flown", "cluster_no")
        == [(20, 1, 0)] * 3
    )
