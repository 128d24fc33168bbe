"""Tests for the models using reference solutions, held-out trips and injected anomalies."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from farelake.models import cash, clustering, duration, forecast, suspicion, tariff
from farelake.models.effects import TripEffects
from farelake.plans import models
from farelake.plans.inputs import read_silver
from farelake.schema import DROPOFF_TIME, PICKUP_TIME
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import ZONES, make_edge_case_trips, create_silver_df, trip

CUTOFF_DATE = models.FIRST_SCORED_DAY
TRIPS_BEFORE_CUTOFF = [
    row
    for row in make_edge_case_trips()
    if row[PICKUP_TIME] and row[PICKUP_TIME].date() < CUTOFF_DATE
]


def load_trips_as_pandas(spark, data_dir):
    columns = (
        PICKUP_TIME,
        DROPOFF_TIME,
        "pulocationid",
        "ratecodeid",
        "trip_distance",
        "fare_amount",
    )
    trips = read_silver(spark, data_dir).select(*columns).toArrow().to_pandas()
    return trips.assign(
        minutes=(trips[DROPOFF_TIME] - trips[PICKUP_TIME]).dt.total_seconds() / 60
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_tariff_fit_matches_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = load_trips_as_pandas(spark, data_dir).query(
        "trip_distance <= 100 and minutes <= 180"
    )
    expected = []
    for rate_code, group in trips.groupby("ratecodeid", dropna=False):
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.minutes]
        )
        coefficients = np.linalg.lstsq(features, group.fare_amount, rcond=None)[0]
        rmse = np.sqrt(np.mean((features @ coefficients - group.fare_amount) ** 2))
        values = [float(v) if abs(v) >= 1e-6 else 0.0 for v in (*coefficients, rmse)]
        key = None if np.isnan(rate_code) else int(rate_code)
        expected.append(
            (key, len(group), *(values if len(group) >= 10 else [None] * 4))
        )
    assert_same_rows(models.fit_meter_tariff(spark, data_dir), expected)


def test_tariff_handles_exact_and_underdetermined_fits(spark):
    def make_trips(rate_code, distance_duration_pairs):
        return [
            trip(
                ratecodeid=rate_code,
                trip_distance=miles,
                minutes=minutes,
                fare=3 + 2 * miles + minutes,
            )
            for miles, minutes in distance_duration_pairs
        ]

    rows = [
        *make_trips(1, [(n / 4, n * n % 7 + 1) for n in range(1, 11)]),
        *make_trips(1, [(100.01, 5), (5.0, 180.01)]),
        *make_trips(2, [(n / 10, 0.7 * n + 2) for n in range(1, 31)]),
        *make_trips(3, [(0.1, n) for n in range(1, 31)]),
        *make_trips(None, [(n / 4, n * n % 7 + 1) for n in range(1, 10)]),
    ]
    unfitted_rows = [
        (code, count, *[None] * 4) for code, count in ((2, 30), (3, 30), (None, 9))
    ]
    tariffs_df = tariff.fit_meter_tariff(create_silver_df(spark, rows))
    assert_same_rows(tariffs_df, [(1, 10, 3.0, 2.0, 1.0, 0.0), *unfitted_rows])


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_duration_model_halves_median_baseline_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = load_trips_as_pandas(spark, data_dir)
    training = trips[trips[PICKUP_TIME].dt.date < CUTOFF_DATE]
    scored = models.predict_trip_duration(spark, data_dir).toArrow().to_pandas()
    median_abs_error = (scored.predicted_minutes - scored.actual_minutes).abs().median()
    assert len(scored) == len(trips) - len(training)
    assert (
        median_abs_error
        <= (training.minutes.median() - scored.actual_minutes).abs().median() / 2
    )


def test_cash_probabilities_meet_auc_and_calibration_thresholds(spark, medium_tables):
    scored = models.predict_cash_payment(spark, medium_tables).toArrow().to_pandas()
    cash_count = scored.paid_cash.sum()
    card_count = (~scored.paid_cash).sum()
    cash_rank_sum = scored.cash_probability.rank()[scored.paid_cash].sum()
    assert (cash_rank_sum - cash_count * (cash_count + 1) / 2) / (
        cash_count * card_count
    ) >= 0.65
    assert scored.cash_probability.mean() == pytest.approx(
        scored.paid_cash.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    "predict", [duration.predict_trip_duration, cash.predict_cash_payment]
)
@pytest.mark.parametrize(
    "training", [TRIPS_BEFORE_CUTOFF, [trip()], []], ids=["many", "one", "none"]
)
def test_predictions_cover_unseen_zones_without_label_leakage(
    spark, zones, predict, training
):
    def predict_unseen_trip(**labels):
        unseen_trip = trip(
            "2024-12-01 08:00", route=(8, 8), trip_distance=1e5, **labels
        )
        (row,) = collect_rows(
            predict(
                create_silver_df(spark, [*training, unseen_trip]), zones, CUTOFF_DATE
            )
        )
        return row[-1]

    prediction = predict_unseen_trip(minutes=1, payment_type=1)
    assert 0 < prediction < float("inf")
    assert predict_unseen_trip(minutes=170, payment_type=2) == pytest.approx(
        prediction, rel=1e-6
    )


def test_model_save_load_round_trip(spark, zones, tmp_path):
    silver = create_silver_df(spark, TRIPS_BEFORE_CUTOFF)
    path = str(tmp_path / "duration.json")
    model = duration.fit_duration_model(silver, zones)
    with pytest.raises(FileNotFoundError):
        TripEffects.load(spark, path)
    model.save(spark, path)
    assert TripEffects.load(spark, path) == model


def test_score_is_sum_of_applicable_effects(spark, zones):
    effects = {
        "pulocationid": {"1": 0.5},
        "area_pair": {"North/Inner>North/Airfields": 0.25},
    }
    trips = [
        trip(route=(1, 2), trip_distance=4.0),
        trip(route=(7, 1), trip_distance=1.0),
    ]
    scored_df = TripEffects(10.0, 1.0, effects).add_score(
        create_silver_df(spark, trips), zones
    )
    assert_same_rows(scored_df.select("pulocationid", "score"), [(1, 12.5), (7, 10.25)])


@pytest.mark.parametrize(
    "tables, allowed", [("medium_tables", 1.0), ("large_tables", 0.85)]
)
def test_forecast_outperforms_zone_mean_baseline(spark, request, tables, allowed):
    data_dir = request.getfixturevalue(tables)
    trips = load_trips_as_pandas(spark, data_dir)
    training = trips[
        trips[PICKUP_TIME].between("2024-01-01", "2024-12-02", inclusive="left")
    ]
    holdout = trips[
        trips[PICKUP_TIME].between("2024-12-02", "2024-12-16", inclusive="left")
    ]
    forecasts = models.forecast_zone_demand(spark, data_dir).toArrow().to_pandas()
    baseline = (
        forecasts.locationid.map(training.pulocationid.value_counts()).fillna(0) / 8064
    )
    errors = [
        ((predicted - forecasts.actual_trips) ** 2).sum()
        for predicted in (forecasts.forecast_trips, baseline)
    ]
    assert errors[0] < allowed * errors[1]
    actual_counts = (
        forecasts[forecasts.actual_trips > 0]
        .set_index(["locationid", "hour_start"])
        .actual_trips
    )
    expected_counts = holdout.groupby(
        ["pulocationid", holdout[PICKUP_TIME].dt.floor("h")]
    ).size()
    assert actual_counts.to_dict() == expected_counts.to_dict()


def test_forecast_covers_every_wall_clock_hour_and_ignores_future_trips(spark, zones):
    def run_forecast(rows):
        silver = create_silver_df(spark, rows)
        forecast_df = forecast.forecast_zone_demand(
            silver, zones, date(2024, 3, 1), date(2024, 3, 9), 2
        )
        return forecast_df.drop("actual_trips")

    baseline_df = run_forecast([trip("2024-03-03 02:10")])
    assert_same_rows(
        run_forecast([trip("2024-03-03 02:10"), trip("2024-03-10 00:00")]), baseline_df
    )
    hour_starts = [datetime(2024, 3, 10) + timedelta(hours=n) for n in range(48)]
    assert_same_rows(
        baseline_df.drop("forecast_trips"),
        [(z[0], t) for z in ZONES for t in hour_starts],
    )
    assert baseline_df.where("forecast_trips >= 0").count() == 48 * len(ZONES)


@pytest.mark.parametrize(
    "tables, allowed", [("small_tables", 1.0), ("large_tables", 0.5)]
)
def test_zones_are_assigned_to_nearest_centroid(spark, request, tables, allowed):
    data_dir = request.getfixturevalue(tables)
    trips = load_trips_as_pandas(spark, data_dir)
    counts = (
        trips.groupby(["pulocationid", trips[PICKUP_TIME].dt.hour])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 24]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    clusters_df = models.cluster_zones_by_hour_profile(spark, data_dir).orderBy(
        "pulocationid"
    )
    zones = clusters_df.toArrow().to_pandas()
    centroids = np.array(
        [profiles[zones.cluster_id == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert zones.pulocationid.tolist() == counts.index.tolist()
    assert zones.total_trips.tolist() == counts.sum(axis=1).tolist()
    assert zones.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    assert zones.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (zones.centre_distance**2).sum() <= allowed * total_sum_of_squares


@pytest.mark.parametrize("hours", [[8] * 7, [8] * 6 + [9], [8, 8, 8, 8, 9, 10, 11]])
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, hours):
    trips = [
        trip(f"2024-03-01 {h:02}:00", route=(zone, 1))
        for zone, h in enumerate(hours, 1)
    ]
    zones = clustering.cluster_zones_by_hour_profile(
        create_silver_df(spark, trips * 24)
    ).collect()
    assert {zone.cluster_id for zone in zones} == set(range(len(set(hours))))
    assert {zone.centre_distance for zone in zones} == {0.0}


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(11)
    normal_trips = [
        trip(minutes=rng.uniform(9, 11), fare=rng.randint(950, 1050) / 100)
        for _ in range(200)
    ]
    # Synthetic trips, each anomalous on exactly one metric.
    anomalies = {
        "fare_for_distance": trip(fare=900.0),
        "speed": trip(minutes=0.1),
        "distance_for_route": trip(trip_distance=60.0, minutes=300, fare=175.0),
        "tips_and_charges": trip(tolls_amount=200.0, total_amount=210.0),
        "bill_mismatch": trip(total_amount=500.0),
    }
    anomalous_trips = [
        {**row, "source_file": reason} for reason, row in anomalies.items()
    ]
    trip_with_nulls = trip(
        vendorid=None, ratecodeid=None, total_amount=None, tip_amount=None, route=(8, 8)
    )
    silver = create_silver_df(spark, [*normal_trips, *anomalous_trips, trip_with_nulls])
    scored = (
        suspicion.score_suspicious_trips(silver).orderBy("suspicion_rank").collect()
    )
    assert len(scored) == 206
    assert {row.source_file: row.main_reason for row in scored[:5]} == dict(
        zip(anomalies, anomalies)
    )
    for row in scored:
        higher_score_count = sum(
            other.suspicion_score > row.suspicion_score for other in scored
        )
        assert row.suspicion_rank == higher_score_count + 1


def make_metered_trip(miles, **overrides):
    return trip(
        trip_distance=miles, minutes=2 + 3 * miles, fare=3 + 2.5 * miles, **overrides
    )


def test_predicted_duration_scales_with_distance_despite_outliers(spark, zones):
    valid_trips = [make_metered_trip(n / 4) for n in range(1, 400)]
    outliers = [trip(minutes=0.05), trip(minutes=4000), trip(trip_distance=1e5)] * 5
    model = duration.fit_duration_model(
        create_silver_df(spark, valid_trips + outliers), zones
    )
    test_df = create_silver_df(
        spark, [make_metered_trip(miles) for miles in (2.0, 60.0, 80.0, 100.0)]
    )
    scored = (
        duration.add_predicted_minutes(test_df, zones, model)
        .orderBy("trip_distance")
        .collect()
    )
    assert [row.predicted_minutes for row in scored] == pytest.approx(
        [8, 182, 242, 302], rel=0.1
    )


def test_very_long_trips_are_included_in_training(spark, zones):
    silver = create_silver_df(spark, [trip(trip_distance=150.0, minutes=240)] * 3)
    model = duration.fit_duration_model(silver, zones)
    scored_df = duration.add_predicted_minutes(silver, zones, model)
    assert scored_df.first().predicted_minutes == pytest.approx(240)


def test_long_trip_on_rare_route_is_scored_by_its_own_distance(spark):
    route_miles = {(1, 2): 1.0, (2, 1): 2.0, (2, 3): 4.0, (3, 2): 8.0}
    normal_trips = [
        make_metered_trip(miles + n / 100, route=r)
        for r, miles in route_miles.items()
        for n in range(30)
    ]
    valid_trip = make_metered_trip(60.0, route=(8, 24), source_file="honest")
    # Synthetic anomaly: a 60-mile trip charged a 2-mile fare.
    underpriced_trip = trip(
        trip_distance=60.0, minutes=300, route=(24, 8), source_file="cheap"
    )
    scored_df = suspicion.score_suspicious_trips(
        create_silver_df(spark, [*normal_trips, valid_trip, underpriced_trip])
    )
    by_source = {row.source_file: row for row in scored_df.collect()}
    assert by_source["honest"].suspicion_score < 2
    assert (by_source["cheap"].suspicion_rank, by_source["cheap"].main_reason) == (
        1,
        "fare_for_distance",
    )
