"""Boundary tests for the data quality rules and trip enrichment."""

from datetime import date

import pytest

from farelake.operators import enrich, quality
from farelake.schema import DROPOFF_TIME
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    ZONES,
    to_tuples,
    create_df,
    is_clean,
    make_edge_case_trips,
    trip,
    create_zones_df,
)

INVALID_TRIP_CASES = [
    (trip(fare=0.0), "fare"),
    (trip(fare=-5.0), "fare"),
    (trip(fare=None), "fare"),
    (trip(trip_distance=0.0), "distance"),
    (trip(minutes=0), "time_order"),
    (trip("2024-11-03 01:55", minutes=-50), "time_order"),
    (trip(pickup=None), "time_order"),
    (trip(**{DROPOFF_TIME: None}), "time_order"),
    (trip(passenger_count=0), "passengers"),
    (trip(passenger_count=7), "passengers"),
    (trip(passenger_count=None), "passengers"),
    (trip(route=(999, 1)), "zones"),
    (trip(route=(2, None)), "zones"),
    (trip(payment_type=0), "payment"),
    (trip(payment_type=None), "payment"),
    (trip(fare=0.0, route=(0, 0), payment_type=7), "fare,zones,payment"),
]
VALID_TRIPS = [
    trip(fare=0.01, trip_distance=0.01, minutes=1e-6),
    trip(passenger_count=6, payment_type=6, route=(24, 24)),
    trip("2009-01-01 08:00", fare=99999.0, vendorid=None, tip_amount=None),
]


def test_rejected_trips_list_all_failed_rules(spark, zones):
    trips_df = create_df(spark, [row for row, _ in INVALID_TRIP_CASES] + VALID_TRIPS)
    expected = [(*to_tuples([row])[0], rules) for row, rules in INVALID_TRIP_CASES]
    assert_same_rows(quality.get_rejected_trips(trips_df, zones), expected)
    assert_same_rows(
        quality.get_accepted_trips(trips_df, zones), to_tuples(VALID_TRIPS)
    )


def test_silver_contains_exactly_the_valid_trips(spark, zones):
    trips_df = create_df(spark, make_edge_case_trips())
    silver_df = enrich.build_silver_trips(trips_df, zones)
    assert_same_rows(
        silver_df.select(trips_df.columns),
        to_tuples([*filter(is_clean, make_edge_case_trips())]),
    )


def test_enrichment_adds_lookup_and_local_time_columns(spark, zones):
    trips_df = create_df(
        spark, [trip("2024-03-10 02:30", route=(24, 4), payment_type=5)]
    )
    enrichment_df = enrich.build_silver_trips(
        enrich.add_date_parts(trips_df), zones
    ).drop(*trips_df.columns)
    assert enrichment_df.first().asDict() == {
        "year": 2024,
        "month": 3,
        "day": 10,
        "pu_locid": 24,
        "pickup_borough": "Unknown",
        "pickup_zone": "N/A",
        "do_locid": 4,
        "dropoff_borough": "South",
        "dropoff_zone": "Border/Line",
        "payment_id": 5,
        "payment_method": "Unknown",
        "pickup_hour": 2,
        "pickup_date": date(2024, 3, 10),
    }


def test_duplicate_zone_id_fans_out_join_but_not_quality_checks(spark):
    trips_df = create_df(spark, [trip()])
    zones_df = create_zones_df(spark, [*ZONES, ZONES[1]])
    assert enrich.join_pickup_zone(trips_df, zones_df).count() == 2
    assert quality.filter_known_zones(trips_df, zones_df).count() == 1
    assert quality.flag_known_zones(trips_df, zones_df).count() == 1
    assert quality.get_distinct_keys(zones_df, "locationid").count() == len(ZONES)


def test_empty_zone_lookup_rejects_all_trips(spark):
    assert quality.clean_trips(
        create_df(spark, VALID_TRIPS), create_zones_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize(
    "bounds, kept", [((), [1, 6]), ((0, 1), [0, 1]), ((7, 9), [7])]
)
def test_passenger_bounds_are_inclusive(spark, bounds, kept):
    trips_df = create_df(spark, [trip(passenger_count=count) for count in (0, 1, 6, 7)])
    valid_df = quality.filter_passengers(trips_df, *bounds).select("passenger_count")
    assert [count for (count,) in collect_rows(valid_df)] == kept
