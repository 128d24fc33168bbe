"""Test revenue, fare and audit reports on a small trip dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from farelake.analytics import audits, fares, fleet, revenue
from farelake.schema import PICKUP_TIME
from tests.comparing import assert_same_rows
from tests.samples import APRIL_FILE, MARCH_FILE, create_df, create_silver_df, trip

TWIN = ("North", "Twin")
AIRPORT = ("North", "Airport")

# Zones 2 and 7 share the name Twin.
TRIPS = [
    trip(
        "2024-03-01 08:00",
        10,
        (2, 1),
        10.0,
        tip_amount=2.0,
        extra=0.5,
        total_amount=12.5,
    ),
    trip("2024-03-02 08:50", 20, (7, 1), 30.0, trip_distance=5.0, tolls_amount=6.0),
    trip("2024-04-01 08:00", 10, (2, 2), 20.0, trip_distance=3.0, payment_type=2),
    trip("2023-03-01 09:00", 30, (1, 2), 80.0, trip_distance=20.0, tip_amount=None),
]


@pytest.fixture
def silver(spark):
    return create_silver_df(spark, TRIPS)


def test_route_performance_groups_by_zone_name_and_ranks_destinations(silver):
    expected = [
        (*TWIN, *AIRPORT, 2, 20.0, 40.0, 3.5, 15.0, 1),
        (*TWIN, *TWIN, 1, 20.0, 20.0, 3.0, 10.0, 2),
        (*AIRPORT, *TWIN, 1, 80.0, 80.0, 20.0, 30.0, 1),
    ]
    assert_same_rows(revenue.route_performance(silver), expected)


def test_revenue_cube_subtotals_use_per_trip_averages(silver):
    cube_df = revenue.revenue_cube(silver)
    payment_totals_df = cube_df.where(
        " AND ".join(f"{name} IS NULL" for name in cube_df.columns[:3])
    )
    expected = [
        ("Credit card", 3, 40.0, 120.0),
        ("Cash", 1, 20.0, 20.0),
        (None, 4, 35.0, 140.0),
    ]
    assert_same_rows(payment_totals_df.select(cube_df.columns[3:]), expected)
    assert sum(row.total_trips for row in cube_df.collect()) == 16 * 4


def test_receipts_sum_total_amount_and_components_separately(silver, zones):
    expected = [
        ("Inner", "Airfields", 2, 4000, 200, 600, 50, 4250),
        ("Inner", "Inner", 1, 2000, 0, 0, 0, 2000),
        ("Airfields", "Inner", 1, 8000, 0, 0, 0, 8000),
    ]
    assert_same_rows(revenue.receipts_by_service_zone(silver, zones), expected)


def test_monthly_zone_growth_compares_with_previous_month(silver):
    expected = [
        (date(2023, 3, 1), *AIRPORT, 80.0, 1, None, None, None),
        (date(2024, 3, 1), *TWIN, 40.0, 1, None, None, None),
        (date(2024, 4, 1), *TWIN, 20.0, 1, 40.0, 1, 0.5),
    ]
    assert_same_rows(revenue.monthly_zone_growth(silver), expected)


def test_year_over_year_excludes_months_without_prior_year_trips(silver):
    expected = [(date(2024, 3, 1), "North", 2, 40.0, 1, 80.0, 0.5)]
    assert_same_rows(revenue.year_over_year_by_borough(silver), expected)


def test_payment_shares_are_null_for_zone_without_trips(silver, zones):
    shares_df = fares.payment_shares_by_zone(silver, zones)
    expected = [
        (*TWIN, 3, 2 / 3, 1 / 3, 0.0, 0.0, 0.0, 0.0),
        ("Isle", "Unvisited", 0, *[None] * 6),
    ]
    assert_same_rows(shares_df.where("pickup_zone IN ('Twin', 'Unvisited')"), expected)


def test_tip_rates_exclude_cash_payments_and_null_tips(silver):
    assert_same_rows(fares.card_tip_rates(silver), [("North", 8, 2, 0.5, 1.0, 0.05)])


def test_distance_band_lower_bound_is_inclusive(silver):
    expected = [
        (2, 2, 0.5, 15.0, 1.5),
        (5, 1, 0.25, 30.0, 1.5),
        (20, 1, 0.25, 80.0, 8 / 3),
    ]
    assert_same_rows(
        fares.fare_by_distance_band(silver), [("North", *row) for row in expected]
    )


def test_earnings_include_ratios_of_sums_and_medians_of_ratios(silver):
    expected = [
        (*TWIN, 8, 3, 1.5, 6.0, 1.5, 15.0),
        (*AIRPORT, 9, 1, 8 / 3, 4.0, 8 / 3, 40.0),
    ]
    assert_same_rows(fares.earnings_per_minute(silver), expected)


def test_net_flow_counts_dropoffs_by_dropoff_hour(silver, zones):
    airport_df = fleet.zone_net_flow(silver, zones).where("locationid = 1")
    hourly_counts = [
        (7, 0, 0, 0, 0),
        (8, 0, 1, 1, 1),
        (9, 1, 1, 0, 1),
        (10, 0, 0, 0, 1),
    ]
    expected = [(1, hour, *AIRPORT, *counts) for hour, *counts in hourly_counts]
    assert_same_rows(airport_df.where("hour_of_day BETWEEN 7 AND 10"), expected)


def test_scorecard_counts_rejected_trips_and_total_amount_mismatches(spark, zones):
    trips_df = create_df(
        spark,
        [*TRIPS[:2], trip(fare=0.0), trip(None, vendorid=None, total_amount=None)],
    )
    expected = [(1, date(2024, 3, 1), 3, 1, 1 / 3, 1), (None, None, 1, 1, 1.0, 1)]
    assert_same_rows(audits.vendor_quality_scorecard(trips_df, zones), expected)


def test_column_profile_counts_signed_zeros_as_one_distinct_value(spark):
    profile_df = audits.profile_trip_columns(
        create_df(spark, [*TRIPS, trip(None, tip_amount=-0.0)])
    )
    expected = [
        ("tip_amount", 5, 1, 2, 0.0, 2.0, None, None),
        ("source_file", 5, 0, 1, None, None, None, None),
        (
            PICKUP_TIME,
            5,
            1,
            4,
            None,
            None,
            datetime(2023, 3, 1, 9),
            datetime(2024, 4, 1, 8),
        ),
    ]
    column_names = [row[0] for row in expected]
    assert_same_rows(
        profile_df.where(profile_df.column_name.isin(column_names)), expected
    )


def test_detects_duplicates_across_files_and_treats_reversals_as_distinct(spark):
    record = trip(tip_amount=None)
    duplicate = {**record, "source_file": APRIL_FILE, "extra": -0.0}
    duplicates_df = audits.repeated_trips(
        create_df(spark, [record, record, duplicate, trip(fare=-10.0)])
    )
    actual_df = duplicates_df.select(
        "fare_amount", "copies", "file_count", "first_file"
    )
    assert_same_rows(actual_df, [(10.0, 3, 2, MARCH_FILE)])


def test_file_date_audit_classifies_pickups_relative_to_file_month(spark):
    audit_df = audits.file_date_audit(create_df(spark, [*TRIPS, trip(None)]))
    pickup_range = datetime(2023, 3, 1, 9), datetime(2024, 4, 1, 8)
    assert_same_rows(
        audit_df, [(MARCH_FILE, date(2024, 3, 1), 5, 2, 1, 1, 1, 29, *pickup_range)]
    )
