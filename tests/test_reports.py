"""Tests for reports on small trip samples against hand-computed values."""

from datetime import date

import pytest

from farelake.analytics import audits, demand, fares, revenue
from tests.comparing import assert_same_rows
from tests.samples import APRIL_FILE, MARCH_FILE, create_df, create_silver_df, trip

TWIN = ("North", "Twin")


def test_best_shift_can_span_midnight(spark):
    trips = [
        trip(f"2024-03-01 {h:02}:30", fare=f)
        for h, f in ((23, 30.0), (1, 30.0), (12, 40.0))
    ]
    silver = create_silver_df(spark, trips)
    assert_same_rows(
        revenue.best_shift_per_zone(silver, 3), [(*TWIN, 23, 2, 30.0, 60.0, 0.6)]
    )
    assert_same_rows(
        revenue.best_shift_per_zone(silver, 2), [(*TWIN, 11, 1, 40.0, 40.0, 0.4)]
    )
    with pytest.raises(ValueError):
        revenue.best_shift_per_zone(silver, 25)


@pytest.mark.parametrize(
    "april, effects",
    [
        ([(1, 50.0), (2, 10.0)] * 2, (60.0, 0.0, 0.0)),
        ([(1, 50.0), (1, 50.0)], (0.0, 40.0, 0.0)),
        ([(1, 55.0), (2, 11.0)], (0.0, 0.0, 6.0)),
    ],
    ids=["more trips", "dearer zones", "higher fares"],
)
def test_revenue_change_decomposes_into_volume_mix_and_price(spark, april, effects):
    fares_by_date = {
        "2024-01-05": [(1, 9.0)],
        "2024-03-05": [(1, 50.0), (2, 10.0)],
        "2024-04-05": april,
    }
    trips = [
        trip(day, route=(z, 1), fare=f)
        for day, zone_fares in fares_by_date.items()
        for z, f in zone_fares
    ]
    change = sum(effects)
    expected = [(date(2024, 4, 1), "North", 60 + change, change, *effects)]
    assert_same_rows(
        revenue.revenue_change_by_cause(create_silver_df(spark, trips)), expected
    )


def test_revenue_core_ends_at_first_row_reaching_80_percent(spark):
    trips = [
        trip(f"2024-03-01 0{h}:00", fare=f)
        for h, f in enumerate((50.0, 30.0, 10.0, 10.0))
    ]
    ranked_df = revenue.revenue_concentration(create_silver_df(spark, trips))
    expected = [
        (0, 1, 0.5, True),
        (1, 2, 0.8, True),
        (2, 3, 0.9, False),
        (3, 4, 1.0, False),
    ]
    assert_same_rows(
        ranked_df.select("pickup_hour", "place", "cumulative_share", "in_core"),
        expected,
    )


def test_each_reversal_cancels_at_most_one_charge(spark, zones):
    rows = [
        *[trip(fare=10.0)] * 3,
        trip(fare=-10.0, source_file=APRIL_FILE, payment_type=None),
        trip(fare=7.0),
        *[trip(fare=-7.0)] * 2,
        *(trip(fare=fare, vendorid=None) for fare in (5.0, -5.0)),
    ]
    net_revenue_df = revenue.net_revenue_after_reversals(create_df(spark, rows), zones)
    assert_same_rows(net_revenue_df, [(*TWIN, 5, 2, 4200, 2500)])


def test_only_hours_outside_margin_of_error_are_flagged(spark):
    fares_by_hour = {1: [30.0, 30.0], 2: [10.0, 10.0], 3: [10.0, 40.0], 4: [10.0]}
    trips = [
        trip(f"2024-03-01 0{h}:00", fare=f)
        for h, amounts in fares_by_hour.items()
        for f in amounts
    ]
    margins_df = fares.zone_hour_fare_margins(create_silver_df(spark, trips))
    expected = [
        ("Twin", 1, 2, 30.0, 0.0, 20.0, True, False),
        ("Twin", 2, 2, 10.0, 0.0, 20.0, False, True),
        ("Twin", 3, 2, 25.0, 1.96 * 15, 20.0, False, False),
        ("Twin", 4, 1, 10.0, None, 20.0, None, None),
    ]
    assert_same_rows(margins_df, expected)


def test_fare_at_iqr_threshold_is_not_an_outlier(spark):
    amounts = [6.99, 7.0, *[10.0] * 4, *[11.0] * 4, 14.0, 14.01]
    outliers_df = fares.fare_outliers_by_route(
        create_silver_df(spark, [trip(fare=f) for f in amounts])
    )
    actual_df = outliers_df.select("fare_amount", "q1_fare", "q3_fare")
    assert_same_rows(actual_df, [(6.99, 10.0, 11.0), (14.01, 10.0, 11.0)])


def test_late_arrival_delay_is_measured_in_calendar_months(spark):
    arrivals = [
        ("2024-03-31 23:59", APRIL_FILE),
        ("2024-03-01", MARCH_FILE),
        ("2024-04-30", APRIL_FILE),
    ]
    trips = [
        trip(pickup, source_file=name)
        for pickup, name in [*arrivals, ("2025-03-01", MARCH_FILE)]
    ]
    expected = [(1, -12, 1, 10.0, 0.25), (1, 0, 2, 20.0, 0.75), (1, 1, 1, 10.0, 1.0)]
    assert_same_rows(
        audits.late_arrival_profile(create_silver_df(spark, trips)), expected
    )


def test_day_without_trips_can_be_flagged_as_unusual(spark, zones):
    monday_trips = [trip(f"2024-01-{day:02} 08:00") for day in (1, 8, 15, 22)] * 5
    unusual_days_df = demand.unusual_demand_days(
        create_silver_df(spark, monday_trips), zones, 2024
    )
    assert_same_rows(unusual_days_df, [("North", date(2024, 1, 29), 0, 5.0, "low")])
