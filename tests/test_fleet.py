"""Check the sweep-line fleet analytics against brute-force pairwise comparisons."""

from collections import defaultdict
from statistics import fmean

import pytest

from farelake.analytics import fleet
from farelake.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from tests.comparing import assert_same_rows
from tests.samples import ZONE_NAMES, is_clean, make_edge_case_trips, create_silver_df

TRIPS = [*filter(is_clean, make_edge_case_trips(700, seed=5))]


@pytest.fixture(scope="module")
def silver(spark):
    return create_silver_df(spark, TRIPS)


def test_peak_concurrent_trips(silver):
    counts_by_day = defaultdict(list)
    for start in sorted(row[PICKUP_TIME] for row in TRIPS):
        concurrent_trips = sum(
            other[PICKUP_TIME] <= start < other[DROPOFF_TIME] for other in TRIPS
        )
        counts_by_day[start.date()].append((concurrent_trips, start))
    expected = [
        (day, len(counts), *max(counts, key=lambda x: x[0]))
        for day, counts in counts_by_day.items()
    ]
    assert_same_rows(fleet.peak_concurrent_trips(silver), expected)


@pytest.mark.parametrize("max_wait", [300, 3600, 5000])
def test_wait_for_next_pickup(silver, max_wait):
    groups = defaultdict(list)
    for row in TRIPS:
        zone_pickups = (
            other for other in TRIPS if other["pulocationid"] == row["dolocationid"]
        )
        waits = (
            (other[PICKUP_TIME] - row[DROPOFF_TIME]).total_seconds()
            for other in zone_pickups
        )
        min_wait = min((wait for wait in waits if 0 < wait <= max_wait), default=None)
        groups[row["dolocationid"], row[DROPOFF_TIME].hour].append(min_wait)
    expected = []
    for key, waits in groups.items():
        matched = [wait for wait in waits if wait]
        expected.append(
            (*key, len(waits), len(matched), fmean(matched) if matched else None)
        )
    assert_same_rows(fleet.wait_for_next_pickup(silver, max_wait), expected)


@pytest.mark.parametrize("within, seats", [(0, 6), (300, 6), (2400, 4), (300, 8)])
def test_poolable_trips(silver, zones, within, seats):
    def can_pool(a, b):
        return (
            all(a[key] == b[key] for key in ROUTE_KEYS)
            and abs((a[PICKUP_TIME] - b[PICKUP_TIME]).total_seconds()) <= within
            and a["passenger_count"] + b["passenger_count"] <= seats
        )

    fares_by_zone = defaultdict(list)
    for i, row in enumerate(TRIPS):
        poolable = any(can_pool(row, other) for j, other in enumerate(TRIPS) if i != j)
        fares_by_zone[ZONE_NAMES[row["pulocationid"]]].append(
            round(row["fare_amount"] * 100) * poolable
        )
    expected = []
    for zone_key, fares in fares_by_zone.items():
        poolable = sum(map(bool, fares))
        expected.append(
            (*zone_key, len(fares), poolable, poolable / len(fares), sum(fares))
        )
    assert_same_rows(fleet.poolable_trips(silver, zones, within, seats), expected)
