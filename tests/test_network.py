"""Tests for network analytics against dense-matrix and brute-force reference solutions."""

import itertools
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.analytics import network
from farelake.analytics.fleet import compute_zone_flows
from farelake.analytics.rebalancing import (
    solve_min_cost_flow,
    plan_moves,
    rebalance_empty_cabs,
)
from farelake.plans.inputs import read_silver_and_zones
from farelake.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from tests.comparing import assert_same_rows
from tests.samples import create_silver_df, trip, create_zones_df

CHAIN_ZONES = [(n, "Line", f"Stop {n}", "Outer") for n in range(-5, 28)]


class TripNetwork:
    """Cleaned trips from a data directory, as a DataFrame and as matrices in ``ids`` order."""

    def __init__(self, spark, data_dir):
        self.silver, self.zones = read_silver_and_zones(spark, data_dir)
        self.ids = sorted(row.locationid for row in self.zones.collect())
        self.trips, self.fares, self.minutes = np.zeros(
            (3, len(self.ids), len(self.ids))
        )
        self.times = defaultdict(list)
        for row in self.silver.collect():
            edge = tuple(self.ids.index(row[key]) for key in ROUTE_KEYS)
            minutes = (row[DROPOFF_TIME] - row[PICKUP_TIME]).total_seconds() / 60
            self.trips[edge] += 1
            self.fares[edge] += row.fare_amount
            self.minutes[edge] += minutes
            self.times[edge].append(minutes)
        self.departures = np.maximum(self.trips.sum(axis=1), 1)
        self.chances = self.trips / self.departures[:, None]


@pytest.fixture(scope="module", params=["odd_tables", "small_tables", "empty_tables"])
def city(spark, request):
    return TripNetwork(spark, request.getfixturevalue(request.param))


def test_flow_rank_matches_closed_form_pagerank(city):
    num_zones = len(city.ids)
    visits = np.linalg.solve(
        np.eye(num_zones) - 0.85 * city.chances.T, np.ones(num_zones)
    )
    scores_df = network.zone_flow_rank(city.silver, city.zones).select(
        "locationid", "score"
    )
    assert_same_rows(scores_df, zip(city.ids, (visits / visits.sum()).tolist()))


def test_flow_rank_converges_on_two_zone_cycle(spark):
    zones = CHAIN_ZONES[:3]
    trips = [trip(route=route) for route in ((-5, -4), (-4, -5), (-3, -5))]
    scores_df = network.zone_flow_rank(
        create_silver_df(spark, trips, zones), create_zones_df(spark, zones)
    )
    first_zone_score = 0.05 * (1 + 2 * 0.85) / (1 - 0.85**2)
    expected = [(-5, first_zone_score), (-4, 0.95 - first_zone_score), (-3, 0.05)]
    assert_same_rows(scores_df.select("locationid", "score"), expected)


def test_earning_value_is_sum_over_ten_steps(city):
    expected_visits = sum(np.linalg.matrix_power(city.chances, n) for n in range(10))
    fares, minutes = (
        (expected_visits @ (totals.sum(axis=1) / city.departures)).tolist()
        for totals in (city.fares, city.minutes)
    )
    expected = [
        (i, f, m, f / m if m else None) for i, f, m in zip(city.ids, fares, minutes)
    ]
    earnings_df = network.zone_earning_value(city.silver, city.zones)
    assert_same_rows(earnings_df.drop("borough", "zone"), expected)


def test_fastest_paths_match_floyd_warshall(city):
    direct_minutes = {
        (src, dst): statistics.median(durations)
        for (src, dst), durations in city.times.items()
        if src != dst and len(durations) >= 3
    }
    best_minutes = np.full(city.trips.shape, np.inf)
    for edge, minutes in direct_minutes.items():
        best_minutes[edge] = minutes
    for via in range(len(city.ids)):
        best_minutes = np.minimum(
            best_minutes, best_minutes[:, [via]] + best_minutes[[via], :]
        )
    expected = [
        (
            city.ids[src],
            city.ids[dst],
            float(best_minutes[src, dst]),
            direct_minutes.get((src, dst)),
        )
        for src, dst in np.argwhere(np.isfinite(best_minutes))
        if src != dst
    ]
    assert_same_rows(network.fastest_zone_paths(city.silver), expected)


def test_paths_and_catchments_traverse_long_chains(spark):
    ids = [zone[0] for zone in CHAIN_ZONES]
    trips = [trip(route=route, minutes=2) for route in itertools.pairwise(ids)] * 3
    silver = create_silver_df(spark, trips, CHAIN_ZONES)
    paths_df = network.fastest_zone_paths(silver).drop("direct_minutes")
    assert_same_rows(
        paths_df,
        [(src, dst, 2.0 * (dst - src)) for src, dst in itertools.combinations(ids, 2)],
    )
    catchments_df = network.zone_catchments(silver, create_zones_df(spark, CHAIN_ZONES))
    expected = [
        (src, dst, ids[0], len(ids), len(trips))
        for src, dst in zip(ids, [*ids[1:], None])
    ]
    assert_same_rows(catchments_df, expected)


@pytest.mark.parametrize("cycle", [2, 17, 30])
def test_cycle_and_its_incoming_path_form_one_catchment(spark, cycle):
    ids = [zone[0] for zone in CHAIN_ZONES[:30]]
    isolated_ids = [zone[0] for zone in CHAIN_ZONES[30:]]
    routes = list(zip(ids, [*ids[1:], ids[-cycle]]))
    silver = create_silver_df(
        spark, [trip(route=route) for route in routes], CHAIN_ZONES
    )
    expected = [(*route, ids[0], 30, 30) for route in routes] + [
        (n, None, n, 1, 0) for n in isolated_ids
    ]
    assert_same_rows(
        network.zone_catchments(silver, create_zones_df(spark, CHAIN_ZONES)), expected
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    costs=st.lists(
        st.sampled_from([1.0, 2.0, 3.0, 7.0, 20.0, np.inf]), min_size=9, max_size=9
    ),
    supply=st.lists(st.integers(0, 2), min_size=3, max_size=3),
    demand=st.lists(st.integers(0, 3), min_size=3, max_size=3),
)
def test_solver_finds_max_flow_at_min_cost(costs, supply, demand):
    cost_matrix = np.reshape(costs, (3, 3))
    sources = [src for src, count in enumerate(supply) for _ in range(count)]
    objectives = []
    for targets in itertools.product([None, 0, 1, 2], repeat=len(sources)):
        move_costs = [
            cost_matrix[src, dst]
            for src, dst in zip(sources, targets)
            if dst is not None
        ]
        if all(targets.count(dst) <= demand[dst] for dst in range(3)):
            objectives.append((-len(move_costs), sum(move_costs)))
    flow = solve_min_cost_flow(cost_matrix, np.array(supply), np.array(demand))
    assert (
        flow.min() >= 0
        and all(flow.sum(axis=1) <= supply)
        and all(flow.sum(axis=0) <= demand)
    )
    actual = (-flow.sum(), (flow[flow > 0] * cost_matrix[flow > 0]).sum())
    assert actual == min(
        objective for objective in objectives if np.isfinite(objective[1])
    )


def test_plan_moves_prefers_lowest_total_cost_over_greedy_choice(spark):
    surplus_df = spark.createDataFrame(
        [
            (8, 1, 5),
            (8, 2, 5),
            (8, 3, -5),
            (8, 4, -5),
            (9, 1, 2),
            (9, 3, -1),
            (9, 5, -1),
        ],
        "hour_of_day int, locationid long, surplus long",
    )
    travel_times_df = spark.createDataFrame(
        [(1, 3, 1.0), (1, 4, 2.0), (2, 3, 2.0), (2, 4, 10.0)],
        "from_id long, to_id long, best_minutes double",
    )
    expected = [
        (8, 1, 4, 5, 2.0, 10.0),
        (8, 2, 3, 5, 2.0, 10.0),
        (9, 1, 3, 1, 1.0, 1.0),
    ]
    assert_same_rows(plan_moves(surplus_df, travel_times_df), expected)


def test_rebalancing_covers_most_shortfall_without_exceeding_supply_or_demand(city):
    flows = compute_zone_flows(city.silver).collect()
    surplus = {
        (row.hour_of_day, row.locationid): row.dropoffs - row.pickups for row in flows
    }
    sent = Counter()
    received = Counter()
    supply = Counter()
    demand = Counter()
    start_date = date(1900, 1, 1)
    end_date = date(2099, 12, 31)
    for move in rebalance_empty_cabs(
        city.silver, start_date, end_date, min_leg_trips=1
    ).collect():
        cabs = round(move.cabs * ((end_date - start_date).days + 1))
        sent[move.hour_of_day, move.from_id] += cabs
        received[move.hour_of_day, move.to_id] += cabs
    for (hour, _), cabs in surplus.items():
        (supply if cabs > 0 else demand)[hour] += abs(cabs)
    assert all(cabs <= surplus[hour_zone] for hour_zone, cabs in sent.items())
    assert all(cabs <= -surplus[hour_zone] for hour_zone, cabs in received.items())
    assert sent.total() >= 0.9 * (supply & demand).total()


@pytest.mark.parametrize("days", [1, 2])
def test_moves_are_daily_averages_and_exclude_faulty_meter_legs(spark, days):
    def make_daily_trips(day):
        outbound_time, return_time = (
            f"2024-03-{day:02} {hour}:00" for hour in ("08", "17")
        )
        return [
            trip(outbound_time, route=(1, 2)),
            trip(return_time, route=(2, 1), minutes=12),
        ] * 3

    faulty_trips = [
        trip("2024-02-01 08:00", 5 / 60, route) for route in ((2, 3), (3, 1))
    ]
    silver = create_silver_df(
        spark,
        [*faulty_trips, *(row for n in range(days) for row in make_daily_trips(n + 1))],
    )
    moves_df = rebalance_empty_cabs(silver, date(2024, 3, 1), date(2024, 3, days))
    assert_same_rows(
        moves_df, [(8, 2, 1, 3.0, 12.0, 36.0), (17, 1, 2, 3.0, 10.0, 30.0)]
    )
