"""Tests for marts, summaries, dashboard views and pagination against hand-computed values."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from farelake.jobs.gold import build_marts
from farelake.operators import paging, summaries, views
from farelake.operators.marts import HOURLY_MART, MARTS, PAYMENT_MART, ZONE_MART
from farelake.plans import serving
from farelake.plans.inputs import read_silver
from farelake.schema import PICKUP_NAME_COLUMNS
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import REQUESTS, make_edge_case_trips, create_silver_df, trip

TRIPS = [
    trip("2024-01-01 08:00", route=(2, 1), fare=10.0),
    trip("2024-01-01 08:30", route=(7, 1), fare=30.0, payment_type=2),
    trip("2024-01-01 09:00", route=(2, 1), fare=20.0),
    trip("2024-01-01 23:59:59", route=(2, 24), fare=5.0, payment_type=3),
    trip("2024-03-10 02:30", route=(24, 1), fare=40.0, payment_type=4),
    trip("2009-01-01 08:00", route=(3, 1), fare=8.0, payment_type=5),
    trip("2024-02-29 08:00", route=(4, 1), fare=12.0, payment_type=6),
]
ZONE_ROWS = [
    ("North", "Twin", 4, 16.25, 65.0),
    ("Unknown", "N/A", 1, 40.0, 40.0),
    ("South", "Border/Line", 1, 12.0, 12.0),
    ("North", "Border/Line", 1, 8.0, 8.0),
]
HOURLY_ROWS = [(2, 1, 40.0), (8, 4, 15.0), (9, 1, 20.0), (23, 1, 5.0)]
PAYMENT_ROWS = [
    ("Credit card", 2, 15.0, 30.0),
    ("Cash", 1, 30.0, 30.0),
    ("Dispute", 1, 40.0, 40.0),
    ("No charge", 1, 5.0, 5.0),
    ("Unknown", 1, 8.0, 8.0),
    ("Voided trip", 1, 12.0, 12.0),
]


@pytest.fixture(scope="module")
def silver(spark):
    return create_silver_df(spark, TRIPS)


@pytest.fixture(scope="module")
def marts(silver):
    return build_marts(silver)


@pytest.mark.parametrize(
    "mart, rows", [*zip(MARTS, (ZONE_ROWS, HOURLY_ROWS, PAYMENT_ROWS))]
)
def test_marts_return_expected_rows_in_order(silver, marts, mart, rows):
    assert collect_rows(mart.in_order(mart.build(silver))) == rows
    assert collect_rows(mart.in_order(marts[mart])) == rows


def test_hours_with_equal_mean_fares_share_a_rank(silver):
    expected = [
        ("Border/Line", 8, 10.0, 1),
        ("N/A", 2, 40.0, 1),
        ("Twin", 8, 20.0, 1),
        ("Twin", 9, 20.0, 1),
        ("Twin", 23, 5.0, 3),
    ]
    assert_same_rows(
        summaries.rank_hours_in_zone(summaries.zone_hour_fare(silver)), expected
    )


def test_constant_fare_ranks_equally_regardless_of_trip_count(spark):
    trips = [
        trip(f"2024-01-01 {n:02}:00", fare=0.1) for n in range(1, 24) for _ in range(n)
    ]
    ranked_df = summaries.rank_hours_in_zone(
        summaries.zone_hour_fare(create_silver_df(spark, trips))
    )
    assert {row.rang_rentabilite for row in ranked_df.collect()} == {1}


def test_daily_counts_include_outlier_dates(silver):
    expected = [
        (date(2009, 1, 1), "North", 1),
        (date(2024, 1, 1), "North", 4),
        (date(2024, 2, 29), "South", 1),
        (date(2024, 3, 10), "Unknown", 1),
    ]
    assert_same_rows(summaries.daily_borough_trips(silver), expected)


def test_single_pass_totals_match_separate_summaries_with_null_names(spark):
    silver = create_silver_df(spark, make_edge_case_trips())
    silver = silver.union(
        silver.withColumns(dict.fromkeys(PICKUP_NAME_COLUMNS, F.lit(None)))
    )
    zone_hours_df, daily_trips_df = summaries.compute_zone_hour_and_daily_totals(silver)
    assert_same_rows(
        zone_hours_df, summaries.zone_hour_fare(silver).drop("revenu_moyen")
    )
    assert_same_rows(daily_trips_df, summaries.daily_borough_trips(silver))


def test_aggregates_do_not_depend_on_partitioning(spark):
    silver = create_silver_df(spark, make_edge_case_trips())
    single_partition_df, multi_partition_df = (
        ZONE_MART.in_order(ZONE_MART.build(silver.repartition(n))) for n in (1, 13)
    )
    assert collect_rows(single_partition_df) == collect_rows(multi_partition_df)


def test_infinite_fare_counts_as_trip_but_is_excluded_from_revenue(spark):
    silver = create_silver_df(spark, [trip(fare=10.0), trip(fare=float("inf"))])
    assert collect_rows(ZONE_MART.build(silver)) == [("North", "Twin", 2, 10.0, 10.0)]


def test_demand_curve(marts):
    curve_df = views.with_display_labels(views.demand_curve(marts[HOURLY_MART]))
    assert curve_df.columns == ["Heures", "Nombre de courses"]
    assert collect_rows(curve_df) == [row[:2] for row in HOURLY_ROWS]


def test_payment_mix(marts):
    mix_df = views.with_display_labels(views.payment_mix(marts[PAYMENT_MART]))
    assert mix_df.columns == ["row_no", "Type de Paiement", "Nombre de courses"]
    assert collect_rows(mix_df) == [
        (n, *row[:2]) for n, row in enumerate(PAYMENT_ROWS, start=1)
    ]


def test_top_zones_report_applies_limit_despite_ties(spark):
    trips = [trip(route=(zone, 1), fare=1234.5) for zone in (6, 4, 3)]
    report_df = views.top_zones_report(
        ZONE_MART.build(create_silver_df(spark, trips)), count=2
    )
    labels = ["row_no", "Revenus Totaux (en $)", "Zone de Depart", "Nb Courses"]
    assert views.with_display_labels(report_df).columns == labels
    assert collect_rows(report_df) == [
        (n, "1 234.50", "Border/Line", "1") for n in (1, 2)
    ]


def test_fare_baseline_is_unweighted_mean_of_hourly_fares(marts):
    profile_df = views.fare_profile(marts[HOURLY_MART])
    assert collect_rows(profile_df) == [
        (h, fare, 20.0, "Moyenne : 20.00 $") for h, _, fare in HOURLY_ROWS
    ]
    assert collect_rows(views.hourly_fare_baseline(marts[HOURLY_MART])) == [(20.0,)]
    assert views.with_display_labels(profile_df).columns[:2] == [
        "Heures",
        "Tarif moyen ($)",
    ]


@pytest.mark.parametrize(
    "skip, limit, expected",
    [
        (1, -1, ZONE_ROWS[1:]),
        (-3, 2, ZONE_ROWS[:2]),
        (2, 1, ZONE_ROWS[2:3]),
        (0, 0, []),
        (9, 10, []),
        (1, 2**63 - 1, ZONE_ROWS[1:]),
        (2**63 - 1, 2**63 - 1, []),
    ],
)
def test_pagination_applies_skip_and_limit(marts, skip, limit, expected):
    page_df = paging.get_mart_page(ZONE_MART, marts[ZONE_MART], skip, limit)
    assert collect_rows(page_df) == expected
    payload = json.loads(paging.page_to_json(ZONE_MART, page_df).first().body)
    assert payload == {"data": [dict(zip(ZONE_MART.columns, row)) for row in expected]}


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_json_responses_match_mart_slices(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    silver = read_silver(spark, data_dir)
    rows_by_mart = {
        mart.name: mart.in_order(mart.build(silver)).collect() for mart in MARTS
    }
    responses = sorted(serving.mart_pages_as_json(spark, data_dir).collect())
    assert len(responses) == len(REQUESTS)
    for page_request, response in zip(REQUESTS, responses):
        if page_request["mart"] not in rows_by_mart:
            assert tuple(response)[1:] == (404, None, None)
            continue
        limit = 10 if page_request["limit_rows"] is None else page_request["limit_rows"]
        remaining = rows_by_mart[page_request["mart"]][
            max(page_request["skip_rows"] or 0, 0) :
        ]
        page = [
            [*row.asDict().items()]
            for row in (remaining if limit < 0 else remaining[:limit])
        ]
        assert (response.status, response.row_count) == (200, len(page))
        assert json.loads(response.body, object_pairs_hook=list) == [("data", page)]
