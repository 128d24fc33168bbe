"""Tests for reading, validating and updating the zone lookup."""

import csv
import re

import pytest
from py4j.protocol import Py4JJavaError

from farelake.jobs.zone_lookup import (
    LOADED_ZONES,
    QUARANTINED_LINES,
    ZoneLookup,
    load_zone_snapshot,
)
from farelake.operators.marts import ZONE_MART
from farelake.operators.zone_history import build_silver_trips_as_of_pickup
from farelake.plans.upkeep import load_zone_csv
from farelake.schema import ZONE_REVISION_SCHEMA
from farelake.sources.datasets import read_dataset
from farelake.sources.tables import read_table
from farelake.sources.zone_files import read_numbered_lines, read_zone_csv
from tests.comparing import assert_same_rows
from tests.samples import (
    ZONE_REVISIONS,
    ZONES,
    create_df,
    make_edge_case_trips,
    create_silver_df,
    write_zone_csv,
)

NULL_FIELDS = (None, None, None, None)

# Synthetic CSV lines, most of them intentionally malformed.
CSV_LINE_CASES = [
    ('"LocationID","Borough","Zone","service_zone"', "skipped", *NULL_FIELDS),
    (
        '1,"North","Old ""Quay"", Upper","N/A"',
        "loaded",
        1,
        "North",
        'Old "Quay", Upper',
        "N/A",
    ),
    ('"2", bare ,"霧見坂\\",""', "loaded", 2, " bare ", "霧見坂\\", None),
    ("001,,,", "repeated", 1, None, None, None),
    ("", "skipped", *NULL_FIELDS),
    ("   ", "skipped", *NULL_FIELDS),
    ("\t", "rejected", *NULL_FIELDS),
    ("locationid,a,b", "rejected", *NULL_FIELDS),
    ("locatİonİd,a,b,c", "rejected", *NULL_FIELDS),
    ("3,a,b", "rejected", *NULL_FIELDS),
    ("3,a,b,c,d", "rejected", *NULL_FIELDS),
    ('3,a,b,"open', "rejected", *NULL_FIELDS),
    ('3,a"b,c,d', "rejected", *NULL_FIELDS),
    ('3, "a",b,c', "rejected", *NULL_FIELDS),
    ("-3,a,b,c", "rejected", *NULL_FIELDS),
    (" 3,a,b,c", "rejected", *NULL_FIELDS),
    ("٣,a,b,c", "rejected", *NULL_FIELDS),
    ("9" * 19 + ",a,b,c", "rejected", *NULL_FIELDS),
    ("9" * 18 + ",a,b,c", "loaded", 10**18 - 1, "a", "b", "c"),
    ('3,a,b,"' + '""x' * 5000 + '"', "loaded", 3, "a", "b", '"x' * 5000),
]


def test_csv_preserves_quotes_commas_and_placeholders(spark, tmp_path):
    path = write_zone_csv(tmp_path / "zones.csv")
    assert_same_rows(read_zone_csv(spark, path), ZONES)
    inferred_df = read_zone_csv(spark, path, schema=None)
    assert inferred_df.dtypes[0] == ("LocationID", "int")
    assert_same_rows(inferred_df, ZONES)


def test_csv_with_swapped_columns_fails_header_validation(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("locationid,zone,borough,service_zone\n1,a,b,c\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_zone_csv(spark, str(path)).collect()


def test_snapshot_is_split_into_lookup_and_quarantine(spark, tmp_path):
    path = tmp_path / "draft.csv"
    path.write_bytes(
        "".join(f"{case[0]}\r\n" for case in CSV_LINE_CASES).encode("utf-8-sig")
    )
    line_status_df = load_zone_snapshot(
        read_numbered_lines(spark, str(path)), str(tmp_path / "out")
    )
    numbered_cases = [*enumerate(CSV_LINE_CASES, start=1)]
    assert_same_rows(
        line_status_df,
        [(line_number, *case[1:]) for line_number, case in numbered_cases],
    )
    assert_same_rows(
        read_dataset(spark, f"{tmp_path}/out/{LOADED_ZONES}"),
        [case[2:] for case in CSV_LINE_CASES if case[1] == "loaded"],
    )
    assert_same_rows(
        read_dataset(spark, f"{tmp_path}/out/{QUARANTINED_LINES}"),
        [
            (line_number, case[1], case[0])
            for line_number, case in numbered_cases
            if case[1] in ("rejected", "repeated")
        ],
    )


def test_loaded_lines_match_python_csv_reader(spark, small_tables):
    expected = {}
    for line_number, line in sorted(
        read_table(spark, small_tables, "zone_csv_lines").collect()
    ):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            continue
        if len(fields) == 4 and re.fullmatch("[0-9]{1,18}", fields[0]):
            text_fields = [field or None for field in fields[1:]]
            expected.setdefault(
                int(fields[0]), (line_number, "loaded", int(fields[0]), *text_fields)
            )
    loaded_df = load_zone_csv(spark, small_tables).where("status = 'loaded'")
    assert_same_rows(loaded_df, expected.values())


@pytest.mark.parametrize(
    "batches",
    [
        [ZONE_REVISIONS, ZONE_REVISIONS],
        [ZONE_REVISIONS[3:6], ZONE_REVISIONS[6:], [], ZONE_REVISIONS[:3]],
    ],
)
def test_applying_revisions_is_idempotent_and_order_independent(
    spark, zones, tmp_path, batches
):
    lookup = ZoneLookup(spark, str(tmp_path))
    lookup.start(zones)
    for batch in batches:
        lookup.apply(create_df(spark, batch, ZONE_REVISION_SCHEMA))
    upserted_rows = [
        (2, "North", "Renamed ", "Inner", 10),
        (3, "North", "Écluse", None, 12),
        (4, None, "Wins the tie", "Outer", 14),
        (99, "Isle", "New", "Outer", 16),
    ]
    unchanged_rows = [(*zone, None) for zone in ZONES if zone[0] not in (2, 3, 4, 6)]
    assert_same_rows(lookup.read(), upserted_rows + unchanged_rows)


def test_as_of_join_without_revisions_matches_static_lookup(spark, zones):
    empty_revisions_df = create_df(spark, [], ZONE_REVISION_SCHEMA)
    as_of_df = build_silver_trips_as_of_pickup(
        create_df(spark, make_edge_case_trips()), zones, empty_revisions_df
    )
    assert_same_rows(
        ZONE_MART.build(as_of_df),
        ZONE_MART.build(create_silver_df(spark, make_edge_case_trips())),
    )
