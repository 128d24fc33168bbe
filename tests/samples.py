"""Synthetic trips, zones and requests for tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.operators.enrich import build_silver_trips
from farelake.schema import (
    CHARGE_COLUMNS,
    DELIVERY_SCHEMA,
    DROPOFF_TIME,
    PICKUP_TIME,
    TRIP_SCHEMA,
    ZONE_REVISION_SCHEMA,
    ZONE_SCHEMA,
)

MARCH_FILE = "tripdata_2024-03_000.parquet"
APRIL_FILE = "tripdata_2024-04_000.parquet"
APRIL_EXTRA_FILE = "tripdata_2024-04_000b.parquet"
NOVEMBER_FILE = "tripdata_2024-11_000.parquet"

ZONES = [
    (1, "North", "Airport", "Airfields"),
    (2, "North", "Twin", "Inner"),
    (3, "North", "Border/Line", "Inner"),
    (4, "South", "Border/Line", "Outer"),
    (5, "South", 'King\'s "Quay", 50% A=B: #1', "Outer"),
    (6, "South", "TWIN", "Outer"),
    (7, "North", "Twin", "Inner"),
    (8, "Isle", "Unvisited", "Outer"),
    (24, "Unknown", "N/A", "N/A"),
]
ZONE_NAMES = {locationid: (borough, zone) for locationid, borough, zone, _ in ZONES}

ZONE_REVISIONS = [
    (10, 2, "North", "Renamed ", "Inner", datetime(2024, 3, 10, 2, 30), False),
    (10, 2, "North", "Renamed ", "Inner", datetime(2024, 3, 10, 2, 30), False),
    (11, 3, None, None, None, datetime(2024, 3, 10), True),
    (12, 3, "North", "Écluse", None, datetime(2024, 4, 1), False),
    (13, 4, "South", "Loses the tie", "Outer", datetime(2024, 4, 1), False),
    (14, 4, None, "Wins the tie", "Outer", datetime(2024, 4, 1), False),
    (15, 4, "South", "Back-dated", "Outer", datetime(2024, 1, 1), False),
    (16, 99, "Isle", "New", "Outer", datetime(2024, 3, 10), False),
    (17, 77, None, None, None, datetime(2024, 1, 1), True),
    (18, 6, None, None, None, datetime(2024, 11, 1), True),
]

_MAX_INT64 = 2**63 - 1
REQUESTS = [
    {"mart": mart, "skip_rows": skip, "limit_rows": limit}
    for mart in (
        "zone_performance",
        "hourly_demand",
        "payment_analysis",
        "Hourly_Demand",
        "",
        None,
    )
    for skip in (None, -3, 0, 2, 50, _MAX_INT64)
    for limit in (None, -1, 0, 3, _MAX_INT64)
]


def trip(
    pickup="2024-03-01 08:00", minutes=10.0, route=(2, 1), fare=10.0, **columns
) -> dict:
    """Build a trip record from valid defaults and the given overrides."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        **dict.fromkeys(CHARGE_COLUMNS, 0.0),
        "source_file": MARCH_FILE,
        "vendorid": 1,
        PICKUP_TIME: pickup_time,
        DROPOFF_TIME: pickup_time and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": fare,
        "total_amount": fare,
        **columns,
    }


def is_clean(row: dict) -> bool:
    """Check a trip against a pure-Python implementation of the six data quality rules."""
    return bool(
        (row["fare_amount"] or 0) > 0
        and (row["trip_distance"] or 0) > 0
        and row[PICKUP_TIME]
        and row[DROPOFF_TIME]
        and row[DROPOFF_TIME] > row[PICKUP_TIME]
        and row["passenger_count"] in range(1, 7)
        and {row["pulocationid"], row["dolocationid"]} <= ZONE_NAMES.keys()
        and row["payment_type"] in range(1, 7)
    )


def make_edge_case_trips(count: int = 900, seed: int = 1) -> list[dict]:
    """Generate trips around midnight and DST transitions; a third are duplicates of one record."""
    rng = random.Random(seed)
    base_times = [
        "2024-03-09 23:00",
        "2024-03-10 01:30",
        "2024-03-31 23:15",
        "2024-04-10 23:30",
        "2024-11-03 00:45",
        "1969-12-31 23:00",
        "2031-02-02 12:00",
    ]
    location_ids = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 24, 99]
    rows = []
    for _ in range(count):
        base_time = datetime.fromisoformat(
            rng.choices(base_times, [4, 4, 4, 2, 4, 1, 1])[0]
        )
        offset = 300 * rng.randrange(20) + rng.choice([0, 0, 0, 1, 0.000001, 299.5])
        row = trip(
            base_time + timedelta(seconds=offset),
            minutes=rng.choice([5, 5, 10, 10, 12.51, 60, 60, 35, 3000, 0, -50]),
            route=(rng.choice(location_ids), rng.choice(location_ids)),
            fare=rng.choice(
                [10.0, 10.0, 70.0, 0.0, 4999.99, *[rng.randrange(4000) / 100] * 9]
            ),
            source_file=rng.choice([MARCH_FILE, APRIL_FILE, NOVEMBER_FILE]),
            vendorid=rng.randint(1, 2),
            passenger_count=rng.choice([0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 7]),
            trip_distance=rng.choice(
                [0.0, 1.0, 20.0, 1e5, *[rng.randrange(1500) / 100] * 8]
            ),
            ratecodeid=rng.choice([1, 1, 2]),
            payment_type=rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 9]),
            tip_amount=rng.choice([0.0, -0.0, 1.1, 2.55, -1.0]),
        )
        if rng.random() < 0.3:
            row[rng.choice(TRIP_SCHEMA.names[1:])] = None
        rows.append(row)
        if rng.random() < 0.1:
            rows.append({**row, "source_file": APRIL_FILE, "extra": -0.0})
        if rng.random() < 0.1 and row["fare_amount"]:
            rows += [{**row, "fare_amount": -row["fare_amount"]}] * rng.randint(1, 2)
    null_row = {**dict.fromkeys(TRIP_SCHEMA.names), "source_file": MARCH_FILE}
    hot_key_rows = [trip("2024-03-10 02:30", route=(1, 2), passenger_count=4)] * (
        len(rows) // 2
    )
    return [*rows, null_row, null_row, *hot_key_rows, trip("2009-01-01 08:00")]


def make_delivery(rows: list[dict], source_file: str, delivered_at: str) -> list[dict]:
    """Tag rows with the source file and timestamp of a single delivery."""
    return [
        {
            **r,
            "source_file": source_file,
            "delivered_at": datetime.fromisoformat(delivered_at),
        }
        for r in rows
    ]


def make_edge_case_deliveries() -> list[dict]:
    """Build two corrections of one file, a new file, and a redelivery with no valid trips."""
    return [
        *make_delivery(make_edge_case_trips()[:200], MARCH_FILE, "2025-03-01 09:00"),
        *make_delivery(
            make_edge_case_trips(40, seed=2), MARCH_FILE, "2025-02-01 09:00"
        ),
        *make_delivery(
            [trip("2025-01-05 10:00", route=(8, 1))],
            APRIL_EXTRA_FILE,
            "2025-02-12 00:00",
        ),
        *make_delivery([trip(fare=0.0)], NOVEMBER_FILE, "2025-02-11 23:59"),
    ]


def to_arrow_table(rows: list, schema: StructType = TRIP_SCHEMA) -> pa.Table:
    """Convert dicts or tuples to an Arrow table."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_zones_df(spark: SparkSession, zones: list = ZONES) -> DataFrame:
    return create_df(spark, zones, ZONE_SCHEMA)


def create_silver_df(
    spark: SparkSession, rows: list[dict], zones: list = ZONES
) -> DataFrame:
    return build_silver_trips(create_df(spark, rows), create_zones_df(spark, zones))


def to_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row[name] for name in TRIP_SCHEMA.names) for row in rows]


def to_legacy_schema(rows: list[dict]) -> pa.Table:
    """Return trips without ``airport_fee``, with reversed column order and three legacy types."""
    legacy_types = {
        "passenger_count": "float64",
        "ratecodeid": "float64",
        "payment_type": "int32",
    }
    fields = [
        (f.name, legacy_types.get(f.name, f.type)) for f in to_arrow_schema(TRIP_SCHEMA)
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields[-2::-1]))


def write_parquet_file(table: pa.Table, path: Path, codec: str = "snappy") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, compression=codec, row_group_size=400)


def write_zone_csv(path: Path) -> str:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    lines = [",".join([str(zone[0]), *map(quote_field, zone[1:])]) for zone in ZONES]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(['"LocationID","Borough","Zone","service_zone"', *lines]) + "\n"
    )
    return str(path)


def write_tables(output_dir: Path, trips: list[dict], deliveries: list[dict]) -> str:
    """Write every input table for the named queries and return the directory path."""
    archive_trips = [
        trip(f"2023-{month}-05 10:00", route=(zone, 1), passenger_count=passengers)
        for month in ("03", "11")
        for zone in (1, 4)
        for passengers in (1.0, 2.5, 6.5, float("nan"))
        if trips
    ]
    csv_lines = ['1,"North","Airport","Airfields"', "1,a,b,c", "x"]
    tables = {
        "trips": to_arrow_table(trips),
        "trip_deliveries": to_arrow_table(deliveries, DELIVERY_SCHEMA),
        "archive_trips": to_legacy_schema(archive_trips),
        "zones": to_arrow_table(ZONES, ZONE_SCHEMA),
        "zone_revisions": to_arrow_table(ZONE_REVISIONS, ZONE_REVISION_SCHEMA),
        "zone_csv_lines": pa.table(
            {"line_no": range(1, len(csv_lines) + 1), "line_text": csv_lines}
        ),
        "page_requests": pa.Table.from_pylist(
            [
                {"request_id": request_id, **request}
                for request_id, request in enumerate(REQUESTS)
            ]
        ),
    }
    for name, table in tables.items():
        write_parquet_file(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def list_data_files(dataset_dir: Path | str) -> set[Path]:
    """Return relative Parquet file paths, skipping top-level entries that readers treat as hidden."""
    relative_paths = (
        path.relative_to(dataset_dir) for path in Path(dataset_dir).rglob("*.parquet")
    )
    return {path for path in relative_paths if not path.parts[0].startswith(("_", "."))}
