"""Column names and schemas for the trip data model."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

ROUTE_KEYS = ("pulocationid", "dolocationid")
PICKUP_NAME_COLUMNS = ("pickup_borough", "pickup_zone")
DROPOFF_NAME_COLUMNS = ("dropoff_borough", "dropoff_zone")
DATE_PART_COLUMNS = ("year", "month", "day")
ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")

SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
CHARGE_COLUMNS = ("fare_amount", "tip_amount", "tolls_amount", *SURCHARGE_COLUMNS)

# Maps the payment codes recorded by taxi meters to their labels.
PAYMENT_METHODS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD = 1
CASH = 2


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_SCHEMA = _build_schema(
    source_file=StringType(),
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)

# Columns recorded by the meter. Rows that match on all of them are duplicates.
RECORD_COLUMNS = tuple(name for name in TRIP_SCHEMA.names if name != "source_file")

# The data quality filters cannot run on a file that is missing any of these columns.
REQUIRED_TRIP_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "passenger_count",
    "trip_distance",
    *ROUTE_KEYS,
    "payment_type",
    "fare_amount",
)

DELIVERY_SCHEMA = StructType(
    [*TRIP_SCHEMA, StructField("delivered_at", TimestampNTZType())]
)

ZONE_SCHEMA = _build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)

ZONE_REVISION_SCHEMA = _build_schema(
    revision_id=LongType(),
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
    valid_from=TimestampNTZType(),
    retired=BooleanType(),
)


class MissingColumnsError(ValueError):
    """Raised when a source file is missing columns required by downstream layers."""
