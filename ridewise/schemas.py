"""Declared schemas of the trip services, and the column maps between them.

The landing CSV files carry the same header names as the typed tables, in
file order.  Every field is nullable: the raw monthly files are not clean.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
NTZ = TimestampNTZType()

# Yellow (street-hail) trip columns in landing-file order.
YELLOW_COLUMNS = [
    ("VendorID", INT),
    ("tpep_pickup_datetime", NTZ),
    ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", INT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", INT),
    ("store_and_fwd_flag", TEXT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("payment_type", INT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
]

# Green (outer-borough street-hail) trip columns in landing-file order.
GREEN_COLUMNS = [
    ("VendorID", INT),
    ("lpep_pickup_datetime", NTZ),
    ("lpep_dropoff_datetime", NTZ),
    ("store_and_fwd_flag", TEXT),
    ("RatecodeID", INT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("passenger_count", INT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", INT),
    ("trip_type", INT),
    ("congestion_surcharge", DOUBLE),
]

# For-hire dispatch columns in landing-file order.
FHV_COLUMNS = [
    ("dispatching_base_num", TEXT),
    ("pickup_datetime", NTZ),
    ("dropoff_datetime", NTZ),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("SR_Flag", INT),
    ("Affiliated_base_number", TEXT),
]

# High-volume for-hire trips as declared for the typed read.
HVFHV_COLUMNS = [
    ("hvfhs_license_num", TEXT),
    ("dispatching_base_num", TEXT),
    ("pickup_datetime", NTZ),
    ("dropoff_datetime", NTZ),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("SR_Flag", TEXT),
]

SERVICE_COLUMNS = {
    "yellow": YELLOW_COLUMNS,
    "green": GREEN_COLUMNS,
    "fhv": FHV_COLUMNS,
}

# Pickup/dropoff column names per service.
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhv": "pickup_datetime",
    "hvfhv": "pickup_datetime",
}
DROPOFF_COLUMN = {
    "yellow": "tpep_dropoff_datetime",
    "green": "lpep_dropoff_datetime",
    "fhv": "dropoff_datetime",
    "hvfhv": "dropoff_datetime",
}

# Table name of each service in a data folder.
SERVICE_TABLE = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhv": "fhv_trips",
    "hvfhv": "hvfhv_trips",
}


def struct_of(columns) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


def header_of(service: str) -> str:
    """The landing header line of a service: column names, comma-joined."""
    return ",".join(name for name, _ in SERVICE_COLUMNS[service])


# Common staging columns of yellow and green trips, in output order.
STAGED_TRIP_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
