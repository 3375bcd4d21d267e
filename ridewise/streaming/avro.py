"""Ride messages under Avro key and value schemas.

Records are written with explicit Avro schemas (all fields required, amounts
and distances as 32-bit floats), through Spark's Avro file format, and read
back with their source topic, partition and offset.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rides import valid_rides
from ..session import workspace
from .sinks import append_files, message_stream

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro key and value records of a ride message.
RIDE_KEY_SCHEMA = {
    "type": "record",
    "name": "TaxiRideKey",
    "namespace": "rides",
    "fields": [{"name": "vendorId", "type": "int"}],
}
RIDE_VALUE_SCHEMA = {
    "type": "record",
    "name": "TaxiRideValue",
    "namespace": "rides",
    "fields": [
        {"name": "vendorId", "type": "int"},
        {"name": "passenger_count", "type": "int"},
        {"name": "trip_distance", "type": "float"},
        {"name": "payment_type", "type": "int"},
        {"name": "total_amount", "type": "float"},
    ],
}
RIDE_MESSAGE_SCHEMA = {
    "type": "record",
    "name": "RideMessage",
    "namespace": "rides",
    "fields": [
        {"name": "key", "type": RIDE_KEY_SCHEMA},
        {"name": "value", "type": RIDE_VALUE_SCHEMA},
        {"name": "topic", "type": "string"},
        {"name": "partition", "type": "int"},
        {"name": "offset", "type": "long"},
    ],
}


def avro_records(messages: DataFrame) -> DataFrame:
    """Valid rides as Avro-shaped key and value records with their source position."""
    rides = valid_rides(messages)
    return rides.select(
        F.struct(F.col("vendor_id").alias("vendorId")).alias("key"),
        F.struct(
            F.col("vendor_id").alias("vendorId"),
            "passenger_count",
            F.col("trip_distance").cast("float").alias("trip_distance"),
            "payment_type",
            F.col("total_amount").cast("float").alias("total_amount"),
        ).alias("value"),
        "topic",
        "partition",
        "offset",
    )


def publish_avro(messages: DataFrame, path: str, checkpoint: str) -> None:
    append_files(
        avro_records(messages),
        path,
        checkpoint,
        fmt=AVRO_FORMAT,
        options={"avroSchema": json.dumps(RIDE_MESSAGE_SCHEMA)},
    )


def consume_avro(spark: SparkSession, path: str) -> DataFrame:
    records = spark.read.format(AVRO_FORMAT).load(path)
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key.vendorId").alias("vendor_id"),
        F.col("value.passenger_count").alias("passenger_count"),
        F.col("value.trip_distance").alias("trip_distance"),
        F.col("value.payment_type").alias("payment_type"),
        F.col("value.total_amount").alias("total_amount"),
    )


def ride_avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "ride_avro_roundtrip")
    publish_avro(message_stream(spark, data_dir, "ride_messages.parquet"), f"{root}/topic", f"{root}/_checkpoint")
    return consume_avro(spark, f"{root}/topic")
