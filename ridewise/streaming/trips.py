"""Trip streams: publish trips as ride messages, and enrich arriving trips with zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rides import YELLOW_TOPIC, encode_rides
from ..operators.joins import bounded_broadcast
from ..session import workspace
from ..sources import tables
from .sinks import append_files, table_stream

YELLOW_FILES = "yellow_trips.parquet"


def publish_rides(trips: DataFrame, topic: str = YELLOW_TOPIC) -> DataFrame:
    """Trips as keyed JSON ride messages addressed to ``topic``.

    The result has a Kafka sink's columns (``key``, ``value``, ``topic``),
    so ``writeStream.format("kafka")`` can publish it as it is; without a
    broker it lands in a file sink with the same columns.
    """
    return encode_rides(trips).withColumn("topic", F.lit(topic))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Start publishing ride messages to Kafka (needs the Kafka connector)."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )


PUBLISHED_SCHEMA = "vendorId int, passenger_count int, trip_distance double, payment_type int, total_amount double"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Published messages read back, with the key and value decoded."""
    published = spark.read.parquet(path)
    key = F.from_json(F.col("key").cast("string"), "vendorId int")
    value = F.from_json(F.col("value").cast("string"), PUBLISHED_SCHEMA)
    return published.select(
        key["vendorId"].alias("key_vendor_id"),
        value["vendorId"].alias("vendor_id"),
        value["passenger_count"].alias("passenger_count"),
        value["trip_distance"].alias("trip_distance"),
        value["payment_type"].alias("payment_type"),
        value["total_amount"].alias("total_amount"),
    )


def ride_publish_json(spark: SparkSession, data_dir: str, topic: str = YELLOW_TOPIC) -> DataFrame:
    """One message per yellow trip, keyed by vendor, in a file-stream topic."""
    root = workspace(spark, "ride_publish_json")
    trips = table_stream(spark, data_dir, YELLOW_FILES)
    append_files(publish_rides(trips, topic), f"{root}/topic", f"{root}/_checkpoint")
    return read_published(spark, f"{root}/topic")


RIDE_PUBLISH_JSON_SQL = """
SELECT VendorID AS key_vendor_id, VendorID AS vendor_id, passenger_count, trip_distance,
       payment_type, total_amount
FROM yellow_trips
"""


def enrich_with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach the pickup zone's borough, name and service zone; drop unknown ids.

    The zone table is static and small: it is broadcast (after a size check)
    to every task, so the stream is never shuffled for the lookup.
    """
    lookup = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("_zone_key"),
            F.col("Borough").alias("pickup_borough"),
            F.col("Zone").alias("pickup_zone"),
            F.col("service_zone").alias("pickup_service_zone"),
        )
    )
    return trips.join(lookup, F.col("PULocationID") == F.col("_zone_key")).drop("_zone_key")


def trip_stream_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "trip_stream_zone_enrich")
    trips = table_stream(spark, data_dir, YELLOW_FILES)
    enriched = enrich_with_pickup_zone(trips, tables.zones(spark, data_dir))
    append_files(enriched, f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


TRIP_STREAM_ZONE_ENRICH_SQL = """
SELECT t.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone AS pickup_service_zone
FROM yellow_trips t JOIN taxi_zones z ON z.LocationID = t.PULocationID
"""
