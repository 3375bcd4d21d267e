"""Ride messages: the envelope schema, JSON decoding and validation.

A ride message value is UTF-8 JSON with ``vendorId``, ``passenger_count``,
``trip_distance``, ``payment_type`` and ``total_amount``.  Producers are not
consistent: ``vendorId`` may be a number or a string of digits, fields may be
missing or null, amounts may be text such as ``"n/a"`` and values may be cut
off.  Everything here is built from ``from_json`` and column expressions, so
it runs inside whole-stage code generation in batch and streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The message envelope as a consumer of the log receives it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

RIDE_FIELDS = ["vendorId", "passenger_count", "trip_distance", "payment_type", "total_amount"]

# Typed view: integer fields accept only JSON integers, numbers accept any JSON number.
_TYPED_SCHEMA = (
    "vendorId int, passenger_count int, trip_distance double, payment_type int, total_amount double"
)
_TEXT_SCHEMA = "map<string,string>"

YELLOW_TOPIC = "rides.yellow.json"
GREEN_TOPIC = "rides.green.json"
HIGH_TOPIC = "rides.high_amount"
LOW_TOPIC = "rides.low_amount"


def _parsed(value: Column):
    """The value's fields as text and as typed columns; null unless it is one JSON object and no more."""
    text = value.cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return (
        F.when(alone, F.from_json(text, _TEXT_SCHEMA, strict)),
        F.when(alone, F.from_json(text, _TYPED_SCHEMA, strict)),
    )


def decode_rides(messages: DataFrame) -> DataFrame:
    """Envelope columns, the key as text and the JSON value as ride columns.

    If the value is not a JSON object all ride columns are null.  vendor_id
    is the JSON text of ``vendorId`` (``1`` and ``"1"`` both give ``1``);
    integer fields are kept only if they are JSON integers and number fields
    only if they are JSON numbers.
    """
    fields, typed = _parsed(F.col("value"))
    is_object = fields.isNotNull()
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.when(is_object, fields["vendorId"]).alias("vendor_id"),
        F.when(is_object, typed["passenger_count"]).alias("passenger_count"),
        F.when(is_object, typed["trip_distance"]).alias("trip_distance"),
        F.when(is_object, typed["payment_type"]).alias("payment_type"),
        F.when(is_object, typed["total_amount"]).alias("total_amount"),
    )


def _vendor_int(fields: Column, typed: Column) -> Column:
    """``vendorId`` as an integer: a JSON integer, or a string of decimal digits."""
    text = fields["vendorId"]
    from_digits = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return F.coalesce(typed["vendorId"], from_digits)


def with_validation(messages: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and the typed ride columns to each message.

    reason is null for a valid ride, else ``bad_json`` (not a JSON object),
    ``missing_field`` (a field absent or null) or ``bad_type``.  Ride
    columns are null for invalid messages.
    """
    fields, typed = _parsed(F.col("value"))
    vendor = _vendor_int(fields, typed)
    missing = F.lit(False)
    for name in RIDE_FIELDS:
        missing = missing | fields[name].isNull()
    wrong_type = (
        vendor.isNull()
        | typed["passenger_count"].isNull()
        | typed["trip_distance"].isNull()
        | typed["payment_type"].isNull()
        | typed["total_amount"].isNull()
    )
    reason = (
        F.when(fields.isNull(), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong_type, F.lit("bad_type"))
    )
    checked = messages.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    return checked.withColumns(
        {
            "vendor_id": F.when(ok, vendor),
            "passenger_count": F.when(ok, typed["passenger_count"]),
            "trip_distance": F.when(ok, typed["trip_distance"]),
            "payment_type": F.when(ok, typed["payment_type"]),
            "total_amount": F.when(ok, typed["total_amount"]),
        }
    )


RIDE_COLUMNS = ["vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount"]


def valid_rides(messages: DataFrame) -> DataFrame:
    """Valid rides only, with the envelope columns and typed ride columns."""
    return with_validation(messages).filter("valid").drop("valid", "reason")


def encode_rides(trips: DataFrame, vendor: str = "VendorID") -> DataFrame:
    """Turn trip rows into ride messages: JSON key ``{"vendorId": N}`` and JSON value.

    A null vendor gives a null key; nulls in the value are written as JSON null.
    """
    key = F.when(
        F.col(vendor).isNotNull(), F.to_json(F.struct(F.col(vendor).alias("vendorId")))
    )
    value_fields = F.struct(
        F.col(vendor).alias("vendorId"),
        "passenger_count",
        "trip_distance",
        "payment_type",
        "total_amount",
    )
    value = F.to_json(value_fields, {"ignoreNullFields": "false"})
    return trips.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
