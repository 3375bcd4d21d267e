"""Build all warehouse models at one location, and test them before they replace the earlier ones.

A build writes its tables to a folder of its own under the location.  Only when no binding
test fails does the list ``current`` name that build, so readers see either all of the old
tables or all of the new ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import workspace
from ..sources import tables
from .models import dim_zones_frame, fact_fhv_trips_frame, fact_trips_frame, stage_fhv_frame, stage_trips_frame

UNIQUE = {
    "stage_yellow": ["vendor_id", "pickup_datetime"],
    "stage_green": ["vendor_id", "pickup_datetime"],
    "fact_trips": ["service_type", "vendor_id", "pickup_datetime"],
    "dim_zones": ["location_id"],
}
NOT_NULL = {
    "stage_yellow": ["vendor_id"],
    "stage_green": ["vendor_id"],
    "stage_fhv": ["pickup_location_id", "dropoff_location_id"],
    "dim_zones": ["zone"],
}
TRIP_MODELS = ["stage_yellow", "stage_green", "stage_fhv", "fact_trips", "fact_fhv_trips"]
PAYMENT_TYPES = range(1, 6)


class FailedBuild(ValueError):
    """A binding test failed; the earlier tables stay current."""


def _write_models(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    zones, built = tables.zones(spark, data_dir), {}

    def write(name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{folder}/{name}")
        built[name] = spark.read.parquet(f"{folder}/{name}")

    write("dim_zones", dim_zones_frame(zones).coalesce(1))
    write("stage_yellow", stage_trips_frame(tables.yellow(spark, data_dir), "yellow"))
    write("stage_green", stage_trips_frame(tables.green(spark, data_dir), "green"))
    write("stage_fhv", stage_fhv_frame(tables.fhv(spark, data_dir)))
    write("fact_trips", fact_trips_frame(built["stage_yellow"], built["stage_green"], zones))
    write("fact_fhv_trips", fact_fhv_trips_frame(built["stage_fhv"], zones))
    return built


def _failures(built: dict[str, DataFrame]) -> DataFrame:
    """One row per test: rows that break it.  Each table is scanned once for its row tests, and once if it has a unique one."""
    zones = bounded_broadcast(built["dim_zones"].select(F.col("location_id").alias("_known")).distinct())
    told = []
    for name, rows in built.items():
        tests: dict[tuple[str, str], Column] = {("not_null", c): F.col(c).isNull() for c in NOT_NULL.get(name, [])}
        if name in TRIP_MODELS:
            for column in ("pickup_location_id", "dropoff_location_id"):
                known = zones.withColumnRenamed("_known", f"_{column}")
                rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
                tests["known_zone", column] = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        if "payment_type" in rows.columns:
            tests["accepted_values", "payment_type"] = ~F.col("payment_type").isin(list(PAYMENT_TYPES))
        counts = F.array(*[F.struct(F.lit(t).alias("test"), F.lit(c).alias("column_names"), F.count_if(broken).alias("failures")) for (t, c), broken in tests.items()])
        told.append(rows.agg(F.explode(counts).alias("found")).select(F.lit(name).alias("model"), "found.*"))
        if name in UNIQUE:
            keys = built[name].groupBy(*UNIQUE[name]).agg(F.count("*").alias("n"))
            repeats = F.coalesce(F.sum("n") - F.count("*"), F.lit(0)).alias("failures")
            told.append(keys.agg(repeats).select(F.lit(name).alias("model"), F.lit("unique").alias("test"), F.lit(",".join(UNIQUE[name])).alias("column_names"), "failures"))
    return reduce(DataFrame.unionByName, told)


def trip_models_build(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Build and test the six models at ``location``, by default a new folder; returns (model, test, column_names, failures).

    Keys must be unique, and facts may only have known zones: otherwise :class:`FailedBuild` is raised.
    """
    location = location or workspace(spark, "trip_models")
    build = uuid.uuid4().hex
    folder = f"{location}/builds/{build}"
    _failures(_write_models(spark, data_dir, folder)).coalesce(1).write.parquet(f"{folder}/tests")
    tests = spark.read.parquet(f"{folder}/tests")
    binding = (F.col("test") == "unique") | ((F.col("test") == "known_zone") & F.col("model").startswith("fact_"))
    broken = tests.where(binding & (F.col("failures") > 0)).collect()
    if broken:
        raise FailedBuild(", ".join(f"{r.model}: {r.test} {r.column_names} fails on {r.failures} rows" for r in broken))
    spark.createDataFrame([(build,)], "build string").coalesce(1).write.mode("overwrite").parquet(f"{location}/current")
    return tests


def model_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The current table ``name`` of the models built at ``location``."""
    build = spark.read.parquet(f"{location}/current").first()[0]
    return spark.read.parquet(f"{location}/builds/{build}/{name}")
