"""The history of the zone lookup, from successive snapshots.

Only changes are kept: a row for each zone that a snapshot adds, alters or no longer has.
A version of a zone is valid until the next change of that zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast

ZONE = ["borough", "zone", "service_zone"]
_CHANGES = "location_id int, borough string, zone string, service_zone string, is_open boolean, snapshot_date date"


def _changes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_CHANGES).parquet(path)
    except AnalysisException:  # no snapshot has been applied yet
        return spark.createDataFrame([], _CHANGES)


def apply_snapshot(spark: SparkSession, zones: DataFrame, date: str, path: str) -> int:
    """Add what the snapshot ``zones`` of ``date`` changes to the history at ``path``; returns the number of changes.

    Snapshots are applied in order of their dates.  Applying one again replaces its own changes by the same ones.
    """
    earlier = _changes(spark, path).where(F.col("snapshot_date") < F.lit(date).cast("date"))
    state = F.struct(*ZONE, "is_open")
    before = earlier.groupBy("location_id").agg(F.max_by(state, "snapshot_date").alias("before")).where("before.is_open")
    named = zones.select(F.col("LocationID").cast("int").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), "service_zone")
    now = named.withColumn("is_open", F.lit(True)).select("location_id", state.alias("now"))
    changed = now.join(before, "location_id", "full").where(~F.col("now").eqNullSafe(F.col("before")))
    rows = changed.select("location_id", "now.*").fillna({"is_open": False})
    number = rows.count()
    if number:
        rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/snapshot_date={date}")
    return number


def zone_versions(spark: SparkSession, path: str) -> DataFrame:
    """(location_id, borough, zone, service_zone, valid_from, valid_to) of every version; the current ones have no ``valid_to``."""
    following = F.lead("snapshot_date").over(Window.partitionBy("location_id").orderBy("snapshot_date"))
    versions = _changes(spark, path).withColumn("valid_to", following).where("is_open")
    return versions.select("location_id", *ZONE, F.col("snapshot_date").alias("valid_from"), "valid_to")


def trips_per_version(versions: DataFrame, pickups: list[DataFrame]) -> DataFrame:
    """Each version with the trips picked up while it was in force; ``pickups`` have (location_id, at).

    Versions change at midnight, so the trips are counted per zone and day before they meet the versions.
    """
    daily = reduce(DataFrame.unionByName, pickups).groupBy("location_id", F.to_date("at").alias("day")).agg(F.count("*").alias("n"))
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    small = bounded_broadcast(versions)
    counted = daily.join(small, "location_id").where(in_force).groupBy("location_id", "valid_from").agg(F.sum("n").alias("trips"))
    return versions.join(counted, ["location_id", "valid_from"], "left").select(
        "location_id", *ZONE, "valid_from", "valid_to", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )
