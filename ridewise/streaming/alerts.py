"""Alerts for vendors whose ride feed falls silent.

A feed is the valid rides of one topic, partition and vendor.  The stream keeps the first
and last time of each feed and gap-long time bucket; two rides of one bucket can't be a
gap apart, so silences lie between buckets only.  After each micro-batch the silences are
compared with the alerts raised before, and only what changed is written: a new alert, one
whose silence ended or began later than thought, or one that a late ride proves wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rides import valid_rides
from ..session import workspace
from .rides import _VALID, _rides
from .sinks import each_batch, read_latest

GAP = "15 minutes"
FEED = ["topic", "partition", "vendor_id"]
ALERT_KEYS = [*FEED, "silent_from"]
_BUCKETS = "topic string, partition int, vendor_id int, bucket timestamp, first timestamp, last timestamp"
_ALERTS = "topic string, partition int, vendor_id int, silent_from timestamp, alert_at timestamp, resumed_at timestamp"


def feed_buckets(rides: DataFrame, gap: str) -> DataFrame:
    """First and last time of each feed in every ``gap``-long bucket."""
    times = F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    return rides.groupBy(*FEED, F.window("timestamp", gap).alias("w")).agg(*times).select(*FEED, F.col("w.start").alias("bucket"), "first", "last")


def silences(buckets: DataFrame, gap: str) -> DataFrame:
    """The times of more than ``gap`` without a ride; the last one of a feed lasts as long as only others ride on."""
    pause = F.expr(f"INTERVAL {gap}")
    whole = buckets.groupBy(*FEED, "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = whole.agg(F.max("last").alias("latest"))
    resumed = F.lead("first").over(Window.partitionBy(*FEED).orderBy("bucket"))
    following = whole.withColumn("resumed_at", resumed).join(F.broadcast(latest))  # one row
    silent = following.where(F.coalesce("resumed_at", "latest") > F.col("last") + pause)
    return silent.select(*FEED, F.col("last").alias("silent_from"), (F.col("last") + pause).alias("alert_at"), "resumed_at")


def raise_alerts(rides: DataFrame, path: str, checkpoint: str, gap: str = GAP) -> None:
    """Write the alerts that each micro-batch of valid rides raises or corrects under its batch id.

    A withdrawn alert has no ``alert_at``.  A batch that runs again writes the same alerts again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        feed_buckets(batch, gap).write.mode("overwrite").parquet(f"{path}/buckets/batch_id={batch_id}")
        buckets = spark.read.schema(f"{_BUCKETS}, batch_id long").parquet(f"{path}/buckets").where(F.col("batch_id") <= batch_id)
        now = silences(buckets, gap).withColumn("now", F.struct("alert_at", "resumed_at")).select(*ALERT_KEYS, "now")
        before = read_alerts(spark, path, batch_id).withColumn("before", F.struct("alert_at", "resumed_at")).select(*ALERT_KEYS, "before")
        changed = now.join(before, ALERT_KEYS, "full").where(~F.col("now").eqNullSafe(F.col("before")))
        changed.select(*ALERT_KEYS, "now.*").write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")

    each_batch(rides.select(*FEED, "timestamp"), write_batch, checkpoint)


def read_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The alerts as they stand, or stood before a micro-batch."""
    schema = spark.createDataFrame([], _ALERTS).schema
    return read_latest(spark, f"{path}/alerts", ALERT_KEYS, schema, before).where("alert_at is not null")


def vendor_silence_alerts(spark: SparkSession, data_dir: str, gap: str = GAP) -> DataFrame:
    """One row for each silence of a vendor's feed in the ride stream."""
    root = workspace(spark, "vendor_silence_alerts")
    raise_alerts(valid_rides(_rides(spark, data_dir)), f"{root}/out", f"{root}/_checkpoint", gap)
    return read_alerts(spark, f"{root}/out")


VENDOR_SILENCE_ALERTS_SQL = f"""
WITH told AS (
  SELECT topic, "partition", vendor_id, "timestamp" AS silent_from,
         LEAD("timestamp") OVER (PARTITION BY topic, "partition", vendor_id ORDER BY "timestamp") AS resumed_at,
         MAX("timestamp") OVER () AS latest
  FROM {_VALID})
SELECT topic, "partition", vendor_id, silent_from, silent_from + INTERVAL 15 MINUTE AS alert_at, resumed_at
FROM told WHERE COALESCE(resumed_at, latest) > silent_from + INTERVAL 15 MINUTE
"""
