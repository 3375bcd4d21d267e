"""Loads and streams lose no rows: many-file tables, late files, partial months, odd messages."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from ridewise.functions.rides import MESSAGE_SCHEMA, valid_rides, with_validation
from ridewise.operators.layout import footprint
from ridewise.plans import reports
from ridewise.schemas import header_of
from ridewise.streaming import rides
from ridewise.streaming.sinks import message_stream, read_latest, versioned_batches

TRIP = "B00001,2019-07-0{} 10:00:00,2019-07-01 10:10:00,1,2,,"


def _land(root, name, lines, age_days=0):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in [header_of("fhv"), *lines]))
    when = path.stat().st_mtime - 86400 * age_days
    os.utime(path, (when, when))


def test_streams_read_tables_of_many_files(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "ride_messages.parquet"))
    one, many = (sorted(map(tuple, rides.vendor_ride_counts(spark, d).collect())) for d in (small_dir, str(tmp_path)))
    assert one and one == many


def test_streams_agree_however_messages_are_batched(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    table.repartition(4).write.parquet(str(tmp_path / "m.parquet"))
    batched = message_stream(spark, str(tmp_path), "m.parquet", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    rides.pair_services(valid_rides(batched), f"{out}/p", f"{out}/pc")
    rides.add_daily_revenue(batched, f"{out}/d", f"{out}/dc")
    pairs = spark.read.parquet(f"{out}/p/pairs").drop("batch_id")
    for found, whole in ((pairs, rides.service_ride_interval_join), (rides.read_daily_revenue(spark, f"{out}/d"), rides.vendor_daily_revenue)):
        assert found.count() and sorted(map(tuple, found.collect())) == sorted(map(tuple, whole(spark, small_dir).collect()))


def test_lateness_carries_over_batches(spark, tmp_path):
    value = bytearray(b'{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9}')
    hours = [3, 1, 2, 5, 3, 4]  # of messages 0 to 5; those of 1:00 and 3:00 come more than an hour late
    rows = [(None, value, "rides.yellow.json", 0, i, dt.datetime(2020, 1, 1, hour)) for i, hour in enumerate(hours)]
    for i in range(0, 6, 2):
        spark.createDataFrame(rows[i : i + 2], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "m.parquet"))
        rides.count_on_time(message_stream(spark, str(tmp_path), "m.parquet"), str(tmp_path / "o"), str(tmp_path / "c"))
    counts = rides.on_time_counts(spark, str(tmp_path / "o"))
    assert sorted(r.window_start.hour for r in counts.collect()) == [2, 3, 4, 5]


def test_lateness_does_not_depend_on_batches(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/ride_messages.parquet").repartition(4).write.parquet(str(tmp_path / "m.parquet"))  # offsets mixed over files
    batched = message_stream(spark, str(tmp_path), "m.parquet", max_files_per_trigger=1)
    whole = sorted(map(tuple, rides.vendor_minute_counts_watermark(spark, small_dir).collect()))
    rides.count_on_time(batched, str(tmp_path / "o"), str(tmp_path / "c"), range_offsets=100)
    assert sorted(map(tuple, rides.on_time_counts(spark, str(tmp_path / "o")).collect())) == whole
    waiting = spark.read.parquet(str(tmp_path / "o/waiting")).where("batch_id = 3")
    assert waiting.groupBy("topic", "partition").count().where("count >= 100").count() == 0


def test_snapshots_spare_readers_the_past(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/ride_messages.parquet").repartition(5).write.parquet(str(tmp_path / "m.parquet"))
    counts = rides.vendor_counts(valid_rides(message_stream(spark, str(tmp_path), "m.parquet", max_files_per_trigger=1)))
    out = str(tmp_path / "o")
    versioned_batches(counts, out, str(tmp_path / "c"), keys=["vendor_id"], snapshot_batches=2)
    assert spark.read.parquet(f"{out}_snapshots").select("batch_id").distinct().count() == 2
    for file in (tmp_path / "o/batch_id=0").glob("*.parquet"):
        file.write_bytes(b"")  # nobody reads it any more
    latest = read_latest(spark, out, ["vendor_id"], counts.schema)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, rides.vendor_ride_counts(spark, small_dir).collect()))


@pytest.mark.parametrize(
    "value, reason",
    [
        ('{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9}', None),
        ("{'vendorId':1,'passenger_count':1,'trip_distance':1.5,'payment_type':1,'total_amount':9}", "bad_json"),
        ('{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9} x', "bad_json"),
        ('{"vendorId":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":"NaN"}', "bad_type"),
        ('{"vendorId":"1\\n","passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":9}', "bad_type"),
    ],
)
def test_only_strict_json_rides_are_valid(spark, value, reason):
    row = with_validation(spark.createDataFrame([(bytearray(value, "utf-8"),)], "value binary")).first()
    assert row.reason == reason


def test_footprint_counts_data_files_only(spark, tmp_path):
    spark.range(100).withColumn("k", F.col("id") % 3).repartition(2).write.partitionBy("k").parquet(str(tmp_path / "t"))
    sizes = [p.stat().st_size for p in (tmp_path / "t").rglob("*.parquet")]
    found = footprint(spark, str(tmp_path / "t")).first()
    assert (found.file_count, found.total_bytes) == (len(sizes), sum(sizes)) and len(sizes) >= 3


def test_report_replaces_the_table_at_a_chosen_path(spark, small_dir, tmp_path):
    out = str(tmp_path / "revenue")
    rows = [reports.hourly_zone_revenue(spark, small_dir, out=out).count() for _ in range(2)]
    assert rows[0] == rows[1] == spark.read.parquet(out).count() > 0
