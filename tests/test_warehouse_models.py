"""Tested model builds, the zone history, and the layout for filters on two keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridewise.functions.rides import valid_rides
from ridewise.plans import fhv_warehouse, model_build, reports, zone_history
from ridewise.sources import tables
from ridewise.streaming import avro

from .conftest import data_dir
from .oracle import assert_same_rows, duckdb_result


def test_a_failed_build_keeps_the_earlier_tables(spark, tmp_path, monkeypatch):
    location, folder = str(tmp_path / "m"), data_dir("odd")
    tests = model_build.trip_models_build(spark, folder, location)
    found = {(r.model, r.test, r.column_names): r.failures for r in tests.collect()}
    assert len(found) == 22
    stage = model_build.model_table(spark, location, "stage_yellow")
    assert found["stage_yellow", "not_null", "vendor_id"] == stage.where("vendor_id is null").count()
    assert found["stage_yellow", "accepted_values", "payment_type"] == stage.where("payment_type not between 1 and 5").count()
    fhv = model_build.model_table(spark, location, "stage_fhv")
    assert found["stage_fhv", "not_null", "pickup_location_id"] == fhv.where("pickup_location_id is null").count()
    known = [r.location_id for r in model_build.model_table(spark, location, "dim_zones").collect()]
    assert found["stage_fhv", "known_zone", "pickup_location_id"] == fhv.where(~F.col("pickup_location_id").isin(known)).count()

    whole = tables.zones

    def repeated(spark, data_dir):
        return whole(spark, data_dir).union(whole(spark, data_dir).limit(1))

    monkeypatch.setattr(tables, "zones", repeated)
    with pytest.raises(model_build.FailedBuild, match="dim_zones: unique location_id fails on 1 rows"):
        model_build.trip_models_build(spark, folder, location)
    assert model_build.model_table(spark, location, "dim_zones").count() == len(known)


def test_zone_history(spark, tmp_path):
    path = str(tmp_path / "h")

    def apply(date: str, *zones: tuple) -> int:
        return zone_history.apply_snapshot(spark, spark.createDataFrame(zones, "LocationID int, Borough string, Zone string, service_zone string"), date, path)

    a, b = (1, "Q", "A", None), (2, "Q", None, "x")
    assert apply("2020-01-01", a, b) == 2
    assert apply("2020-02-01", a, b) == 0
    assert apply("2020-03-01", (1, "Q", "A2", None)) == 2
    assert apply("2020-03-01", (1, "Q", "A2", None)) == 2  # repeated: the same changes again
    assert apply("2020-04-01", (1, "Q", "A2", None), b) == 1
    versions = zone_history.zone_versions(spark, path)
    told = sorted((r.location_id, r.zone, r.valid_from.month, r.valid_to and r.valid_to.month) for r in versions.collect())
    assert told == [(1, "A", 1, 3), (1, "A2", 3, None), (2, None, 1, 3), (2, None, 4, None)]
    pickups = spark.sql("SELECT 1 AS location_id, timestamp_ntz'2020-02-29 23:59:59' AS at UNION ALL SELECT 1, timestamp_ntz'2020-03-01' UNION ALL SELECT 1, timestamp_ntz'2019-12-31'")
    counted = zone_history.trips_per_version(versions, [pickups, pickups]).collect()
    assert {(r.zone, r.trips) for r in counted if r.location_id == 1} == {("A", 2), ("A2", 2)} and sum(r.trips for r in counted) == 4


def test_filters_on_either_key_skip_most_files(spark, small_dir):
    found = fhv_warehouse.fhv_two_key_layout(spark, small_dir).toPandas()
    rows = tables.fhv(spark, small_dir).count()
    assert found.files_total.nunique() == 1 and 32 <= found.files_total[0] <= 64
    for _, own in found.groupby("filter_column"):
        assert own.rows.sum() == rows and own.files.mean() <= own.files_total.iloc[0] / 4


def test_saved_reports_join_without_a_shuffle(spark, small_dir):
    found = reports.saved_revenue_report(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    assert_same_rows(found, duckdb_result(reports.REVENUE_REPORT_SQL, small_dir))


def test_layouts_hold_the_same_rows_and_touch_fewer_files(spark, small_dir):
    found = {r.layout: r for r in fhv_warehouse.layout_comparison(spark, small_dir).collect()}
    in_quarter = F.to_date("dropoff_datetime").between("2019-01-01", "2019-03-31")
    rows = tables.fhv(spark, small_dir).where(in_quarter & F.col("dispatching_base_num").isin(*fhv_warehouse.DEFAULT_BASES)).count()
    assert len(found) == 3 and {r.matching_rows for r in found.values()} == {rows}
    for name, row in found.items():
        assert row.matched_files <= row.pruned_files <= row.total_files and row.matched_bytes <= row.pruned_bytes <= row.total_bytes
        assert name == "unpartitioned" or row.pruned_files < row.total_files


def test_avro_gives_rides_back(spark, small_dir):
    columns = ["topic", "partition", "offset", "vendor_id", "passenger_count", "payment_type"]
    amounts = [F.col(name).cast("float").alias(name) for name in ("trip_distance", "total_amount")]
    expected = valid_rides(spark.read.parquet(f"{small_dir}/ride_messages.parquet")).select(*columns, *amounts)
    found = avro.ride_avro_roundtrip(spark, small_dir).select(*columns, *amounts)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
