"""Hand-built edge cases: small rows the tests make, including odd ones."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ridewise.functions.rides import with_validation
from ridewise.functions.scalars import base_code, duration_seconds, on_day, route_label
from ridewise.operators.dedup import keep_first_per_key
from ridewise.operators.layout import data_files
from ridewise.operators.windows import trailing_time_sum
from ridewise.plans.layouts import hvfhv_repartition, months_between, trip_year_month_layout
from ridewise.plans.reports import top_routes_frame
from ridewise.streaming.rides import price_branch

from .conftest import data_dir


def test_base_code_examples(spark):
    bases = ["B02884", "B00021", "B00009", "B00010", "B04096", "Bxyz", None, "B", "B-12"]
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    got = [r[0] for r in df.select(base_code("b")).collect()]
    assert got == ["s/b44", "s/015", "a/009", "e/00a", "e/1000", None, None, None, None]


def test_day_is_half_open(spark):
    times = ["2021-02-15 00:00:00", "2021-02-15 23:59:59", "2021-02-16 00:00:00", "2021-02-14 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    got = [r[0] for r in df.select(on_day("t", "2021-02-15")).collect()]
    assert got == [True, True, False, False]


def test_duration_truncates_and_keeps_negatives(spark):
    rows = [
        ("2021-01-01 00:00:00", "2021-01-01 00:01:30.700"),
        ("2021-01-01 00:10:00", "2021-01-01 00:09:00"),
        ("2021-01-01 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "p string, d string").select(
        F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d")
    )
    assert [r[0] for r in df.select(duration_seconds("p", "d")).collect()] == [90, -60, None]


def test_route_label_fills_unknown(spark):
    df = spark.createDataFrame([("A", None), (None, "NA")], "a string, b string")
    assert [r[0] for r in df.select(route_label("a", "b")).collect()] == ["A / Unknown", "Unknown / NA"]


def test_dedup_survivor_is_stable_under_shuffled_input(spark):
    rows = [
        (1, "2020-01-01 10:00:00", "2020-01-01 10:30:00", 9.0),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", 12.0),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", 7.0),
        (None, "2020-01-01 10:00:00", "2020-01-01 10:25:00", 5.0),
        (None, "2020-01-01 10:00:00", None, 6.0),
    ]
    answers = set()
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "v int, p string, d string, amount double")
        kept = keep_first_per_key(df, ["v", "p"], ["d", "amount"]).collect()
        answers.add(tuple(sorted((tuple(r) for r in kept), key=repr)))
    assert len(answers) == 1
    kept = dict(((r[0], r[1]), r) for r in next(iter(answers)))
    assert kept[(1, "2020-01-01 10:00:00")][3] == 7.0
    assert kept[(None, "2020-01-01 10:00:00")][2] is None


def test_trailing_time_sum_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2021, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2]), base + dt.timedelta(seconds=rng.randrange(0, 4 * 3600)), 1) for _ in range(400)]
    rows += [(1, base + dt.timedelta(minutes=30), 1), (1, base, 1)]  # exactly one span apart
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, n long")
    agg = df.groupBy("k", "t").agg(F.sum("n").alias("n"))
    got = {(r.k, r.t): r.s for r in trailing_time_sum(agg, "k", "t", "n", 1800, "s").collect()}
    for (k, t), s in got.items():
        want = sum(1 for kk, tt, _ in rows if kk == k and t - dt.timedelta(minutes=30) <= tt <= t)
        assert s == want


def test_top_routes_counts_trips_without_lookup(spark):
    zones = spark.createDataFrame(
        [(1, "Same"), (2, "Same"), (3, None)], "LocationID int, Zone string"
    )
    trips = spark.createDataFrame([(1, 3), (2, 3), (9, 3), (1, 1)], "PULocationID int, DOLocationID int")
    got = [tuple(r) for r in top_routes_frame(trips, zones, 5).collect()]
    assert got == [(1, "Same / Unknown", 2), (2, "Same / Same", 1), (3, "Unknown / Unknown", 1)]


def _messages(spark, values):
    rows = [(None, v.encode() if v is not None else None, "rides.yellow.json", 0, i, dt.datetime(2021, 3, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_validation_reasons(spark):
    values = [
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1, "total_amount": 9.5}',
        '{"vendorId": "2", "passenger_count": 1, "trip_distance": 1, "payment_type": 1, "total_amount": 9}',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1}',
        '{"vendorId": null, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1, "total_amount": 9.5}',
        '{"vendorId": 1, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1, "total_amount": "n/a"}',
        '{"vendorId": "x", "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1, "total_amount": 1}',
        '{"vendorId": 1, "passenger_count": 1.5, "trip_distance": 1.5, "payment_type": 1, "total_amount": 1}',
        '{"vendorId": 1, "passenger_co',
        "[1, 2]",
    ]
    got = with_validation(_messages(spark, values)).orderBy("offset").select("reason", "vendor_id").collect()
    assert [r[0] for r in got] == [
        None, None, "missing_field", "missing_field", "bad_type", "bad_type", "bad_type", "bad_json", "bad_json",
    ]
    assert [r[1] for r in got[:2]] == [1, 2]


def test_price_branch_threshold_is_inclusive(spark):
    amounts = [39.99, 40.0, 40.01]
    values = [
        f'{{"vendorId": 1, "passenger_count": 1, "trip_distance": 1, "payment_type": 1, "total_amount": {a}}}'
        for a in amounts
    ]
    routed = price_branch(_messages(spark, values)).orderBy("offset").collect()
    assert [r.out_topic for r in routed] == ["rides.low_amount", "rides.high_amount", "rides.high_amount"]
    assert [bytes(r.value).decode() for r in routed] == values


def test_months_between_is_inclusive():
    assert months_between("2019-11", "2020-02") == ["2019-11", "2019-12", "2020-01", "2020-02"]


def test_repartition_writes_24_even_files(spark):
    out = hvfhv_repartition(spark, data_dir("sf0.01"))
    files = out.groupBy("_metadata.file_path").count().collect()
    assert len(files) == 24
    mean = sum(r[1] for r in files) / 24
    assert max(r[1] for r in files) <= 2 * mean
    assert out.count() == spark.read.parquet(os.path.join(data_dir("sf0.01"), "hvfhv_trips.parquet")).count()


def test_year_month_layout_has_one_file_per_folder(spark):
    out = trip_year_month_layout(spark, data_dir("sf0.001")).collect()
    assert out and all(r.files == 1 for r in out)


def test_data_files_skip_markers(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).repartition(3).write.parquet(path)
    names = [os.path.basename(r.path) for r in data_files(spark, path).collect()]
    assert len(names) == 3 and all(n.startswith("part-") for n in names)


def test_approx_distinct_bases_within_five_percent(spark):
    from ridewise.plans.fhv_warehouse import approx_distinct_bases

    folder = data_dir("sf0.01")
    approx = {r.source_month: r.approx_bases for r in approx_distinct_bases(spark, folder).collect()}
    fhv = spark.read.parquet(os.path.join(folder, "fhv_trips.parquet"))
    exact = {
        r[0]: r[1]
        for r in fhv.groupBy(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
        .agg(F.count_distinct("dispatching_base_num"))
        .collect()
    }
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n
