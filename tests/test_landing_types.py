"""Column types and refreshed tables from made-up landing files, some of them dirty, cut short or sent again."""

from __future__ import annotations

import os
import time

import pytest

from ridewise.schemas import header_of
from ridewise.session import local_path, workspace
from ridewise.sources import refresh, type_drift

GOOD = "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,{},2,,B2"


@pytest.fixture
def root(spark):
    return local_path(workspace(spark, "landing_test"))


def put(root: str, name: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", newline="") as file:
        file.write("\n".join(lines))


def test_types_of_files_heads_and_services(spark, root):
    one, two, none = (f"fhv/2019/0{m}/fhv_tripdata_2019-0{m}_001.csv" for m in (1, 2, 3))
    put(root, one, ["﻿" + header_of("fhv") + "\r", GOOD.format(1), "", "short,line", GOOD.format(2), GOOD.format("3.5"), GOOD.format('"N/A"'), GOOD.format("")])
    put(root, two, [header_of("fhv"), GOOD.format("2019-02-30 00:00:00"), GOOD.format("2019-02-03 00:00:00")])
    put(root, none, [header_of("fhv")])
    put(root, "fhv/_manifest_000.json", ["{}"])
    found = {(r.file_name, r.column_name): tuple(r)[2:] for r in type_drift.type_drift(spark, root, first_lines=2).collect()}
    assert len(found) == 3 * 7
    assert found[one, "PULocationID"] == ("int", "string", 2, "string")
    assert found[one, "DOLocationID"] == ("int", "int", 0, "int")
    assert found[one, "SR_Flag"] == ("null", "null", 0, "null")
    assert found[two, "PULocationID"] == ("string", "string", 0, "string")
    assert found[two, "pickup_datetime"] == ("timestamp", "timestamp", 0, "timestamp")
    assert found[none, "pickup_datetime"] == ("null", "null", 0, "timestamp")
    types = type_drift.column_types(type_drift.type_drift(spark, root))
    assert (types["PULocationID"], types["DOLocationID"], types["pickup_datetime"], types["SR_Flag"]) == ("string", "int", "timestamp_ntz", "string")


def test_refresh_replaces_only_files_sent_again(spark, root):
    out = workspace(spark, "refresh_test")
    places = f"{out}/trips", f"{out}/rejects", f"{out}/loaded"
    one, two, late = "fhv/2019/05/fhv_tripdata_2019-05_001.csv", "fhv/2019/05/fhv_tripdata_2019-05_002.csv", "fhv/2018/01/fhv_tripdata_2018-01_001.csv"

    def state() -> tuple[list, list]:
        trips = sorted((r.file_name, r.pickup_location_id) for r in refresh.refreshed_trips(spark, places[0]).collect())
        return trips, sorted((r.file_name, r.line_no, r.reason) for r in refresh.rejected_lines(spark, places[1]).collect())

    put(root, one, [header_of("fhv"), GOOD.format(1), GOOD.format(1), GOOD.format("x")])
    put(root, two, [header_of("fhv"), GOOD.format(5)])
    assert refresh.refresh_trips(spark, root, *places) == 2
    assert state() == ([(one, 1), (one, 1), (two, 5)], [(one, 4, "bad_integer:PULocationID")])
    untouched = {f: os.stat(f).st_mtime_ns for f in _files(places[0])}
    assert refresh.refresh_trips(spark, root, *places) == 0
    assert {f: os.stat(f).st_mtime_ns for f in _files(places[0])} == untouched

    time.sleep(0.01)
    put(root, one, [header_of("fhv"), "cut off"])  # sent again, and now without any trip
    put(root, late, [header_of("fhv"), GOOD.format("7.0")])
    assert refresh.refresh_trips(spark, root, *places) == 2
    assert state() == ([(late, 7), (two, 5)], [(one, 2, "field_count")])
    put(root, one, [header_of("fhv"), GOOD.format(9)])
    assert refresh.refresh_trips(spark, root, *places) == 1
    assert state() == ([(late, 7), (one, 9), (two, 5)], [])


def test_refresh_takes_as_many_jobs_for_many_clean_files_as_for_few(spark, root):
    def jobs(month: str, files: int) -> int:
        for i in range(files):
            put(root, f"fhv/2019/{month}/fhv_tripdata_2019-{month}_{i:03}.csv", [header_of("fhv"), GOOD.format(i)])
        out = workspace(spark, "refresh_jobs")
        spark.sparkContext.setJobGroup(out, "refresh")
        try:
            assert refresh.refresh_trips(spark, f"{root}", f"{out}/trips", f"{out}/rejects", f"{out}/loaded") >= files
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert refresh.rejected_lines(spark, f"{out}/rejects").count() == 0
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(out))

    assert jobs("01", 2) == jobs("02", 12)


def _files(path: str) -> list[str]:
    return [os.path.join(folder, name) for folder, _, names in os.walk(local_path(path)) for name in names]
