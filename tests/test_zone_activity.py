"""Reports on zones and dates against brute force, on made-up trips with ties, repeats and long gaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridewise.plans import summaries
from ridewise.sources import tables

START = dt.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def trips():
    draw = random.Random(8)

    def instant() -> dt.datetime:
        return START + dt.timedelta(days=draw.choice([0, 0, 0, 9]), minutes=draw.randrange(300), microseconds=draw.choice([0, 0, 1]))

    rows = [(draw.randrange(3), draw.randrange(3), instant(), instant()) for _ in range(400)]
    return rows + rows[:20]


def test_ranges_are_answered_within_the_stated_error(spark, small_dir):
    taxi = summaries._taxi_trips(spark, small_dir).select(F.to_date("at").alias("day"), "amount").toPandas()
    fhv = tables.fhv(spark, small_dir).select(F.to_date("pickup_datetime").alias("day"), "dispatching_base_num").toPandas()
    ranges = [*summaries.calendar_ranges(), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    found = summaries.date_range_summary(spark, small_dir, ranges).collect()
    assert len(found) == 35
    for row in found:
        fares = taxi.amount[(taxi.day >= row.range_start) & (taxi.day <= row.range_end)]
        bases = fhv.dispatching_base_num[(fhv.day >= row.range_start) & (fhv.day <= row.range_end)].nunique()
        assert row.trips == len(fares) and abs(row.active_bases - bases) <= 0.05 * bases
        for q, value in ((0.1, row.fare_p10), (0.5, row.fare_p50), (0.9, row.fare_p90)):
            assert value is None if fares.empty else (fares < value).mean() <= q + 0.01 and (fares <= value).mean() >= q - 0.01


def test_new_files_add_to_the_summaries(spark, small_dir, tmp_path):
    taxi, fhv, path = summaries._taxi_trips(spark, small_dir), tables.fhv(spark, small_dir), str(tmp_path / "s")
    early = F.col("source_file").contains("2019-0")
    summaries.add_daily_summaries(taxi.where(early), fhv.where(early), path)
    for _ in range(2):  # loading files again changes nothing
        summaries.add_daily_summaries(taxi.where(~early), fhv.where(~early), path)
    year = spark.createDataFrame([(dt.date(2019, 1, 1), dt.date(2019, 12, 31))], "range_start date, range_end date")
    expected = taxi.where(F.year("at") == 2019).count()
    assert summaries.range_answers(spark.read.parquet(path), year).first().trips == expected
