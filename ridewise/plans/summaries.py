"""Revenue totals at every level, and daily summaries that answer for any range of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import source_month
from ..operators.joins import bounded_broadcast
from ..operators.layout import write_partitioned
from ..schemas import PICKUP_COLUMN
from ..session import workspace
from ..sources import tables

# --------------------------------------------------------------------------
# Totals by service, borough and month

DIMENSIONS = ["service", "borough", "month"]


def _taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """(service, zone_id, at, amount, source_file) of yellow and green trips."""

    def of(trips: DataFrame, service: str) -> DataFrame:
        at = F.col(PICKUP_COLUMN[service]).alias("at")
        return trips.select(F.lit(service).alias("service"), F.col("PULocationID").alias("zone_id"), at, F.col("total_amount").alias("amount"), "source_file")

    return of(tables.yellow(spark, data_dir), "yellow").unionByName(of(tables.green(spark, data_dir), "green"))


def revenue_totals_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue for each subset of service, borough and month.

    The trips are summed once per service, zone and month; all levels are totals of that
    small table.  A level's name tells a missing borough from a total over boroughs.
    """
    cents = F.sum(F.round(F.col("amount") * 100).cast("long")).alias("cents")
    finest = trips.groupBy("service", "zone_id", F.date_format("at", "yyyy-MM").alias("month")).agg(F.count("*").alias("trips"), cents)
    named = finest.join(bounded_broadcast(zones.select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("borough"))), "zone_id", "left")
    totals = named.cube(*DIMENSIONS).agg(*[F.grouping(d).alias(f"no_{d}") for d in DIMENSIONS], F.sum("trips").alias("trips"), F.sum("cents").alias("cents"))
    level = F.concat_ws("+", *[F.when(F.col(f"no_{d}") == 0, d) for d in DIMENSIONS])
    revenue = (F.col("cents") / 100).cast("double").alias("revenue")
    return totals.where("trips is not null").select(F.when(level == "", "total").otherwise(level).alias("level"), *DIMENSIONS, "trips", revenue)


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_totals_frame(_taxi_trips(spark, data_dir), tables.zones(spark, data_dir))


REVENUE_TOTALS_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, PULocationID, tpep_pickup_datetime AS moment, total_amount FROM yellow_trips
  UNION ALL SELECT 'green', PULocationID, lpep_pickup_datetime, total_amount FROM green_trips),
n AS (SELECT service, Borough AS borough, strftime(moment, '%Y-%m') AS month, total_amount
      FROM t LEFT JOIN taxi_zones ON LocationID = PULocationID)
SELECT CASE WHEN GROUPING(service, borough, month) = 7 THEN 'total' ELSE
         concat_ws('+', CASE WHEN GROUPING(service) = 0 THEN 'service' END,
                   CASE WHEN GROUPING(borough) = 0 THEN 'borough' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END) END AS level,
       service, borough, month, COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM n GROUP BY CUBE (service, borough, month)
"""


# --------------------------------------------------------------------------
# Daily summaries

#: Size of a day's fare sketch; ranks read from it are off by well under 1 %.
FARE_SKETCH = 1000
#: A day's sketch of bases has two to this power registers; counts are off by about 1 %.
BASE_SKETCH = 13
QUANTILES = [0.1, 0.5, 0.9]


def add_daily_summaries(taxi: DataFrame, fhv: DataFrame, path: str) -> None:
    """Write a small summary of every pickup date to ``path``, by the month of the files that the trips came in.

    Summaries of one date add up, so new files only add theirs.  Loading a month again replaces
    what it had added, and no other trips are read.
    """
    day, month = F.to_date("at").alias("pickup_date"), source_month("source_file").alias("source_month")
    fares = taxi.groupBy(month, day).agg(F.count("*").alias("trips"), F.kll_sketch_agg_double("amount", FARE_SKETCH).alias("fares"))
    bases = fhv.groupBy(month, F.to_date("pickup_datetime").alias("pickup_date")).agg(F.hll_sketch_agg("dispatching_base_num", BASE_SKETCH).alias("bases"))
    write_partitioned(fares.join(bases, ["source_month", "pickup_date"], "full"), path, ["source_month"], dynamic=True)


def range_answers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trips, fare quantiles and distinct bases of each (range_start, range_end), from the summaries alone."""
    days = ranges.select("*", F.explode(F.sequence("range_start", "range_end")).alias("pickup_date"))
    merged = days.join(summaries, "pickup_date", "left").groupBy("range_start", "range_end").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
        F.kll_merge_agg_double("fares").alias("fares"),
        F.hll_union_agg("bases").alias("bases"),
    )
    quantiles = [F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(q))).alias(f"fare_p{round(100 * q)}") for q in QUANTILES]
    return merged.select("range_start", "range_end", "trips", *quantiles, F.coalesce(F.hll_sketch_estimate("bases"), F.lit(0)).cast("long").alias("active_bases"))


def calendar_ranges(years=(2019, 2020)) -> list[tuple[dt.date, dt.date]]:
    """Every month, quarter and year of ``years``, both ends inclusive."""
    starts = [(dt.date(y, m, 1), n) for y in years for n in (1, 3, 12) for m in range(1, 13, n)]
    return [(s, dt.date(s.year + (s.month + n > 12), (s.month + n - 1) % 12 + 1, 1) - dt.timedelta(days=1)) for s, n in starts]


def date_range_summary(spark: SparkSession, data_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    path = workspace(spark, "daily_summaries")
    add_daily_summaries(_taxi_trips(spark, data_dir), tables.fhv(spark, data_dir), path)
    asked = spark.createDataFrame(ranges or calendar_ranges(), "range_start date, range_end date")
    return range_answers(spark.read.parquet(path), asked)
