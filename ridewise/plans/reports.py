"""Trip reports: revenue, tips, destinations, routes, durations and bases.

Each report has a frame function over DataFrames (usable on any source,
batch or stream) and a job function ``(spark, data_dir, ...)`` that reads the
trip tables of a data folder.  SQL constants state the same result in plain
SQL over the raw tables; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import (
    base_code,
    duration_seconds,
    exact_money_sum,
    fill_unknown,
    hour_floor,
    in_time_range,
    on_day,
    route_label,
)
from ..operators.joins import bounded_broadcast
from ..operators.ranking import top_k, top_n_per_group
from ..operators.windows import running, trailing_rows, trailing_time_sum
from ..schemas import PICKUP_COLUMN
from ..session import workspace
from ..sources import tables

DEFAULT_SINCE = "2020-01-01 00:00:00"


def _materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the report table at ``path`` (by default a new folder) and return it read back."""
    path = path or workspace(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Hourly revenue per pickup zone


def hourly_zone_revenue_frame(trips: DataFrame, pickup: str, since=DEFAULT_SINCE) -> DataFrame:
    """Revenue and trip count per pickup hour and pickup zone, from ``since`` on."""
    return (
        trips.filter(in_time_range(pickup, since))
        .groupBy(hour_floor(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(
            exact_money_sum("total_amount").alias("amount"),
            F.count("*").alias("number_records"),
        )
    )


def hourly_zone_revenue(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    report = hourly_zone_revenue_frame(tables.yellow(spark, data_dir), "tpep_pickup_datetime", since)
    return _materialize(spark, report, "hourly_zone_revenue", out)


HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour,
       PULocationID AS zone,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount,
       COUNT(*) AS number_records
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""


def revenue_report_frame(
    green: DataFrame, yellow: DataFrame, zones: DataFrame, since=DEFAULT_SINCE
) -> DataFrame:
    """Green and yellow hourly revenue side by side per zone, with zone attributes.

    Both aggregates come out hash-partitioned on (hour, zone), so the full
    outer join needs no further shuffle; the zone lookup is broadcast after
    a size check.
    """
    g = hourly_zone_revenue_frame(green, "lpep_pickup_datetime", since)
    return side_by_side(g, hourly_zone_revenue_frame(yellow, "tpep_pickup_datetime", since), zones)


def side_by_side(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Two hourly revenue reports, joined by hour and zone, with zone attributes."""
    g = green.withColumnsRenamed({"amount": "green_amount", "number_records": "green_number_records"})
    y = yellow.withColumnsRenamed({"amount": "yellow_amount", "number_records": "yellow_number_records"})
    both = g.join(y, ["hour", "zone"], "full_outer")
    lookup = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("zone_key"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone_name"),
            F.col("service_zone"),
        )
    )
    return both.join(lookup, F.col("zone") == F.col("zone_key")).select(
        "hour",
        F.col("zone").alias("zone_id"),
        "green_amount",
        "green_number_records",
        "yellow_amount",
        "yellow_number_records",
        "borough",
        "zone_name",
        "service_zone",
    )


def revenue_report(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    report = revenue_report_frame(
        tables.green(spark, data_dir),
        tables.yellow(spark, data_dir),
        tables.zones(spark, data_dir),
        since,
    )
    return _materialize(spark, report, "revenue_report", out)


#: Files of a saved report, each with the hours and zones of one hash range.
REPORT_BUCKETS = 16


def save_for_joins(report: DataFrame, table: str, path: str, keys=("hour", "zone"), buckets: int = REPORT_BUCKETS) -> DataFrame:
    """Save a report as ``table``, bucketed and sorted by ``keys``: reports saved alike are joined on them without a shuffle."""
    writer = report.repartition(buckets, *keys).write.mode("overwrite").option("path", path)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return report.sparkSession.table(table)


def saved_revenue_report(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    """Green and yellow revenue side by side, from two reports that are saved once and joined as often as needed."""
    root, saved = out or workspace(spark, "saved_revenue"), []
    for service, read in (("green", tables.green), ("yellow", tables.yellow)):
        hourly = hourly_zone_revenue_frame(read(spark, data_dir), PICKUP_COLUMN[service], since)
        saved.append(save_for_joins(hourly, f"{service}_hourly_revenue", f"{root}/{service}"))
    return side_by_side(*saved, tables.zones(spark, data_dir))


REVENUE_REPORT_SQL = """
WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
         CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount, COUNT(*) AS n
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
         CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount, COUNT(*) AS n
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2),
j AS (
  SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.n AS green_number_records,
         y.amount AS yellow_amount, y.n AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, j.zone AS zone_id, green_amount, green_number_records,
       yellow_amount, yellow_number_records,
       z.Borough AS borough, z.Zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON z.LocationID = j.zone
"""


# --------------------------------------------------------------------------
# Day counts and tips


def trips_on_day_frame(trips: DataFrame, pickup: str, day) -> DataFrame:
    """One row: trips picked up in the half-open day; 0 for an empty day."""
    return trips.filter(on_day(pickup, day)).agg(F.count("*").alias("trips"))


def trips_on_day(spark: SparkSession, data_dir: str, day="2021-02-15") -> DataFrame:
    return trips_on_day_frame(tables.hvfhv(spark, data_dir), "pickup_datetime", day)


TRIPS_ON_DAY_SQL = """
SELECT COUNT(*) AS trips FROM hvfhv_trips
WHERE pickup_datetime >= TIMESTAMP '2021-02-15 00:00:00'
  AND pickup_datetime < TIMESTAMP '2021-02-16 00:00:00'
"""


def daily_max_tip_frame(trips: DataFrame, pickup: str, lo, hi) -> DataFrame:
    return (
        trips.filter(in_time_range(pickup, lo, hi))
        .groupBy(F.to_date(pickup).alias("pickup_date"))
        .agg(F.max("tip_amount").alias("max_tip"))
    )


def daily_max_tip(
    spark: SparkSession, data_dir: str, lo="2019-01-01 00:00:00", hi="2019-02-01 00:00:00"
) -> DataFrame:
    return daily_max_tip_frame(tables.yellow(spark, data_dir), "tpep_pickup_datetime", lo, hi)


DAILY_MAX_TIP_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, MAX(tip_amount) AS max_tip
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Destinations from a named zone


def _origin_ids(zones: DataFrame, origin: str) -> DataFrame:
    """Every zone id whose name equals ``origin`` exactly; names may repeat."""
    return zones.filter(F.col("Zone") == F.lit(origin)).select(F.col("LocationID").alias("origin_id"))


def _dropoff_names(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias("dropoff_location_id"), F.col("Zone").alias("dropoff_zone")
    )


def top_destinations_frame(trips: DataFrame, zones: DataFrame, origin: str, day) -> DataFrame:
    origin_ids = bounded_broadcast(_origin_ids(zones, origin))
    counted = (
        trips.filter(on_day("tpep_pickup_datetime", day))
        .join(origin_ids, F.col("PULocationID") == F.col("origin_id"), "left_semi")
        .groupBy(F.col("DOLocationID").alias("dropoff_location_id"))
        .agg(F.count("*").alias("trips"))
    )
    named = counted.join(bounded_broadcast(_dropoff_names(zones)), "dropoff_location_id")
    return named.select("dropoff_location_id", "dropoff_zone", "trips")


def top_destinations(
    spark: SparkSession, data_dir: str, origin="Copper Hollow", day="2019-01-14"
) -> DataFrame:
    return top_destinations_frame(
        tables.yellow(spark, data_dir), tables.zones(spark, data_dir), origin, day
    )


TOP_DESTINATIONS_SQL = """
SELECT t.DOLocationID AS dropoff_location_id, d.Zone AS dropoff_zone, COUNT(*) AS trips
FROM yellow_trips t JOIN taxi_zones d ON d.LocationID = t.DOLocationID
WHERE t.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Copper Hollow')
  AND t.tpep_pickup_datetime >= TIMESTAMP '2019-01-14 00:00:00'
  AND t.tpep_pickup_datetime < TIMESTAMP '2019-01-15 00:00:00'
GROUP BY 1, 2
"""


def daily_destinations_frame(trips: DataFrame, zones: DataFrame, origin: str) -> DataFrame:
    origin_ids = bounded_broadcast(_origin_ids(zones, origin))
    counted = (
        trips.join(origin_ids, F.col("PULocationID") == F.col("origin_id"), "left_semi")
        .groupBy(
            F.to_date("tpep_pickup_datetime").alias("pickup_date"),
            F.col("DOLocationID").alias("dropoff_location_id"),
        )
        .agg(F.count("*").alias("trips"))
    )
    named = counted.join(bounded_broadcast(_dropoff_names(zones)), "dropoff_location_id")
    return named.select("pickup_date", "dropoff_location_id", "dropoff_zone", "trips")


def daily_destinations(spark: SparkSession, data_dir: str, origin="Copper Hollow") -> DataFrame:
    return daily_destinations_frame(
        tables.yellow(spark, data_dir), tables.zones(spark, data_dir), origin
    )


DAILY_DESTINATIONS_SQL = """
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
       t.DOLocationID AS dropoff_location_id, d.Zone AS dropoff_zone, COUNT(*) AS trips
FROM yellow_trips t JOIN taxi_zones d ON d.LocationID = t.DOLocationID
WHERE t.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Copper Hollow')
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Routes


def _names(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias(f"{role}_key"), F.col("Zone").alias(f"{role}_name")
    )


def route_avg_price_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean total per (pickup id, dropoff id) pair whose ids both exist in the lookup.

    Trips are reduced to one row per id pair before the lookups, so the two
    joins see at most (zones x zones) rows.  The mean is taken over exact
    cents, so it does not depend on summation order.
    """
    pairs = trips.groupBy(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
    ).agg(
        F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("_cents"),
        F.count("total_amount").alias("_n"),
    )
    pu = bounded_broadcast(_names(zones, "pu"))
    do = bounded_broadcast(_names(zones, "do"))
    named = pairs.join(pu, F.col("pickup_location_id") == F.col("pu_key")).join(
        do, F.col("dropoff_location_id") == F.col("do_key")
    )
    return named.select(
        "pickup_location_id",
        "dropoff_location_id",
        route_label("pu_name", "do_name").alias("route"),
        F.when(F.col("_n") > 0, F.col("_cents").cast("double") / F.col("_n") / F.lit(100.0)).alias(
            "avg_total_amount"
        ),
    )


def route_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_avg_price_frame(tables.yellow(spark, data_dir), tables.zones(spark, data_dir))


ROUTE_AVG_PRICE_SQL = """
SELECT t.PULocationID AS pickup_location_id, t.DOLocationID AS dropoff_location_id,
       COALESCE(p.Zone, 'Unknown') || ' / ' || COALESCE(d.Zone, 'Unknown') AS route,
       AVG(t.total_amount) AS avg_total_amount
FROM yellow_trips t
JOIN taxi_zones p ON p.LocationID = t.PULocationID
JOIN taxi_zones d ON d.LocationID = t.DOLocationID
GROUP BY 1, 2, 3
"""


def top_routes_frame(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent pickup/dropoff name pairs; every trip counts.

    Trips are first counted per id pair (map-side combined, so a hot zone
    is cheap); names are attached with left joins, so ids without a lookup
    row read ``Unknown``; equal labels from different ids then merge.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("_n"))
    pu = bounded_broadcast(_names(zones, "pu"))
    do = bounded_broadcast(_names(zones, "do"))
    named = pairs.join(pu, F.col("PULocationID") == F.col("pu_key"), "left").join(
        do, F.col("DOLocationID") == F.col("do_key"), "left"
    )
    routes = named.groupBy(route_label("pu_name", "do_name").alias("route")).agg(
        F.sum("_n").alias("trips")
    )
    ranked = top_k(routes, [F.col("trips").desc(), F.col("route").asc()], k)
    return ranked.select("rank", "route", "trips")


def top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_routes_frame(tables.hvfhv(spark, data_dir), tables.zones(spark, data_dir), k)


TOP_ROUTES_SQL = """
WITH r AS (
  SELECT COALESCE(p.Zone, 'Unknown') || ' / ' || COALESCE(d.Zone, 'Unknown') AS route,
         COUNT(*) AS trips
  FROM hvfhv_trips t
  LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
  LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
  GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, route) AS INTEGER) AS rank, route, trips
FROM r QUALIFY rank <= 5
"""


# --------------------------------------------------------------------------
# Durations, bases and coded trips


def _duration_order():
    return [
        F.col("duration_seconds").desc(),
        F.col("pickup_datetime").asc(),
        F.col("PULocationID").asc(),
        F.col("DOLocationID").asc(),
        F.col("dispatching_base_num").asc(),
    ]


def longest_trips_frame(trips: DataFrame, k: int = 5) -> DataFrame:
    timed = trips.withColumn(
        "duration_seconds", duration_seconds("pickup_datetime", "dropoff_datetime")
    )
    ranked = top_k(timed, _duration_order(), k)
    return ranked.select("rank", "pickup_datetime", "dropoff_datetime", "duration_seconds")


def longest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return longest_trips_frame(tables.hvfhv(spark, data_dir), k)


LONGEST_TRIPS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY d DESC, pickup_datetime, PULocationID, DOLocationID,
                               dispatching_base_num) AS INTEGER) AS rank,
       pickup_datetime, dropoff_datetime, d AS duration_seconds
FROM (SELECT *, CAST(trunc(epoch_us(dropoff_datetime - pickup_datetime) / 1000000) AS BIGINT) AS d
      FROM hvfhv_trips)
QUALIFY rank <= 5
"""


def top_bases_frame(trips: DataFrame, k: int = 5) -> DataFrame:
    counts = trips.groupBy("dispatching_base_num").agg(F.count("*").alias("trips"))
    ranked = top_k(counts, [F.col("trips").desc(), F.col("dispatching_base_num").asc()], k)
    return ranked.select("rank", "dispatching_base_num", "trips")


def top_bases(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_bases_frame(tables.hvfhv(spark, data_dir), k)


TOP_BASES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, dispatching_base_num) AS INTEGER) AS rank,
       dispatching_base_num, COUNT(*) AS trips
FROM hvfhv_trips GROUP BY dispatching_base_num
QUALIFY rank <= 5
"""


def coded_trips_frame(trips: DataFrame) -> DataFrame:
    return trips.select(
        base_code("dispatching_base_num").alias("base_code"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def coded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return coded_trips_frame(tables.hvfhv(spark, data_dir))


CODED_TRIPS_SQL = """
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
                 THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n
  FROM hvfhv_trips)
SELECT CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0')
                 ELSE lower(hex(n)) END
       END AS base_code,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM n
"""


def daily_longest_trips_frame(trips: DataFrame, n: int = 1) -> DataFrame:
    timed = trips.withColumns(
        {
            "duration_seconds": duration_seconds("pickup_datetime", "dropoff_datetime"),
            "pickup_date": F.to_date("pickup_datetime"),
        }
    )
    ranked = top_n_per_group(timed, ["pickup_date"], _duration_order(), n)
    return ranked.select(
        "pickup_date",
        "rank",
        "pickup_datetime",
        "dropoff_datetime",
        "duration_seconds",
        "PULocationID",
        "DOLocationID",
    )


def daily_longest_trips(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return daily_longest_trips_frame(tables.hvfhv(spark, data_dir), n)


DAILY_LONGEST_TRIPS_SQL = """
SELECT pickup_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY pickup_date ORDER BY d DESC, pickup_datetime,
            PULocationID, DOLocationID, dispatching_base_num) AS INTEGER) AS rank,
       pickup_datetime, dropoff_datetime, d AS duration_seconds, PULocationID, DOLocationID
FROM (SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date,
             CAST(trunc(epoch_us(dropoff_datetime - pickup_datetime) / 1000000) AS BIGINT) AS d
      FROM hvfhv_trips)
QUALIFY rank <= 1
"""


def daily_largest_tips_frame(trips: DataFrame, n: int = 1) -> DataFrame:
    dated = trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    order = [
        F.col("tip_amount").desc(),
        F.col("tpep_pickup_datetime").asc(),
        F.col("total_amount").asc(),
        F.col("PULocationID").asc(),
        F.col("DOLocationID").asc(),
    ]
    ranked = top_n_per_group(dated, ["pickup_date"], order, n)
    return ranked.select(
        "pickup_date",
        "rank",
        "tip_amount",
        "tpep_pickup_datetime",
        "total_amount",
        "PULocationID",
        "DOLocationID",
    )


def daily_largest_tips(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return daily_largest_tips_frame(tables.yellow(spark, data_dir), n)


DAILY_LARGEST_TIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)
            ORDER BY tip_amount DESC, tpep_pickup_datetime, total_amount, PULocationID,
                     DOLocationID) AS INTEGER) AS rank,
       tip_amount, tpep_pickup_datetime, total_amount, PULocationID, DOLocationID
FROM yellow_trips
QUALIFY rank <= 1
"""


# --------------------------------------------------------------------------
# Moving and trailing windows


def zone_revenue_moving_sum_frame(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Per zone and hour: revenue, a 3-active-hour moving sum and a running count.

    The window runs after the hourly aggregation, so each zone's partition
    holds one row per active hour, not one per trip.  Sums stay in whole
    cents until the end so they are exact.
    """
    hourly = trips.groupBy(
        F.col("PULocationID").alias("zone"), hour_floor(pickup).alias("hour")
    ).agg(
        F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("_cents"),
        F.count("*").alias("number_records"),
    )
    order = ["hour"]
    return hourly.select(
        "zone",
        "hour",
        (F.col("_cents") / F.lit(100)).cast("double").alias("amount"),
        "number_records",
        (F.sum("_cents").over(trailing_rows(hourly, ["zone"], order, 2)) / F.lit(100))
        .cast("double")
        .alias("moving_amount"),
        F.sum("number_records").over(running(["zone"], order)).cast("long").alias("running_records"),
    )


def zone_revenue_moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_revenue_moving_sum_frame(tables.yellow(spark, data_dir))


ZONE_REVENUE_MOVING_SUM_SQL = """
WITH h AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour,
         SUM(CAST(total_amount AS DECIMAL(18, 2))) AS amount, COUNT(*) AS number_records
  FROM yellow_trips GROUP BY 1, 2)
SELECT zone, hour, CAST(amount AS DOUBLE) AS amount, number_records,
       CAST(SUM(amount) OVER (PARTITION BY zone ORDER BY hour
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_amount,
       CAST(SUM(number_records) OVER (PARTITION BY zone ORDER BY hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_records
FROM h
"""


def zone_pickups_last_30min_frame(trips: DataFrame, minutes: int = 30) -> DataFrame:
    """Per zone and pickup instant: trips at that instant and in the look-back span."""
    at = trips.groupBy(
        F.col("PULocationID").alias("zone"), F.col("pickup_datetime")
    ).agg(F.count("*").alias("trips_at"))
    counted = trailing_time_sum(at, "zone", "pickup_datetime", "trips_at", minutes * 60, "trips_last_30min")
    return counted.select(
        "zone", "pickup_datetime", "trips_at", F.col("trips_last_30min").cast("long")
    )


def zone_pickups_last_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pickups_last_30min_frame(tables.hvfhv(spark, data_dir))


ZONE_PICKUPS_LAST_30MIN_SQL = """
WITH a AS (
  SELECT PULocationID AS zone, pickup_datetime, COUNT(*) AS trips_at
  FROM hvfhv_trips GROUP BY 1, 2)
SELECT zone, pickup_datetime, trips_at,
       CAST(SUM(trips_at) OVER (PARTITION BY zone ORDER BY pickup_datetime
            RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW) AS BIGINT)
         AS trips_last_30min
FROM a
"""


# --------------------------------------------------------------------------
# Demand profiles over both taxi services


def _taxi_pickups(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Pickup zone, pickup time and amount of all trips of both services."""
    return yellow.select(
        F.col("PULocationID").alias("zone_id"), F.col("tpep_pickup_datetime").alias("pickup"), "total_amount"
    ).unionByName(
        green.select(F.col("PULocationID").alias("zone_id"), F.col("lpep_pickup_datetime").alias("pickup"), "total_amount")
    )


def zone_hour_of_day_demand_frame(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and hour of day over all months: when a zone is busy."""
    return (
        _taxi_pickups(yellow, green)
        .groupBy("zone_id", F.hour("pickup").alias("hour_of_day"))
        .agg(F.count("*").alias("trips"), exact_money_sum("total_amount").alias("revenue"))
    )


def zone_hour_of_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hour_of_day_demand_frame(tables.yellow(spark, data_dir), tables.green(spark, data_dir))


_TAXI_PICKUPS_SQL = """
SELECT PULocationID AS zone_id, tpep_pickup_datetime AS pickup, total_amount FROM yellow_trips
UNION ALL SELECT PULocationID, lpep_pickup_datetime, total_amount FROM green_trips
"""

ZONE_HOUR_OF_DAY_DEMAND_SQL = f"""
SELECT zone_id, CAST(hour(pickup) AS INTEGER) AS hour_of_day, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM ({_TAXI_PICKUPS_SQL}) GROUP BY 1, 2
"""


def zone_year_change_frame(yellow: DataFrame, green: DataFrame, zones: DataFrame, year: int = 2020) -> DataFrame:
    """Trips and revenue of each zone and month beside those of the same month a year earlier.

    Both years come from one scan and one aggregation.
    """
    trips = _taxi_pickups(yellow, green).where(
        in_time_range("pickup", f"{year - 1:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00")
    )
    this_year = F.year("pickup") == year

    def revenue(wanted: Column) -> Column:
        return F.coalesce(exact_money_sum(F.when(wanted, F.col("total_amount"))), F.lit(0.0))

    counted = trips.groupBy("zone_id", F.month("pickup").alias("month")).agg(
        F.count(F.when(this_year, 1)).alias("trips"),
        F.count(F.when(~this_year, 1)).alias("trips_before"),
        revenue(this_year).alias("revenue"),
        revenue(~this_year).alias("revenue_before"),
    )
    names = zones.select(F.col("LocationID").alias("zone_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone_name"))
    change = F.lit(100.0) * (F.col("trips") - F.col("trips_before")) / F.nullif(F.col("trips_before"), F.lit(0))
    return counted.join(bounded_broadcast(names), "zone_id").select(
        "zone_id", "month", "borough", "zone_name", "trips", "trips_before", "revenue", "revenue_before",
        change.alias("trips_change_pct"),
    )


def zone_year_change(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    return zone_year_change_frame(
        tables.yellow(spark, data_dir), tables.green(spark, data_dir), tables.zones(spark, data_dir), year
    )


ZONE_YEAR_CHANGE_SQL = f"""
WITH m AS (
  SELECT zone_id, CAST(month(pickup) AS INTEGER) AS month, year(pickup) = 2020 AS now,
         CAST(total_amount AS DECIMAL(18, 2)) AS amount
  FROM ({_TAXI_PICKUPS_SQL}) WHERE year(pickup) IN (2019, 2020)),
c AS (
  SELECT zone_id, month, COUNT(*) FILTER (now) AS trips, COUNT(*) FILTER (NOT now) AS trips_before,
         CAST(COALESCE(SUM(amount) FILTER (now), 0) AS DOUBLE) AS revenue,
         CAST(COALESCE(SUM(amount) FILTER (NOT now), 0) AS DOUBLE) AS revenue_before
  FROM m GROUP BY 1, 2)
SELECT zone_id, month, Borough AS borough, Zone AS zone_name, trips, trips_before, revenue, revenue_before,
       100.0 * (trips - trips_before) / NULLIF(trips_before, 0) AS trips_change_pct
FROM c JOIN taxi_zones ON LocationID = zone_id
"""
