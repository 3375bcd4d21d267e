"""Warehouse models: zone dimension, staging, star-schema facts and dashboard tables.

A full build writes each layer once and the next layer reads it back
(staging, then facts), so a deduplication is never computed twice and each
layer can be reconciled against the one before it.  A single table or
dashboard is built as one plan, writing only what it outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import exact_money_sum
from ..operators.dedup import keep_first_per_key
from ..operators.joins import bounded_broadcast
from ..schemas import STAGED_TRIP_COLUMNS
from ..session import workspace
from ..sources import tables

TEST_RUN_ROWS = 100

# Source-to-staging renames per street-hail service.
STAGING_RENAMES = {
    "yellow": {
        "VendorID": "vendor_id",
        "tpep_pickup_datetime": "pickup_datetime",
        "tpep_dropoff_datetime": "dropoff_datetime",
        "RatecodeID": "ratecode_id",
        "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id",
    },
    "green": {
        "VendorID": "vendor_id",
        "lpep_pickup_datetime": "pickup_datetime",
        "lpep_dropoff_datetime": "dropoff_datetime",
        "RatecodeID": "ratecode_id",
        "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id",
    },
}

# Survivor order of a (vendor, pickup time) group; later columns break ties.
SURVIVOR_ORDER = ["dropoff_datetime", "total_amount", "pickup_location_id", "dropoff_location_id"]

STAGED_COLUMNS = STAGED_TRIP_COLUMNS + ["service_type"]

FHV_STAGED = {
    "dispatching_base_num": "dispatching_base_num",
    "pickup_datetime": "pickup_datetime",
    "dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "SR_Flag": "sr_flag",
    "Affiliated_base_number": "affiliated_base_number",
}

ZONE_ROLE_COLUMNS = ("borough", "zone")


def _write(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    path = path or workspace(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Zone dimension


def dim_zones_frame(zones: DataFrame) -> DataFrame:
    """The zone lookup with typed, lower-case column names; values as stored."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def build_dim_zones(spark: SparkSession, zones: DataFrame, path: str) -> DataFrame:
    """Replace the dimension table at ``path`` with the current lookup."""
    dim_zones_frame(zones).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_zones(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return build_dim_zones(spark, tables.zones(spark, data_dir), out or workspace(spark, "dim_zones"))


DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""


# --------------------------------------------------------------------------
# Staging


def stage_trips_frame(
    raw: DataFrame, service: str, drop_null_vendor: bool = False, test_run: bool = False
) -> DataFrame:
    """Common names, a service tag and one row per (vendor, pickup time).

    The survivor of a group is its row with the earliest dropoff, then the
    smallest total, pickup zone and dropoff zone, then the other columns in
    output order, nulls first.  A null vendor forms one group per pickup time.
    """
    renamed = raw.withColumnsRenamed(STAGING_RENAMES[service]).withColumn(
        "service_type", F.lit(service)
    )
    if drop_null_vendor:
        renamed = renamed.filter(F.col("vendor_id").isNotNull())
    staged = keep_first_per_key(
        renamed.select(*STAGED_COLUMNS),
        ["vendor_id", "pickup_datetime"],
        SURVIVOR_ORDER,
        STAGED_COLUMNS,
    )
    return staged.limit(TEST_RUN_ROWS) if test_run else staged


def stage_fhv_frame(raw: DataFrame, y1: int = 2019, y2: int = 2020, test_run: bool = False) -> DataFrame:
    """For-hire trips with pickup year in ``[y1, y2)``, common names, no dedup.

    The year bound is a range on the raw timestamp, so it is pushed into
    the Parquet scan.
    """
    lo = F.lit(f"{y1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{y2:04d}-01-01 00:00:00").cast("timestamp_ntz")
    staged = raw.filter((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)).select(
        *[F.col(src).alias(dst) for src, dst in FHV_STAGED.items()]
    )
    return staged.limit(TEST_RUN_ROWS) if test_run else staged


def stage_yellow(
    spark: SparkSession, data_dir: str, drop_null_vendor: bool = False, test_run: bool = False
) -> DataFrame:
    staged = stage_trips_frame(tables.yellow(spark, data_dir), "yellow", drop_null_vendor, test_run)
    return _write(spark, staged, "stage_yellow")


def stage_green(
    spark: SparkSession, data_dir: str, drop_null_vendor: bool = False, test_run: bool = False
) -> DataFrame:
    staged = stage_trips_frame(tables.green(spark, data_dir), "green", drop_null_vendor, test_run)
    return _write(spark, staged, "stage_green")


def stage_fhv(
    spark: SparkSession, data_dir: str, y1: int = 2019, y2: int = 2020, test_run: bool = False
) -> DataFrame:
    return _write(spark, stage_fhv_frame(tables.fhv(spark, data_dir), y1, y2, test_run), "stage_fhv")


def _staging_sql(table: str, prefix: str, service: str) -> str:
    return f"""
SELECT VendorID AS vendor_id, {prefix}_pickup_datetime AS pickup_datetime,
       {prefix}_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       '{service}' AS service_type
FROM {table}
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY VendorID, {prefix}_pickup_datetime
  ORDER BY {prefix}_dropoff_datetime NULLS FIRST, total_amount NULLS FIRST,
           PULocationID NULLS FIRST, DOLocationID NULLS FIRST, passenger_count NULLS FIRST,
           trip_distance NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST,
           payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
           mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
           improvement_surcharge NULLS FIRST, congestion_surcharge NULLS FIRST) = 1
"""


STAGE_YELLOW_SQL = _staging_sql("yellow_trips", "tpep", "yellow")
STAGE_GREEN_SQL = _staging_sql("green_trips", "lpep", "green")

STAGE_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
"""


# --------------------------------------------------------------------------
# Facts


def known_zones(zones: DataFrame, role: str) -> DataFrame:
    """Zones with a real borough, keyed and named for one role (pickup or dropoff)."""
    return zones.filter(F.col("Borough") != F.lit("Unknown")).select(
        F.col("LocationID").alias(f"{role}_zone_key"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
    )


def with_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff ids are both known zones; add their names.

    The zone lookup is broadcast after a size check, so the fact side is
    never shuffled for these joins.
    """
    pu = bounded_broadcast(known_zones(zones, "pickup"))
    do = bounded_broadcast(known_zones(zones, "dropoff"))
    return (
        trips.join(pu, F.col("pickup_location_id") == F.col("pickup_zone_key"))
        .join(do, F.col("dropoff_location_id") == F.col("dropoff_zone_key"))
        .drop("pickup_zone_key", "dropoff_zone_key")
    )


FACT_ZONE_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def fact_trips_frame(stg_yellow: DataFrame, stg_green: DataFrame, zones: DataFrame) -> DataFrame:
    both = stg_yellow.select(*STAGED_COLUMNS).unionByName(stg_green.select(*STAGED_COLUMNS))
    return with_known_zones(both, zones).select(*STAGED_COLUMNS, *FACT_ZONE_COLUMNS)


def fact_fhv_trips_frame(stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    cols = list(FHV_STAGED.values())
    return with_known_zones(stg_fhv.select(*cols), zones).select(*cols, *FACT_ZONE_COLUMNS)


class Warehouse:
    """The staging and fact layers of one build, written under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        materialize=("stg_yellow", "stg_green", "stg_fhv", "fact_trips", "fact_fhv_trips"),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or workspace(spark, "warehouse")
        self.materialize = set(materialize)
        self._built: dict[str, DataFrame] = {}

    def _layer(self, name: str, build) -> DataFrame:
        """A layer: written once and read back if materialised, else a lazy plan."""
        if name not in self._built:
            if name in self.materialize:
                path = f"{self.root}/{name}"
                build().write.mode("overwrite").parquet(path)
                self._built[name] = self.spark.read.parquet(path)
            else:
                self._built[name] = build()
        return self._built[name]

    def zones(self) -> DataFrame:
        return tables.zones(self.spark, self.data_dir)

    def stg_yellow(self) -> DataFrame:
        return self._layer(
            "stg_yellow", lambda: stage_trips_frame(tables.yellow(self.spark, self.data_dir), "yellow")
        )

    def stg_green(self) -> DataFrame:
        return self._layer(
            "stg_green", lambda: stage_trips_frame(tables.green(self.spark, self.data_dir), "green")
        )

    def stg_fhv(self) -> DataFrame:
        return self._layer("stg_fhv", lambda: stage_fhv_frame(tables.fhv(self.spark, self.data_dir)))

    def fact_trips(self) -> DataFrame:
        return self._layer(
            "fact_trips", lambda: fact_trips_frame(self.stg_yellow(), self.stg_green(), self.zones())
        )

    def fact_fhv_trips(self) -> DataFrame:
        return self._layer("fact_fhv_trips", lambda: fact_fhv_trips_frame(self.stg_fhv(), self.zones()))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table; staging runs inside the same plan."""
    return Warehouse(spark, data_dir, materialize=["fact_trips"]).fact_trips()


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir, materialize=["fact_fhv_trips"]).fact_fhv_trips()


def _fact_sql(stage_sql: str, cols: str) -> str:
    return f"""
WITH s AS ({stage_sql}),
k AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT {cols}, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM s JOIN k p ON p.LocationID = s.pickup_location_id
       JOIN k d ON d.LocationID = s.dropoff_location_id
"""


_STAGED_COLS_SQL = ", ".join(f"s.{c}" for c in STAGED_COLUMNS)
FACT_TRIPS_SQL = _fact_sql(
    STAGE_YELLOW_SQL + " UNION ALL " + STAGE_GREEN_SQL, _STAGED_COLS_SQL
)
FACT_FHV_TRIPS_SQL = _fact_sql(STAGE_FHV_SQL, ", ".join(f"s.{c}" for c in FHV_STAGED.values()))


# --------------------------------------------------------------------------
# Dashboard tables over the facts


def service_share_frame(fact: DataFrame, y1: int = 2019, y2: int = 2021) -> DataFrame:
    lo = F.lit(f"{y1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{y2:04d}-01-01 00:00:00").cast("timestamp_ntz")
    counts = (
        fact.filter((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))
        .groupBy("service_type")
        .agg(F.count("*").alias("trips"))
    )
    # One row per service: the total is a window over a handful of rows.
    total = F.sum("trips").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "service_type", "trips", (F.lit(100.0) * F.col("trips") / total).alias("share_pct")
    )


def service_share(spark: SparkSession, data_dir: str, y1: int = 2019, y2: int = 2021) -> DataFrame:
    return service_share_frame(Warehouse(spark, data_dir, materialize=()).fact_trips(), y1, y2)


SERVICE_SHARE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}),
c AS (SELECT service_type, COUNT(*) AS trips FROM f
      WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
      GROUP BY 1)
SELECT service_type, trips, 100.0 * trips / SUM(trips) OVER () AS share_pct FROM c
"""


def monthly_trips_frame(fact_fhv: DataFrame) -> DataFrame:
    return fact_fhv.groupBy(F.month("pickup_datetime").cast("int").alias("pickup_month")).agg(
        F.count("*").alias("trips")
    )


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trips_frame(Warehouse(spark, data_dir, materialize=()).fact_fhv_trips())


MONTHLY_TRIPS_SQL = f"""
SELECT CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, COUNT(*) AS trips
FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1
"""


def fhv_base_monthly_trips_frame(fact_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, as the base dashboards show them."""
    month = F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")
    return fact_fhv.groupBy("dispatching_base_num", month).agg(F.count("*").alias("trips"))


def fhv_base_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_base_monthly_trips_frame(Warehouse(spark, data_dir, materialize=()).fact_fhv_trips())


FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT dispatching_base_num, strftime(pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips
FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1, 2
"""


def borough_monthly_trips_frame(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        "service_type",
        F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"),
        "pickup_borough",
    ).agg(
        F.count("*").alias("trips"),
        exact_money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def borough_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_monthly_trips_frame(Warehouse(spark, data_dir, materialize=()).fact_trips())


BOROUGH_MONTHLY_TRIPS_SQL = f"""
SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_borough,
       COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       AVG(trip_distance) AS avg_distance
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, staging and fact layers, for reconciliation.

    Staging and fact layers are written once and counted from their files.
    """
    wh = Warehouse(spark, data_dir)
    layers = [
        ("raw_yellow", tables.yellow(spark, data_dir)),
        ("raw_green", tables.green(spark, data_dir)),
        ("raw_fhv", tables.fhv(spark, data_dir)),
        ("stg_yellow", wh.stg_yellow()),
        ("stg_green", wh.stg_green()),
        ("stg_fhv", wh.stg_fhv()),
        ("fact_trips", wh.fact_trips()),
        ("fact_fhv_trips", wh.fact_fhv_trips()),
    ]
    counted = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("layer"), "rows") for name, df in layers]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


LAYER_ROW_COUNTS_SQL = f"""
SELECT 'raw_yellow' AS layer, COUNT(*) AS rows FROM yellow_trips
UNION ALL SELECT 'raw_green', COUNT(*) FROM green_trips
UNION ALL SELECT 'raw_fhv', COUNT(*) FROM fhv_trips
UNION ALL SELECT 'stg_yellow', COUNT(*) FROM ({STAGE_YELLOW_SQL})
UNION ALL SELECT 'stg_green', COUNT(*) FROM ({STAGE_GREEN_SQL})
UNION ALL SELECT 'stg_fhv', COUNT(*) FROM ({STAGE_FHV_SQL})
UNION ALL SELECT 'fact_trips', COUNT(*) FROM ({FACT_TRIPS_SQL})
UNION ALL SELECT 'fact_fhv_trips', COUNT(*) FROM ({FACT_FHV_TRIPS_SQL})
"""
