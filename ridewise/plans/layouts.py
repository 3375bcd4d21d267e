"""Trip-table layouts, the lake backfill and per-file quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import month_start, source_month
from ..operators.layout import (
    footprint,
    write_clustered,
    write_even_files,
    write_one_file_per_partition,
    write_partitioned,
)
from ..schemas import HVFHV_COLUMNS, PICKUP_COLUMN, DROPOFF_COLUMN, struct_of
from ..session import workspace
from ..sources import tables

# --------------------------------------------------------------------------
# Rewrites with a fixed file count or folder layout


def hvfhv_repartition(spark: SparkSession, data_dir: str, files: int = 24) -> DataFrame:
    """Read high-volume trips with the declared schema; rewrite as ``files`` even files."""
    declared = spark.read.schema(struct_of(HVFHV_COLUMNS)).parquet(tables.table_path(data_dir, "hvfhv_trips"))
    path = workspace(spark, "hvfhv_repartitioned")
    write_even_files(declared, path, files)
    return spark.read.parquet(path)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and rows of a freshly written copy of the high-volume trips."""
    path = workspace(spark, "hvfhv_footprint")
    tables.hvfhv(spark, data_dir).write.parquet(path)
    rows = spark.read.parquet(path).agg(F.count("*").alias("rows"))
    sizes = footprint(spark, path).withColumn("rows", F.lit(None).cast("long"))
    counted = rows.select(
        F.lit(None).cast("long").alias("file_count"), F.lit(None).cast("long").alias("total_bytes"), "rows"
    )
    both = sizes.unionByName(counted)
    return both.agg(
        F.max("file_count").alias("file_count"),
        F.max("total_bytes").alias("total_bytes"),
        F.max("rows").alias("rows"),
    )


def trip_year_month_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips in year=/month= folders of the pickup time, one file per folder."""
    path = workspace(spark, "yellow_by_year_month")
    pickup = PICKUP_COLUMN["yellow"]
    dated = tables.yellow(spark, data_dir).withColumns(
        {"year": F.year(pickup).cast("int"), "month": F.month(pickup).cast("int")}
    )
    write_one_file_per_partition(dated, path, ["year", "month"])
    return (
        spark.read.parquet(path)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("_metadata.file_path").alias("files"),
        )
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "files")
    )


TRIP_YEAR_MONTH_LAYOUT_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       COUNT(*) AS rows, CAST(1 AS BIGINT) AS files
FROM yellow_trips GROUP BY 1, 2
"""


def compact(spark: SparkSession, source: str, target: str, files: int = 8) -> DataFrame:
    """Merge a table's small files into at most ``files`` files clustered by zone and time.

    Files hold consecutive (PULocationID, pickup time) ranges, so a zone
    spans one file, or continues into the next when it is large.  The copy
    goes to a new location; the source is left as it is.
    """
    table = spark.read.parquet(source)
    write_clustered(table, target, ["PULocationID", "tpep_pickup_datetime"], files)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------
# Lake backfill


SERVICE_MONTH_RANGES = {
    "yellow": ("2019-01", "2020-12"),
    "green": ("2019-01", "2020-12"),
    "fhv": ("2019-01", "2019-12"),
}


def months_between(first: str, last: str) -> list[str]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_lake(
    spark: SparkSession, services: dict[str, DataFrame], ranges: dict, lake: str, skip_missing: bool = False
) -> None:
    """Write each service's in-range source months into the lake, replacing only those.

    Rows are filed by the month of the file they came in, never by pickup
    time.  A month in range with no rows is an error unless skipping is
    asked for.  Dynamic partition overwrite makes a rerun change nothing.
    """
    frames = []
    for service, df in services.items():
        first, last = ranges[service]
        wanted = months_between(first, last)
        tagged = df.withColumns(
            {"service": F.lit(service), "source_month": source_month("source_file")}
        ).filter(F.col("source_month").isin(wanted))
        present = {r[0] for r in tagged.select("source_month").distinct().collect()}
        missing = [m for m in wanted if m not in present]
        if missing and not skip_missing:
            raise ValueError(f"{service}: no rows for months {missing}")
        frames.append(tagged)
    lake_rows = frames[0]
    for df in frames[1:]:
        lake_rows = lake_rows.unionByName(df, allowMissingColumns=True)
    write_partitioned(lake_rows, lake, ["service", "source_month"], dynamic=True)


def lake_counts(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.parquet(lake).groupBy("service", "source_month").agg(F.count("*").alias("rows"))


def trip_lake_backfill(spark: SparkSession, data_dir: str, skip_missing: bool = False) -> DataFrame:
    lake = workspace(spark, "trip_lake")
    services = {
        "yellow": tables.yellow(spark, data_dir),
        "green": tables.green(spark, data_dir),
        "fhv": tables.fhv(spark, data_dir),
    }
    backfill_lake(spark, services, SERVICE_MONTH_RANGES, lake, skip_missing)
    return lake_counts(spark, lake)


TRIP_LAKE_BACKFILL_SQL = """
WITH a AS (
  SELECT 'yellow' AS service, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS m FROM yellow_trips
  UNION ALL SELECT 'green', regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) FROM green_trips
  UNION ALL SELECT 'fhv', regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) FROM fhv_trips)
SELECT service, m AS source_month, COUNT(*) AS rows FROM a
WHERE (service IN ('yellow', 'green') AND m BETWEEN '2019-01' AND '2020-12')
   OR (service = 'fhv' AND m BETWEEN '2019-01' AND '2019-12')
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Quality profile


def quality_profile_frame(trips: DataFrame, service: str) -> DataFrame:
    """Per source file: rows, missing vendors, impossible times, zero distances,
    refunds, pickups outside the file's month and exact repeats."""
    pickup, dropoff = PICKUP_COLUMN[service], DROPOFF_COLUMN[service]
    period = source_month("source_file")
    start = month_start(period)
    outside = (F.col(pickup) < start) | (F.col(pickup) >= F.add_months(start, 1).cast("timestamp_ntz"))
    # Exact repeats: rows minus distinct rows, computed by counting identical rows
    # (a map-side combined aggregation over all columns, nulls equal).
    copies = trips.groupBy(*trips.columns).agg(F.count("*").alias("_copies"))
    per_row = copies.select(
        "source_file",
        F.col("_copies"),
        F.when(F.col("VendorID").isNull(), F.col("_copies")).otherwise(0).alias("null_vendor"),
        F.when(F.col(dropoff) < F.col(pickup), F.col("_copies")).otherwise(0).alias("negative_duration"),
        F.when(F.col("trip_distance") == 0, F.col("_copies")).otherwise(0).alias("zero_distance"),
        F.when(F.col("total_amount") < 0, F.col("_copies")).otherwise(0).alias("negative_total"),
        F.when(outside, F.col("_copies")).otherwise(0).alias("outside_month"),
        (F.col("_copies") - 1).alias("repeats"),
    )
    return per_row.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.sum("null_vendor").cast("long").alias("null_vendor"),
        F.sum("negative_duration").cast("long").alias("negative_duration"),
        F.sum("zero_distance").cast("long").alias("zero_distance"),
        F.sum("negative_total").cast("long").alias("negative_total"),
        F.sum(F.coalesce("outside_month", F.lit(0))).cast("long").alias("outside_month"),
        F.sum("repeats").cast("long").alias("repeated_rows"),
    ).select(F.lit(service).alias("service"), "*")


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    yellow = quality_profile_frame(tables.yellow(spark, data_dir), "yellow")
    green = quality_profile_frame(tables.green(spark, data_dir), "green")
    return yellow.unionByName(green)


def _quality_sql(table: str, service: str, prefix: str) -> str:
    return f"""
SELECT '{service}' AS service, source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
       COUNT(*) FILTER (WHERE {prefix}_dropoff_datetime < {prefix}_pickup_datetime) AS negative_duration,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE {prefix}_pickup_datetime
                  < CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP)
               OR {prefix}_pickup_datetime
                  >= CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP)
                     + INTERVAL 1 MONTH) AS outside_month,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} d
                                        WHERE d.source_file = t.source_file)) AS repeated_rows
FROM {table} t GROUP BY source_file
"""


TRIP_QUALITY_PROFILE_SQL = (
    _quality_sql("yellow_trips", "yellow", "tpep") + " UNION ALL " + _quality_sql("green_trips", "green", "lpep")
)
