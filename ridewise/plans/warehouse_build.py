"""Warehouse builds: lake files to external tables to date-partitioned tables,
and the end-to-end daily refresh from landing files to dashboards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import data_files, write_partitioned
from ..schemas import PICKUP_COLUMN
from ..sources import landing
from ..sources.files import copy_files
from .fhv_warehouse import register_table
from .models import (
    borough_monthly_trips_frame,
    fact_fhv_trips_frame,
    fact_trips_frame,
    stage_fhv_frame,
    stage_trips_frame,
)
from .reports import revenue_report_frame

CSV_OPTIONS = {"header": "true", "inferSchema": "true", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def build_service_table(
    spark: SparkSession, service: str, source: str, fmt: str, root: str
) -> DataFrame:
    """Copy, name as an external table, then replace a table partitioned by pickup date.

    Files are copied unchanged into a folder of this run, so readers of an
    earlier run's table keep their files.
    """
    copied = f"{root}/{service}/files/{uuid.uuid4().hex}"
    files = data_files(spark, source)
    target = F.concat(F.lit(f"{copied}/"), F.substring_index("path", "/", -1))
    copy_files(files.select(F.col("path").alias("source"), target.alias("target")))
    name = f"{service}_trips_external"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = CSV_OPTIONS if fmt == "csv" else {}
    spark.catalog.createTable(name, path=copied, source=fmt, **options)
    external = spark.table(name)
    dated = external.withColumn("pickup_date", F.to_date(PICKUP_COLUMN[service]))
    table = f"{root}/{service}/by_pickup_date"
    write_partitioned(dated, table, ["pickup_date"])
    return register_table(spark, f"{service}_trips_by_pickup_date", table, partitioned=True)


def build_warehouse(spark: SparkSession, raw: dict, root: str) -> DataFrame:
    """``raw`` maps service to (source folder, format); output: rows per service and pickup date."""
    counts = []
    for service, (source, fmt) in raw.items():
        table = build_service_table(spark, service, source, fmt, root)
        counts.append(
            table.groupBy("pickup_date").agg(F.count("*").alias("rows")).select(
                F.lit(service).alias("service"), "pickup_date", "rows"
            )
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


TRIP_WAREHOUSE_BUILD_SQL = """
SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS rows
FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'green', CAST(lpep_pickup_datetime AS DATE), COUNT(*) FROM green_trips GROUP BY 2
"""


def daily_refresh(spark: SparkSession, landing_root: str, zones: DataFrame, root: str) -> DataFrame:
    """Load landing files, rebuild staging and facts, recompute dashboard and revenue tables.

    Every step replaces what it owns (months loaded, whole staging and fact
    tables), so a rerun after a failure converges to the same tables.
    Output: each table written with its row count.
    """
    loaded = {}
    for service in ("yellow", "green", "fhv"):
        loaded[service] = landing.load_monthly(
            spark, landing_root, service, f"{root}/raw/{service}", f"{root}/quarantine/{service}"
        ).drop("file_name", "source_month")
    written = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}")
        return written[name]

    stg_yellow = write("stg_yellow", stage_trips_frame(loaded["yellow"], "yellow"))
    stg_green = write("stg_green", stage_trips_frame(loaded["green"], "green"))
    stg_fhv = write("stg_fhv", stage_fhv_frame(loaded["fhv"]))
    fact = write("fact_trips", fact_trips_frame(stg_yellow, stg_green, zones))
    write("fact_fhv_trips", fact_fhv_trips_frame(stg_fhv, zones))
    write("borough_monthly_trips", borough_monthly_trips_frame(fact))
    write("revenue_report", revenue_report_frame(loaded["green"], loaded["yellow"], zones))
    counts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in {**{f"raw_{k}": v for k, v in loaded.items()}, **written}.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
