"""The trip lake: Parquet partitioned by service and source month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_KEYS = ["service", "source_month"]


def glob_to_like(pattern: str) -> str:
    """A shell-style pattern (``2019-*``, ``gr?en``) as a SQL LIKE pattern."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%").replace("?", "_")


def promote_partitions(
    spark: SparkSession, source: str, target: str, service: str = "green", month: str = "2019-*"
) -> DataFrame:
    """Copy the lake partitions matching ``service`` and ``month`` patterns to ``target``.

    The patterns filter partition columns, so only matching folders are
    read.  Matching partitions replace their namesakes in the target
    (dynamic partition overwrite); the source and any target partitions that
    do not match stay as they were, and a rerun changes nothing.
    """
    chosen = spark.read.parquet(source).filter(
        F.col("service").like(glob_to_like(service)) & F.col("source_month").like(glob_to_like(month))
    )
    (
        chosen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAKE_KEYS)
        .parquet(target)
    )
    return spark.read.parquet(target)


def partition_counts(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.parquet(lake).groupBy(*LAKE_KEYS).agg(F.count("*").alias("rows"))
