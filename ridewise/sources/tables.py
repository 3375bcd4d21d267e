"""Read the trip tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans are lazy; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips")


def hvfhv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hvfhv_trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
