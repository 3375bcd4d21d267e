"""One trip table of all services, kept current with the landing files.

A file is known by its name, size and time of change, so a file that was sent again
is loaded again.  Rows and rejected lines lie in one folder for each landing file, and
a load replaces the folders of the files it read and no others.  The list of loaded
files is written last: a run that stops midway is simply repeated by the next one.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import write_partitioned
from ..schemas import DROPOFF_COLUMN, PICKUP_COLUMN, SERVICE_COLUMNS
from .landing import _relative_name, classify_lines, number_lines, period_of, service_of, with_file_position

FILE_KEYS = ["service", "source_month", "file_name"]
TRIPS = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, total_amount double"
REJECTS = "line_no long, reason string, line string"
_KEYS = "service string, source_month string, file_name string"
_LOADED = "file_name string, length long, modified timestamp"


def _changed_files(spark: SparkSession, root: str, loaded: DataFrame) -> DataFrame:
    """Landing CSV files of which this very version isn't loaded yet."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    name = _relative_name(F.col("path"), root)
    found = files.select("path", name.alias("file_name"), "length", F.col("modificationTime").alias("modified"))
    known = found.where(service_of(F.col("file_name")).isin(list(SERVICE_COLUMNS)))
    return known.join(loaded, ["file_name", "length", "modified"], "left_anti")


def _judged(spark: SparkSession, paths: list[str], root: str, service: str) -> DataFrame:
    """Every line of landing files of ``service``: its place and kind, what is wrong with it, and the columns of a trip."""
    text = spark.read.option("lineSep", "\n").text(paths)
    judged = classify_lines(with_file_position(text, root).withColumn("_pos", F.monotonically_increasing_id()), service)
    amount = F.col("total_amount") if service != "fhv" else F.lit(None).cast("double")
    return judged.select(
        F.lit(service).alias("service"),
        period_of(F.col("file_name")).alias("source_month"),
        "file_name",
        "_block",
        "_pos",
        "kind",
        "reason",
        F.when(F.col("kind") == "bad", F.col("line")).alias("line"),
        F.col(PICKUP_COLUMN[service]).alias("pickup_datetime"),
        F.col(DROPOFF_COLUMN[service]).alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        amount.alias("total_amount"),
    )


def _folder(path: str, *values: str) -> str:
    """The folder of a partition, with its values escaped as Spark does."""
    escaped = [re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v) for v in values]
    return "/".join([path, *(f"{key}={value}" for key, value in zip(FILE_KEYS, escaped))])


def _replace(rows: DataFrame, path: str, columns: str, emptied: list[str]) -> None:
    """Put ``rows`` in place of what ``path`` has of their files, and nothing in place of what it has of ``emptied`` files."""
    write_partitioned(rows, path, FILE_KEYS, dynamic=True)
    if emptied:  # an overwrite leaves the folders of files that have no rows any more
        old = _read(rows.sparkSession, path, columns).where(F.col("file_name").isin(emptied))
        for folder in old.select(FILE_KEYS).distinct().collect():
            values = [value or "__HIVE_DEFAULT_PARTITION__" for value in folder]
            rows.limit(0).drop(*FILE_KEYS).write.mode("overwrite").parquet(_folder(path, *values))


def refresh_trips(spark: SparkSession, landing_root: str, table: str, quarantine: str, loaded: str) -> int:
    """Load the landing files that are new or were sent again; returns their number.

    ``table`` gets their trips and ``quarantine`` their rejected lines, both by service, month and file;
    ``loaded`` is the folder that lists the loaded files.
    """
    root = landing_root.rstrip("/")
    try:
        before = spark.read.schema(_LOADED).parquet(loaded)
    except AnalysisException:  # the first run finds no list
        before = spark.createDataFrame([], _LOADED)
    changed = _changed_files(spark, root, before).collect()
    if not changed:
        return 0
    paths = {service: [r.path for r in changed if r.file_name.startswith(f"{service}/")] for service in SERVICE_COLUMNS}
    judged = reduce(DataFrame.unionByName, [_judged(spark, own, root, service) for service, own in paths.items() if own])
    judged = judged.persist()  # judging a line costs far more than keeping what a trip needs of it
    try:
        kinds = {(r.file_name, r.kind) for r in judged.select("file_name", "kind").distinct().collect()}
        good, bad = (judged.where(F.col("kind") == kind) for kind in ("good", "bad"))
        for kind, rows, path, columns in (("good", good, table, TRIPS), ("bad", number_lines(bad, judged), quarantine, REJECTS)):
            names = [c.split()[0] for c in columns.split(", ")]
            emptied = [r.file_name for r in changed if (r.file_name, kind) not in kinds]
            _replace(rows.select(*FILE_KEYS, *names), path, columns, emptied)
    finally:
        judged.unpersist()
    rows = [(r.file_name, r.length, r.modified) for r in changed]
    spark.createDataFrame(rows, _LOADED).coalesce(1).write.mode("append").parquet(loaded)
    return len(rows)


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, {_KEYS}").parquet(path)


def refreshed_trips(spark: SparkSession, table: str) -> DataFrame:
    names = [f.split()[0] for f in f"{_KEYS}, {TRIPS}".split(", ")]
    return _read(spark, table, TRIPS).select(names)


def rejected_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return _read(spark, quarantine, REJECTS)
