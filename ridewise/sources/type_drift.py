"""Column types of landing files, and where they drift.

Every value fits a set of types, and a column's type is the first that fits all of
its values.  Sets are intersected, so the types of a file, of its first rows and of a
whole service all come from one small table of partial results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.ranking import top_n_per_group
from ..schemas import SERVICE_COLUMNS, header_of
from ..session import workspace
from .landing import TIMESTAMP_PATTERN, clean_line, landing_lines, service_of, split_fields

#: Types from the narrowest to the widest; a set of them is a number with one bit each.
TYPES = ["int", "double", "timestamp", "string"]
SQL_TYPES = {"null": "string", "int": "int", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}


def _set_of(*names: str) -> int:
    return sum(1 << TYPES.index(name) for name in names)


def fitting_types(value: Column) -> Column:
    """The set of types that a text value fits; null fits any."""
    is_time = value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()
    fits = (
        F.when(value.isNull(), F.lit(None))
        .when(value.rlike(r"^-?\d+$"), _set_of("int", "double", "string"))
        .when(value.rlike(r"^-?\d+\.\d+$"), _set_of("double", "string"))
        .when(is_time, _set_of("timestamp", "string"))
        .otherwise(_set_of("string"))
    )
    return fits.cast("tinyint")


def first_type(fits: Column) -> Column:
    """The narrowest type of a set; ``null`` for a column without values."""
    named = reduce(lambda rest, i: F.when(fits.bitwiseAND(1 << i) != 0, TYPES[i]).otherwise(rest), reversed(range(len(TYPES))), F.lit(None))
    return F.when(fits.isNull(), "null").otherwise(named)


def _fitting_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """One narrow row a line: its place and the sets that its values fit, null for lines without data."""
    lines = landing_lines(spark, landing_root, "*.csv")
    service, text = service_of(F.col("file_name")), clean_line(F.col("line"))
    fields = split_fields(text)
    holds_data = reduce(
        lambda rest, name: F.when(service == name, (text != "") & (text != header_of(name)) & (F.size(fields) == len(SERVICE_COLUMNS[name]))).otherwise(rest),
        SERVICE_COLUMNS,
        F.lit(False),
    )
    return lines.select("file_name", F.struct("_block", "_pos").alias("place"), F.when(holds_data, F.transform(fields, fitting_types)).alias("fits"))


def type_drift(spark: SparkSession, landing_root: str, first_lines: int = 1000) -> DataFrame:
    """One row for each CSV file and column: its type in the first data lines, in the file, and in all files of its service.

    ``misfits`` counts the file's values that the type of its first lines doesn't fit.  The text
    is read once; what the first lines are is decided on the sets of types that are kept of it.
    """
    path = workspace(spark, "fitting_types")
    _fitting_lines(spark, landing_root).write.parquet(path)
    lines = spark.read.parquet(path)
    data = lines.where("fits is not null")
    heads = top_n_per_group(data.select("file_name", "place"), ["file_name"], ["place"], first_lines)
    ends = heads.groupBy("file_name").agg(F.max("place").alias("head_end"))
    values = data.join(bounded_broadcast(ends), "file_name").select("file_name", (F.col("place") <= F.col("head_end")).alias("in_head"), F.posexplode("fits").alias("at", "fits"))
    found = values.groupBy("file_name", "at").agg(
        F.bit_and("fits").alias("file_fits"),
        F.bit_and(F.when(F.col("in_head"), F.col("fits"))).alias("head_fits"),
        *[F.count_if(F.col("fits").bitwiseAND(1 << i) == 0).alias(f"not_{name}") for i, name in enumerate(TYPES)],
        F.count("fits").alias("values"),
    )
    columns = F.create_map(*[x for name, own in SERVICE_COLUMNS.items() for x in (F.lit(name), F.array(*[F.lit(c) for c, _ in own]))])
    files = lines.select("file_name").distinct().withColumn("service", service_of(F.col("file_name"))).where(F.col("service").isin(list(SERVICE_COLUMNS)))
    every = files.select("file_name", "service", F.posexplode(columns[F.col("service")]).alias("at", "column_name"))
    head_type = first_type(F.col("head_fits"))
    misfits = reduce(lambda rest, name: F.when(head_type == name, F.col(f"not_{name}")).otherwise(rest), TYPES, F.col("values"))
    agreed = F.bit_and("file_fits").over(Window.partitionBy("service", "at"))
    return every.join(found, ["file_name", "at"], "left").select(
        "file_name",
        "column_name",
        head_type.alias("head_type"),
        first_type(F.col("file_fits")).alias("file_type"),
        F.coalesce(misfits, F.lit(0)).cast("long").alias("misfits"),
        first_type(agreed).alias("agreed_type"),
    )


def column_types(drift: DataFrame, which: str = "head_type") -> dict[str, str]:
    """The SQL type that fits each column name in all files and services, by the types in column ``which``."""
    fits = reduce(lambda rest, i: F.when(F.col(which) == TYPES[i], _fits_of(TYPES[i])).otherwise(rest), range(len(TYPES)), F.lit(None))
    agreed = drift.groupBy("column_name").agg(first_type(F.bit_and(fits.cast("tinyint"))).alias("agreed"))
    return {name: SQL_TYPES[kind] for name, kind in agreed.collect()}


def _fits_of(name: str) -> int:
    """The types that every value of type ``name`` fits."""
    return _set_of("int", "double", "string") if name == "int" else _set_of(*{name, "string"})
