"""For-hire trip warehouse: key profiling, partitioned and clustered layouts, counts.

The same questions are answered over several physical layouts of the
for-hire table.  Date filters are written on the partition column so that
Spark prunes whole folders; base filters are pushed into the Parquet scan
and skip row groups of files sorted by base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import as_date, source_month
from ..operators.layout import data_files, write_clustered, write_interleaved, write_partitioned
from ..session import workspace
from ..sources import tables

DEFAULT_BASES = ("B02871", "B00009", "B00021")
PARTITION_CAP = 4000


def with_dropoff_date(fhv: DataFrame) -> DataFrame:
    return fhv.withColumn("dropoff_date", F.to_date("dropoff_datetime"))


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool) -> DataFrame:
    """Name Parquet files at ``path`` as a table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_fhv_by_dropoff_date(fhv: DataFrame, path: str, cluster_by_base: bool = False) -> None:
    """Partition for-hire trips by dropoff date, optionally sorted by base inside."""
    sort = ["dispatching_base_num"] if cluster_by_base else []
    write_partitioned(with_dropoff_date(fhv), path, ["dropoff_date"], sort_cols=sort)


def in_dropoff_dates(d1, d2) -> F.Column:
    """Inclusive dropoff-date range on the partition column (prunes folders)."""
    return F.col("dropoff_date").between(as_date(d1), as_date(d2))


# --------------------------------------------------------------------------
# Whole-table key counts


def fhv_key_counts_frame(fhv: DataFrame) -> DataFrame:
    return fhv.agg(
        F.count("*").alias("rows"),
        F.count_distinct("dispatching_base_num").alias("distinct_bases"),
        F.count_distinct(F.to_date("dropoff_datetime")).alias("distinct_dropoff_dates"),
        F.count_distinct("PULocationID").alias("distinct_pickup_zones"),
    )


def fhv_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_key_counts_frame(tables.fhv(spark, data_dir))


FHV_KEY_COUNTS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT dispatching_base_num) AS distinct_bases,
       COUNT(DISTINCT CAST(dropoff_datetime AS DATE)) AS distinct_dropoff_dates,
       COUNT(DISTINCT PULocationID) AS distinct_pickup_zones
FROM fhv_trips
"""


def sr_flag_counts_frame(fhv: DataFrame) -> DataFrame:
    """Rows per shared-ride flag counting only non-null flags: the null group shows 0."""
    return fhv.groupBy(F.col("SR_Flag").alias("sr_flag")).agg(F.count("SR_Flag").alias("counter"))


def sr_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr_flag_counts_frame(tables.fhv(spark, data_dir))


SR_FLAG_COUNTS_SQL = """
SELECT SR_Flag AS sr_flag, COUNT(SR_Flag) AS counter FROM fhv_trips GROUP BY SR_Flag
"""


def approx_distinct_bases_frame(fhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct bases per source month.

    A relative standard deviation of 1% keeps estimates well inside a 5%
    error bound; each month's sketch is a few kilobytes however many rows
    it summarises, and sketches merge map-side before the shuffle.
    """
    return fhv.groupBy(source_month("source_file").alias("source_month")).agg(
        F.approx_count_distinct("dispatching_base_num", rsd).alias("approx_bases")
    )


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_bases_frame(tables.fhv(spark, data_dir))


# --------------------------------------------------------------------------
# Partition-key profile


PROFILE_CANDIDATES = {
    "pickup_date": lambda: F.to_date("pickup_datetime").cast("string"),
    "dropoff_date": lambda: F.to_date("dropoff_datetime").cast("string"),
    "dispatching_base_num": lambda: F.col("dispatching_base_num"),
    "PULocationID": lambda: F.col("PULocationID").cast("string"),
    "DOLocationID": lambda: F.col("DOLocationID").cast("string"),
    "SR_Flag": lambda: F.col("SR_Flag").cast("string"),
}


def partition_key_profile_frame(fhv: DataFrame, cap: int = PARTITION_CAP) -> DataFrame:
    """Distinct values, nulls and balance of each candidate partition column.

    Candidates are unpivoted into (candidate, value) and counted per value in
    one aggregation (combined map-side), then summarised per candidate.
    """
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("candidate"), expr().alias("value"))
            for name, expr in PROFILE_CANDIDATES.items()
        ]
    )
    per_value = (
        fhv.select(F.inline(entries))
        .groupBy("candidate", "value")
        .agg(F.count("*").alias("n"))
    )
    summary = per_value.groupBy("candidate").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("max_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("_non_null"),
    )
    return summary.select(
        "candidate",
        F.col("distinct_values").cast("long"),
        F.col("null_rows").cast("long"),
        F.col("max_rows").cast("long"),
        F.when(F.col("distinct_values") > 0, F.col("_non_null") / F.col("distinct_values"))
        .cast("double")
        .alias("mean_rows"),
        (
            F.col("distinct_values") + F.when(F.col("null_rows") > 0, 1).otherwise(0) <= cap
        ).alias("within_cap"),
    )


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_key_profile_frame(tables.fhv(spark, data_dir))


def _profile_sql() -> str:
    exprs = {
        "pickup_date": "CAST(CAST(pickup_datetime AS DATE) AS VARCHAR)",
        "dropoff_date": "CAST(CAST(dropoff_datetime AS DATE) AS VARCHAR)",
        "dispatching_base_num": "dispatching_base_num",
        "PULocationID": "CAST(PULocationID AS VARCHAR)",
        "DOLocationID": "CAST(DOLocationID AS VARCHAR)",
        "SR_Flag": "CAST(SR_Flag AS VARCHAR)",
    }
    unions = " UNION ALL ".join(
        f"SELECT '{name}' AS candidate, {expr} AS value FROM fhv_trips" for name, expr in exprs.items()
    )
    return f"""
WITH v AS ({unions}),
c AS (SELECT candidate, value, COUNT(*) AS n FROM v GROUP BY 1, 2)
SELECT candidate, COUNT(value) AS distinct_values,
       COALESCE(SUM(CASE WHEN value IS NULL THEN n END), 0) AS null_rows,
       MAX(CASE WHEN value IS NOT NULL THEN n END) AS max_rows,
       CASE WHEN COUNT(value) > 0
            THEN SUM(CASE WHEN value IS NOT NULL THEN n END) / COUNT(value) END AS mean_rows,
       COUNT(value) + CASE WHEN COALESCE(SUM(CASE WHEN value IS NULL THEN n END), 0) > 0
                           THEN 1 ELSE 0 END <= 4000 AS within_cap
FROM c GROUP BY candidate
"""


PARTITION_KEY_PROFILE_SQL = _profile_sql()


# --------------------------------------------------------------------------
# Partitioned and clustered layouts


def fhv_partition_stats_frame(partitioned: DataFrame, table_name: str) -> DataFrame:
    """Rows per dropoff-date partition, read from the partition column alone."""
    return partitioned.groupBy("dropoff_date").agg(F.count("*").alias("total_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.date_format("dropoff_date", "yyyyMMdd").alias("partition_id"),
        "total_rows",
    )


def fhv_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    path = workspace(spark, "fhv_trips_partitioned")
    write_fhv_by_dropoff_date(tables.fhv(spark, data_dir), path)
    table = register_table(spark, "fhv_trips_partitioned", path, partitioned=True)
    return fhv_partition_stats_frame(table, "fhv_trips_partitioned")


FHV_PARTITION_STATS_SQL = """
SELECT 'fhv_trips_partitioned' AS table_name,
       strftime(CAST(dropoff_datetime AS DATE), '%Y%m%d') AS partition_id,
       COUNT(*) AS total_rows
FROM fhv_trips GROUP BY 2
"""


def active_bases_frame(partitioned: DataFrame, d1, d2) -> DataFrame:
    return partitioned.filter(in_dropoff_dates(d1, d2)).select("dispatching_base_num").distinct()


def active_bases(spark: SparkSession, data_dir: str, d1="2019-06-01", d2="2019-06-30") -> DataFrame:
    path = workspace(spark, "fhv_by_dropoff_date")
    write_fhv_by_dropoff_date(tables.fhv(spark, data_dir), path)
    return active_bases_frame(spark.read.parquet(path), d1, d2)


ACTIVE_BASES_SQL = """
SELECT DISTINCT dispatching_base_num FROM fhv_trips
WHERE CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""


def base_trip_count_frame(partitioned: DataFrame, d1, d2, bases) -> DataFrame:
    return partitioned.filter(
        in_dropoff_dates(d1, d2) & F.col("dispatching_base_num").isin(list(bases))
    ).agg(F.count("*").alias("trips"))


def base_trip_count(
    spark: SparkSession, data_dir: str, d1="2019-01-01", d2="2019-03-31", bases=DEFAULT_BASES
) -> DataFrame:
    path = workspace(spark, "fhv_by_dropoff_date_clustered")
    write_fhv_by_dropoff_date(tables.fhv(spark, data_dir), path, cluster_by_base=True)
    return base_trip_count_frame(spark.read.parquet(path), d1, d2, bases)


BASE_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM fhv_trips
WHERE CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B02871', 'B00009', 'B00021')
"""


def shared_ride_count_frame(clustered: DataFrame, flag, bases) -> DataFrame:
    return clustered.filter(
        (F.col("SR_Flag") == F.lit(flag)) & F.col("dispatching_base_num").isin(list(bases))
    ).agg(F.count("*").alias("trips"))


def shared_ride_count(
    spark: SparkSession, data_dir: str, flag: int = 5, bases=DEFAULT_BASES
) -> DataFrame:
    path = workspace(spark, "fhv_clustered_base_flag")
    # the pickup time lets a busy base spread over several files
    write_clustered(tables.fhv(spark, data_dir), path, ["dispatching_base_num", "SR_Flag", "pickup_datetime"])
    return shared_ride_count_frame(spark.read.parquet(path), flag, bases)


SHARED_RIDE_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM fhv_trips
WHERE SR_Flag = 5 AND dispatching_base_num IN ('B02871', 'B00009', 'B00021')
"""


# One query text for every layout; the table is a parameter.
LAYOUT_COUNT_QUERY = """
SELECT COUNT(*) AS trips FROM IDENTIFIER(:table_name)
WHERE dropoff_date BETWEEN DATE'2019-01-01' AND DATE'2019-03-31'
  AND dispatching_base_num IN ('B02871', 'B00009', 'B00021')
"""


def build_fhv_layouts(spark: SparkSession, fhv: DataFrame, root: str) -> dict[str, str]:
    """Write the unpartitioned, partitioned and partitioned-clustered layouts."""
    paths = {
        "unpartitioned": f"{root}/unpartitioned",
        "partitioned": f"{root}/partitioned",
        "partitioned_clustered": f"{root}/partitioned_clustered",
    }
    with_dropoff_date(fhv).write.mode("overwrite").parquet(paths["unpartitioned"])
    write_fhv_by_dropoff_date(fhv, paths["partitioned"])
    write_fhv_by_dropoff_date(fhv, paths["partitioned_clustered"], cluster_by_base=True)
    return paths


def layout_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = build_fhv_layouts(spark, tables.fhv(spark, data_dir), workspace(spark, "fhv_layouts"))
    results = []
    for layout, path in paths.items():
        name = f"fhv_{layout}"
        register_table(spark, name, path, partitioned=layout != "unpartitioned")
        counted = spark.sql(LAYOUT_COUNT_QUERY, args={"table_name": name})
        results.append(counted.select(F.lit(layout).alias("layout"), "trips"))
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df)
    return out


LAYOUT_CONSISTENCY_SQL = """
WITH c AS (SELECT COUNT(*) AS trips FROM fhv_trips
           WHERE CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
             AND dispatching_base_num IN ('B02871', 'B00009', 'B00021'))
SELECT 'unpartitioned' AS layout, trips FROM c
UNION ALL SELECT 'partitioned', trips FROM c
UNION ALL SELECT 'partitioned_clustered', trips FROM c
"""


def layout_comparison_frame(
    spark: SparkSession, paths: dict[str, str], d1="2019-01-01", d2="2019-03-31", bases=DEFAULT_BASES
) -> DataFrame:
    """How much of each layout one filter touches.

    Per layout: all data files and bytes; the files and bytes left after
    partition pruning (what a scan must open); the files and bytes that
    actually hold a matching row (what perfect clustering would read); and
    the matching row count, which must be equal across layouts.
    """
    results = []
    for layout, path in paths.items():
        table = spark.read.parquet(path)
        files = data_files(spark, path).filter(F.col("path").endswith(".parquet"))
        totals = files.agg(
            F.count("*").alias("total_files"), F.sum("length").alias("total_bytes")
        )
        date_only = table.filter(in_dropoff_dates(d1, d2))
        full = date_only.filter(F.col("dispatching_base_num").isin(list(bases)))
        meta = [F.col("_metadata.file_path").alias("fp"), F.col("_metadata.file_size").alias("fs")]
        pruned = (
            date_only.select(*meta).distinct().agg(
                F.count("*").alias("pruned_files"), F.sum("fs").alias("pruned_bytes")
            )
        ) if layout != "unpartitioned" else totals.select(
            F.col("total_files").alias("pruned_files"), F.col("total_bytes").alias("pruned_bytes")
        )
        matched = full.select(*meta).groupBy("fp", "fs").agg(F.count("*").alias("n")).agg(
            F.count("*").alias("matched_files"),
            F.sum("fs").alias("matched_bytes"),
            F.sum("n").alias("matching_rows"),
        )
        for part in (totals, pruned, matched):
            results.append(part.withColumn("layout", F.lit(layout)))
    # Each measure is a one-row aggregate; stack them and fold per layout.
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    measures = [
        "total_files",
        "total_bytes",
        "pruned_files",
        "pruned_bytes",
        "matched_files",
        "matched_bytes",
        "matching_rows",
    ]
    return out.groupBy("layout").agg(
        *[F.coalesce(F.max(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )


def layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = build_fhv_layouts(spark, tables.fhv(spark, data_dir), workspace(spark, "fhv_layouts"))
    return layout_comparison_frame(spark, paths)


def fhv_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write for-hire trips one folder per source month, name them, count per file."""
    path = workspace(spark, "fhv_external")
    fhv = tables.fhv(spark, data_dir)
    write_partitioned(fhv.withColumn("source_month", source_month("source_file")), path, ["source_month"])
    table = register_table(spark, "fhv_trips_external", path, partitioned=True)
    return table.groupBy("source_file").agg(F.count("*").alias("rows"))


FHV_EXTERNAL_TABLE_SQL = """
SELECT source_file, COUNT(*) AS rows FROM fhv_trips GROUP BY 1
"""


# --------------------------------------------------------------------------
# One layout for filters on either key


def fhv_two_key_layout(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """For-hire trips laid out by base and dropoff date alike; how many files hold each value of either."""
    path = workspace(spark, "fhv_two_keys")
    dated = tables.fhv(spark, data_dir).withColumn("_dropoff_date", F.to_date("dropoff_datetime"))
    write_interleaved(dated, path, ["dispatching_base_num", "_dropoff_date"], files, ties=["pickup_datetime", "PULocationID"])
    table = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_path"))
    values = {"dispatching_base_num": F.col("dispatching_base_num"), "dropoff_date": F.date_format("_dropoff_date", "yyyy-MM-dd")}
    keyed = F.explode(F.array(*[F.struct(F.lit(name).alias("filter_column"), value.alias("filter_value")) for name, value in values.items()]))
    counts = table.select(keyed.alias("key"), "file").groupBy("key.filter_column", "key.filter_value").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
    return counts.join(F.broadcast(table.agg(F.count_distinct("file").alias("files_total"))))  # one row
