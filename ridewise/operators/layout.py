"""Physical layouts of trip tables: partitioned, clustered, compacted, resized.

Each writer states the layout it produces; readers then get partition
pruning (filters on partition columns skip folders) and row-group skipping
(filters on sorted columns skip Parquet row groups by their min/max).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .joins import bounded_broadcast

# Rows per written file beyond which a partition folder is split into more files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols,
    sort_cols=(),
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_cols``, sorted by ``sort_cols`` inside files.

    Rows are rebalanced by the partition columns: usually one file per
    folder, but adaptive execution splits a folder that holds a large share
    of all rows across several tasks, so no single task writes it alone.
    ``dynamic`` replaces only the partitions present in ``df``.
    """
    partition_cols = list(partition_cols)
    out = df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def write_one_file_per_partition(df: DataFrame, path: str, partition_cols, mode="overwrite") -> None:
    """Write exactly one data file into each partition folder.

    Hash-partitioning by the partition columns puts each folder's rows in one
    task; that is the point of this layout, so a large folder is one large file.
    """
    partition_cols = list(partition_cols)
    (
        df.repartition(*partition_cols)
        .write.mode(mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_clustered(df: DataFrame, path: str, keys, files: int | None = None, mode="overwrite") -> None:
    """Write files holding consecutive ranges of ``keys``, sorted inside: at most ``files``, or as many as the data needs.

    Range partitioning samples the keys to pick boundaries, so files are of
    similar size; a filter on the leading key touches only the files (and
    row groups) whose range can hold it.
    """
    keys = list(keys)
    (
        df.repartitionByRange(*([files] if files else []), *keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .parquet(path)
    )


#: Steps into which a key's values are ranked for a layout on several keys.
RANK_BITS = 10


def _with_rank(df: DataFrame, key: str, rank: str) -> DataFrame:
    """Add the share of rows whose ``key`` is smaller, in 2**RANK_BITS steps.

    Only one row for each value is sorted.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    ordered = Window.orderBy(F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("_n").over(ordered), F.lit(0)) / F.sum("_n").over(Window.partitionBy(F.lit(1)))
    ranks = counts.select(F.col(key).alias("_key"), F.floor(share * (1 << RANK_BITS)).alias(rank))
    return df.join(bounded_broadcast(ranks), F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def write_interleaved(df: DataFrame, path: str, keys, files: int, ties=(), mode="overwrite") -> None:
    """Write at most ``files`` similar files, such that a filter on any one of ``keys`` skips most of them.

    The bits of the keys' ranks are interleaved (a Z-order curve), and files hold consecutive
    ranges of the result: each covers a narrow range of every key.  ``ties`` are columns that
    split the rows of one very frequent combination.  Meant for keys with up to some million values.
    """
    keys, ranks = list(keys), [f"_rank{i}" for i in range(len(keys))]
    ranked = df
    for key, rank in zip(keys, ranks):
        ranked = _with_rank(ranked, key, rank)
    bits = [F.shiftleft(F.shiftright(F.col(r), b).bitwiseAND(1), b * len(keys) + i) for b in range(RANK_BITS) for i, r in enumerate(ranks)]
    curve = ranked.withColumn("_curve", reduce(Column.bitwiseOR, bits))
    placed = curve.repartitionByRange(files, "_curve", *ties).sortWithinPartitions("_curve", *keys)
    placed.drop("_curve", *ranks).write.mode(mode).parquet(path)


def write_even_files(df: DataFrame, path: str, files: int, mode="overwrite") -> None:
    """Write exactly ``files`` Parquet files of similar row counts (round-robin)."""
    df.repartition(files).write.mode(mode).parquet(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path``: ``path`` and ``length`` in bytes.

    Hidden files and markers (names starting with ``_`` or ``.``) are not
    data files and are skipped by the file source.  Only file metadata is
    read, not file contents.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def footprint(spark: SparkSession, path: str) -> DataFrame:
    """``file_count`` and ``total_bytes`` of the data files under ``path``."""
    return data_files(spark, path).agg(
        F.count("*").cast("long").alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    )
