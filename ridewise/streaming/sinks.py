"""Stream sources and exactly-once sinks.

Queries run with ``trigger(availableNow=True)``: each run processes what has
arrived, commits its progress in the checkpoint and stops, so a scheduled job
and a test drive the same code.  Sinks are idempotent:

* append-only results go to the file sink, whose own log makes a replayed
  micro-batch invisible to readers;
* aggregations write each micro-batch's updated rows under ``batch_id=<n>``
  with overwrite, so a replay of batch n rewrites the same folder; readers
  keep the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.rides import MESSAGE_SCHEMA
from ..functions.scalars import utc_date
from ..session import MAX_FILE_AGE

#: Files of a backlog that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def _as_glob(source_dir: str, pattern: str) -> str:
    """A glob for the tables in ``source_dir``, each a single file or a folder of files.

    A stream can't open a single file by its plain path, so a name without
    wildcards gets its last letter in brackets.
    """
    if not set(pattern) & set("*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return f"{source_dir.rstrip('/')}/{pattern}"


def message_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Ride messages landed as Parquet files or tables in ``source_dir``, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(source_dir, pattern))


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topics, starting_offsets: str = "earliest"
) -> DataFrame:
    """Ride messages read from Kafka topics, from the earliest offset by default.

    Needs the Kafka connector on the classpath; the envelope columns are the
    same as those of :func:`message_stream`.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*[f.name for f in MESSAGE_SCHEMA.fields])
    )


def table_stream(spark: SparkSession, source_dir: str, pattern: str, max_files_per_trigger=None) -> DataFrame:
    """Parquet files or tables matching ``pattern`` in ``source_dir`` as a stream, schema from the files."""
    path = _as_glob(source_dir, pattern)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by=None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Run an append-only stream into the file sink at ``path`` until caught up."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(path).awaitTermination()


def each_batch(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run a stream through ``write_batch(batch, batch_id)`` until caught up."""
    (
        df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def landed(batch: DataFrame, batch_id: int, path: str, margin_seconds: int = 0) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's rows under ``path`` by the UTC date of ``timestamp``.

    Returns them as stored, and the rows of earlier batches on the dates that lie
    within ``margin_seconds`` of them.  Folders go by date first, so only those dates
    are listed and read, however many batches there were.  A replayed batch replaces itself.
    """
    spark = batch.sparkSession
    dated = batch.withColumns({"event_date": utc_date("timestamp"), "batch_id": F.lit(batch_id).cast("long")})
    margin = F.expr(f"INTERVAL {margin_seconds} SECONDS")
    seen = Observation()
    near = [F.collect_set(utc_date(F.col("timestamp") + shift)).alias(name) for name, shift in (("before", -margin), ("after", margin))]
    dated = dated.observe(seen, F.collect_set("event_date").alias("on"), *near)
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(path)
    dates = {str(date) for found in seen.get.values() for date in found}
    if not dates:
        return dated.drop("batch_id"), dated.drop("batch_id")
    folders = f"{path}/event_date={{{','.join(sorted(dates))}}}"
    rows = spark.read.schema(dated.schema).option("basePath", path).parquet(folders)
    return rows.where(F.col("batch_id") == batch_id).drop("batch_id"), rows.where(F.col("batch_id") < batch_id).drop("batch_id")


#: Micro-batches after which the latest versions are gathered in one snapshot.
SNAPSHOT_BATCHES = 20


def versioned_batches(
    df: DataFrame, path: str, checkpoint: str, mode: str = "update", keys=None, snapshot_batches: int = SNAPSHOT_BATCHES
) -> None:
    """Run a stream whose micro-batches are written under ``batch_id=<n>`` (idempotent).

    With ``keys``, every ``snapshot_batches`` the latest version of each key is gathered in a
    snapshot, so :func:`read_latest` never reads more than one snapshot and the batches since.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if keys and batch_id % snapshot_batches == snapshot_batches - 1:
            latest = read_latest(batch.sparkSession, path, keys, batch.schema, before=batch_id + 1)
            latest.write.mode("overwrite").parquet(f"{_snapshots(path)}/batch_id={batch_id}")

    each_batch(df, write_batch, checkpoint, mode)


def _snapshots(path: str) -> str:
    return f"{path}_snapshots"


def routed_batches(df: DataFrame, routes: dict, path: str, checkpoint: str) -> None:
    """Write each micro-batch to several outputs, one filter per output name.

    Every output of batch n is overwritten as a whole, so replaying the batch
    after a failure never duplicates rows.  The batch is persisted while its
    outputs are written so the source is read once per batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, condition in routes.items():
                batch.filter(condition).write.mode("overwrite").parquet(
                    f"{path}/{name}/batch_id={batch_id}"
                )
        finally:
            batch.unpersist()

    each_batch(df, write_batch, checkpoint)


def _with_batch_id(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, keys, schema, before: int | None = None) -> DataFrame:
    """The latest written version of every key of a versioned-batch output.

    Reads the last snapshot and the batches after it, all from before batch ``before`` if that is given.
    """
    schema = _with_batch_id(schema)
    snapshots = _read_or_empty(spark, _snapshots(path), schema)
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    table = _read_or_empty(spark, path, schema)
    if before is not None:
        table = table.where(F.col("batch_id") < before)
    if last is not None:
        table = table.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))
    others = [c for c in table.columns if c not in keys and c != "batch_id"]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
