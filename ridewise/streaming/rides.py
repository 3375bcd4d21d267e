"""Ride-message streams: decode, validate, route, count, window, join and keep state.

Every transform takes and returns DataFrames with the message envelope
columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``), so it runs the same over Kafka or over landed files.  The
job functions ``(spark, data_dir)`` read the message log of a data folder as
a file stream, run to completion and return the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rides import (
    GREEN_TOPIC,
    HIGH_TOPIC,
    LOW_TOPIC,
    RIDE_COLUMNS,
    YELLOW_TOPIC,
    decode_rides,
    valid_rides,
    with_validation,
)
from ..functions.scalars import utc_date
from ..session import workspace
from .sinks import (
    append_files,
    each_batch,
    landed,
    message_stream,
    read_latest,
    routed_batches,
    versioned_batches,
)

MESSAGE_LOG = "ride_messages.parquet"
HIGH_AMOUNT = 40.0


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_stream(spark, data_dir, MESSAGE_LOG)


class _Run:
    """Sink and checkpoint folders of one job run."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = workspace(spark, name)

    def out(self, name: str = "out") -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "out") -> str:
        return f"{self.root}/_checkpoints/{name}"


# --------------------------------------------------------------------------
# Stateless: decode, validate, route


def ride_consume_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message from the earliest offset, decoded, each exactly once."""
    run = _Run(spark, "ride_consume_json")
    append_files(decode_rides(_rides(spark, data_dir)), run.out(), run.checkpoint())
    return spark.read.parquet(run.out())


VALIDATION_COLUMNS = ["topic", "partition", "offset", "valid", "reason", *RIDE_COLUMNS]


def ride_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rides to one output, rejects with their reason to another."""
    run = _Run(spark, "ride_validate")
    checked = with_validation(_rides(spark, data_dir)).select(*VALIDATION_COLUMNS)
    routed_batches(checked, {"valid": F.col("valid"), "rejected": ~F.col("valid")}, run.out(), run.checkpoint())
    valid = spark.read.parquet(run.out("out/valid")).drop("batch_id")
    rejected = spark.read.parquet(run.out("out/rejected")).drop("batch_id")
    return valid.unionByName(rejected).select(*VALIDATION_COLUMNS)


def price_branch(messages: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Valid messages, unchanged, tagged with the topic their amount routes them to."""
    rides = valid_rides(messages)
    out_topic = F.when(F.col("total_amount") >= F.lit(threshold), F.lit(HIGH_TOPIC)).otherwise(
        F.lit(LOW_TOPIC)
    )
    return rides.select(out_topic.alias("out_topic"), "topic", "partition", "offset", "key", "value")


def ride_price_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One routed output: a folder per target topic (a Kafka sink would use ``topic``)."""
    run = _Run(spark, "ride_price_branch")
    append_files(price_branch(_rides(spark, data_dir)), run.out(), run.checkpoint(), partition_by=["out_topic"])
    return spark.read.parquet(run.out()).select(
        "out_topic", "topic", "partition", "offset", "key", "value"
    )


# --------------------------------------------------------------------------
# Keyed and windowed counts


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rides(_rides(spark, data_dir))


def _run_versioned(spark, name, df, keys, mode="update") -> DataFrame:
    run = _Run(spark, name)
    versioned_batches(df, run.out(), run.checkpoint(), mode, keys)
    return read_latest(spark, run.out(), keys, df.schema)


def vendor_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy("vendor_id").agg(F.count("*").alias("rides"))


def vendor_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running ride count per vendor that never expires."""
    return _run_versioned(spark, "vendor_ride_counts", vendor_counts(_valid(spark, data_dir)), ["vendor_id"])


def windowed_counts(rides: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return rides.groupBy(win.alias("w"), "vendor_id").agg(F.count("*").alias("rides")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "vendor_id",
        "rides",
    )


def vendor_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per vendor in 1-minute tumbling windows, with no lateness limit."""
    counts = windowed_counts(_valid(spark, data_dir), "1 minute")
    out = _run_versioned(spark, "vendor_minute_counts", counts, ["vendor_id", "window_start"])
    return out.select("window_start", "window_end", "vendor_id", "rides")


def vendor_sliding_counts(
    spark: SparkSession, data_dir: str, size: str = "10 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Rides per vendor in overlapping windows of ``size`` every ``slide``."""
    counts = windowed_counts(_valid(spark, data_dir), size, slide)
    out = _run_versioned(spark, "vendor_sliding_counts", counts, ["vendor_id", "window_start"])
    return out.select("window_start", "window_end", "vendor_id", "rides")


def session_buckets(rides: DataFrame, gap: str) -> DataFrame:
    """First time, last time and count of rides per vendor and ``gap``-long time bucket.

    Rides of one bucket are less than ``gap`` apart, so they share a session.
    """
    return rides.groupBy(F.window("timestamp", gap).alias("w"), "vendor_id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("rides")
    ).select("vendor_id", F.col("w.start").alias("bucket"), "first", "last", "rides")


def merged_sessions(buckets: DataFrame, gap: str) -> DataFrame:
    """Sessions from :func:`session_buckets`: a session ends after a quiet ``gap``.

    A vendor's window holds one row per bucket, however many rides there are.
    """
    pause = F.expr(f"INTERVAL {gap}")
    in_order = Window.partitionBy("vendor_id").orderBy("bucket")
    quiet = F.col("first") > F.lag("last").over(in_order) + pause
    marked = buckets.withColumn("_starts", F.when(quiet, 1).otherwise(0))
    return (
        marked.withColumn("_session", F.sum("_starts").over(in_order))
        .groupBy("vendor_id", "_session")
        .agg(
            F.min("first").alias("session_start"),
            (F.max("last") + pause).alias("session_end"),
            F.sum("rides").cast("long").alias("rides"),
        )
        .drop("_session")
    )


def vendor_session_counts(spark: SparkSession, data_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Sessions per vendor, with no lateness limit.

    The stream keeps a summary per time bucket; sessions, which a late message
    can still merge, are put together when the result is read.
    """
    buckets = session_buckets(_valid(spark, data_dir), gap)
    return merged_sessions(_run_versioned(spark, "vendor_session_counts", buckets, ["vendor_id", "bucket"]), gap)


# --------------------------------------------------------------------------
# Lateness per partition

#: Offsets whose running maximum one task computes.
RANGE_OFFSETS = 100_000
SOURCE = ["topic", "partition"]


def on_time(messages: DataFrame, reached: DataFrame, lateness_seconds: int) -> DataFrame:
    """Messages at most ``lateness_seconds`` behind the largest time of earlier offsets of their partition.

    ``reached`` (topic, partition, reached) holds the largest times before these
    messages.  The running maximum is taken within ranges of offsets and over
    the ranges' own maxima, so a busy partition is spread over many tasks.
    """
    ranged = messages.withColumn("_range", F.floor(F.col("offset") / RANGE_OFFSETS))
    before = (Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*SOURCE, "_range").agg(F.max("timestamp").alias("_end")).join(reached, SOURCE, "left")
    earlier = F.max("_end").over(Window.partitionBy(*SOURCE).orderBy("_range").rowsBetween(*before))
    ranges = ranges.select(*SOURCE, "_range", F.greatest(earlier, "reached").alias("_before"))
    within = F.max("timestamp").over(Window.partitionBy(*SOURCE, "_range").orderBy("offset").rowsBetween(*before))
    limit = F.greatest("_before", "_within") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
    judged = ranged.withColumn("_within", within).join(ranges, [*SOURCE, "_range"])
    return judged.where(limit.isNull() | (F.col("timestamp") >= limit)).select(*messages.columns)


def _settled_ranges(rows: DataFrame, progress: DataFrame, range_offsets: int) -> DataFrame:
    """The whole ranges of offsets that directly follow those settled before, with their largest times."""
    ranges = rows.groupBy(*SOURCE, F.floor(F.col("offset") / range_offsets).alias("_range"))
    ranges = ranges.agg((F.count("*") == range_offsets).alias("_whole"), F.max("timestamp").alias("_end")).join(progress, SOURCE, "left")
    in_order = Window.partitionBy(*SOURCE).orderBy("_range")
    follows = F.col("_range") == F.coalesce("next_range", F.lit(0)) + F.row_number().over(in_order) - 1
    settled = ranges.withColumn("_settled", follows & F.col("_whole"))
    return settled.withColumn("_settled", F.min("_settled").over(in_order)).where("_settled").select(*SOURCE, "_range", "_end")


def count_on_time(
    messages: DataFrame, path: str, checkpoint: str, lateness_seconds: int = 3600, range_offsets: int = RANGE_OFFSETS
) -> None:
    """Add 1-minute counts without late messages, however the messages of a partition are dealt over micro-batches.

    Whether a message is late depends on all earlier offsets, so it is judged once these
    have arrived: a range of offsets is settled when it and all ranges before it are whole.
    Then its counts are final, and only its largest time is kept.  Messages of other ranges
    wait, and :func:`on_time_counts` judges them by what there is.
    """
    columns = [*SOURCE, "offset", "timestamp", "valid", "vendor_id"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting, progress = _lateness_state(spark, path, batch_id - 1, batch.schema)
        once = waiting.unionByName(batch).dropDuplicates([*SOURCE, "offset"])
        is_open = F.floor(F.col("offset") / range_offsets) >= F.coalesce("next_range", F.lit(0))
        once.join(progress, SOURCE, "left").where(is_open).select(columns).write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
        rows = spark.read.schema(batch.schema).parquet(f"{path}/rows/batch_id={batch_id}")
        ranges = _settled_ranges(rows, progress, range_offsets).select(*SOURCE, (F.col("_range") + 1).alias("next_range"), F.col("_end").alias("reached"))
        reached = progress.unionByName(ranges).groupBy(*SOURCE).agg(F.max("next_range"), F.max("reached")).collect()  # one row a partition
        after = spark.createDataFrame(reached, progress.schema)
        after.coalesce(1).write.mode("overwrite").parquet(f"{path}/progress/batch_id={batch_id}")
        is_settled = F.floor(F.col("offset") / range_offsets) < F.coalesce("next_range", F.lit(0))
        placed = rows.join(F.broadcast(after), SOURCE, "left")
        judged = on_time(placed.where(is_settled).select(columns), progress.select(*SOURCE, "reached"), lateness_seconds)
        windowed_counts(judged.where("valid"), "1 minute").write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")
        placed.where(~is_settled).select(columns).write.mode("overwrite").parquet(f"{path}/waiting/batch_id={batch_id}")

    each_batch(with_validation(messages).select(columns), write_batch, checkpoint)


def _lateness_state(spark: SparkSession, path: str, batch_id: int, schema) -> tuple[DataFrame, DataFrame]:
    """The messages that wait after a micro-batch, and how far each partition is settled."""
    progress = "topic string, partition int, next_range long, reached timestamp"
    if batch_id < 0:
        return spark.createDataFrame([], schema), spark.createDataFrame([], progress)
    read = spark.read.schema(schema).parquet(f"{path}/waiting/batch_id={batch_id}")
    return read, spark.read.schema(progress).parquet(f"{path}/progress/batch_id={batch_id}")


def on_time_counts(spark: SparkSession, path: str, lateness_seconds: int = 3600) -> DataFrame:
    """1-minute counts per vendor of all micro-batches of :func:`count_on_time` so far."""
    # every batch has messages that wait or partitions that are partly settled, unless there were no messages at all
    batches = [spark.read.schema("batch_id long").parquet(f"{path}/{name}") for name in ("progress", "waiting")]
    last = batches[0].union(batches[1]).agg(F.max("batch_id")).first()[0]
    schema = "topic string, partition int, offset long, timestamp timestamp, valid boolean, vendor_id int"
    waiting, progress = _lateness_state(spark, path, -1 if last is None else last, schema)
    counts = windowed_counts(on_time(waiting, progress.select(*SOURCE, "reached"), lateness_seconds).where("valid"), "1 minute")
    settled = spark.read.schema(counts.schema).parquet(f"{path}/counts")
    both = settled.select(counts.columns).unionByName(counts)
    return both.groupBy("window_start", "window_end", "vendor_id").agg(F.sum("rides").cast("long").alias("rides"))


def vendor_minute_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute counts per vendor, ignoring messages more than an hour late in their partition."""
    run = _Run(spark, "vendor_minute_counts_watermark")
    count_on_time(_rides(spark, data_dir), run.out(), run.checkpoint())
    return on_time_counts(spark, run.out())


# --------------------------------------------------------------------------
# Joins and latest state


def interval_join(
    yellow: DataFrame, green: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Pairs of yellow and green rides of one vendor at most ``within`` apart.

    Joining on vendor alone would put each vendor, a handful of keys holding
    all rows, in one task.  Time buckets of at least twice the bound join
    on (vendor, bucket): a green ride has one bucket, a yellow ride is copied
    into the one or two buckets its interval overlaps, so each pair is found
    once and work spreads over time.
    """
    within_us = within_seconds * 1_000_000
    bucket_us = max(60_000_000, 2 * within_us)
    y = yellow.select(
        F.col("vendor_id"),
        F.col("partition").alias("yellow_partition"),
        F.col("offset").alias("yellow_offset"),
        F.col("timestamp").alias("yellow_timestamp"),
        F.col("total_amount").alias("yellow_total_amount"),
    )
    g = green.select(
        F.col("vendor_id").alias("g_vendor_id"),
        F.col("partition").alias("green_partition"),
        F.col("offset").alias("green_offset"),
        F.col("timestamp").alias("green_timestamp"),
        F.col("total_amount").alias("green_total_amount"),
    )
    y_us = F.unix_micros("yellow_timestamp")
    y = y.withColumn(
        "y_bucket",
        F.explode(
            F.sequence(
                F.floor((y_us - F.lit(within_us)) / F.lit(bucket_us)),
                F.floor((y_us + F.lit(within_us)) / F.lit(bucket_us)),
            )
        ),
    )
    g = g.withColumn("g_bucket", F.floor(F.unix_micros("green_timestamp") / F.lit(bucket_us)))
    cond = (
        (F.col("vendor_id") == F.col("g_vendor_id"))
        & (F.col("y_bucket") == F.col("g_bucket"))
        & (F.col("green_timestamp") >= F.col("yellow_timestamp") - F.expr(f"INTERVAL {within_seconds} SECONDS"))
        & (F.col("green_timestamp") <= F.col("yellow_timestamp") + F.expr(f"INTERVAL {within_seconds} SECONDS"))
    )
    return y.join(g, cond).select(
        "vendor_id",
        "yellow_partition",
        "yellow_offset",
        "yellow_timestamp",
        "yellow_total_amount",
        "green_partition",
        "green_offset",
        "green_timestamp",
        "green_total_amount",
    )


def pair_services(rides: DataFrame, path: str, checkpoint: str, within_seconds: int = 10) -> None:
    """Write the yellow and green pairs that each micro-batch completes under its batch id.

    Rides are landed by date, and a batch is joined with the landed rides of the
    dates it touches.  No pair is lost, however late a message, and no state grows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new, earlier = landed(batch, batch_id, f"{path}/rides", within_seconds)
        yellow, green = F.col("topic") == YELLOW_TOPIC, F.col("topic") == GREEN_TOPIC
        pairs = interval_join(new.where(yellow), new.unionByName(earlier).where(green), within_seconds)
        pairs = pairs.unionByName(interval_join(earlier.where(yellow), new.where(green), within_seconds))
        pairs.write.mode("overwrite").parquet(f"{path}/pairs/batch_id={batch_id}")

    columns = ["topic", "partition", "offset", "timestamp", "vendor_id", "total_amount"]
    each_batch(rides.select(*columns), write_batch, checkpoint)


def service_ride_interval_join(spark: SparkSession, data_dir: str, within_seconds: int = 10) -> DataFrame:
    """Yellow and green rides of the same vendor within ``within_seconds`` of each other."""
    run = _Run(spark, "service_ride_interval_join")
    pair_services(_valid(spark, data_dir), run.out(), run.checkpoint(), within_seconds)
    return spark.read.parquet(run.out("out/pairs")).drop("batch_id")


def add_daily_revenue(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Write each micro-batch's rides and cents per vendor and day under its batch id.

    Messages of a partition with equal key, value and time are one ride.  Copies
    share their date, so a batch is compared with the landed rides of its own
    dates only, and a copy counts once however much later it arrives.
    """
    ride = ["topic", "partition", "timestamp", "digest"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new, earlier = landed(batch.dropDuplicates(ride), batch_id, f"{path}/rides")
        daily = new.join(earlier, ride, "left_anti").groupBy("vendor_id", "event_date")
        daily.agg(F.count("*").alias("rides"), F.sum("cents").alias("cents")).write.mode("overwrite").parquet(
            f"{path}/daily/batch_id={batch_id}"
        )

    content = F.concat_ws(":", F.coalesce(F.hex("key"), F.lit("null")), F.hex("value"))
    cents = F.round(F.col("total_amount") * 100).cast("long")
    rides = valid_rides(messages).select(
        "topic", "partition", "timestamp", F.sha2(content, 256).alias("digest"), "vendor_id", cents.alias("cents")
    )
    each_batch(rides, write_batch, checkpoint)


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Rides and revenue per vendor and day of all micro-batches so far."""
    daily = spark.read.parquet(f"{path}/daily").groupBy("vendor_id", "event_date")
    revenue = (F.sum("cents") / F.lit(100)).cast("double")
    return daily.agg(F.sum("rides").cast("long").alias("rides"), revenue.alias("revenue"))


def vendor_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides and revenue per vendor; a message delivered again counts once."""
    run = _Run(spark, "vendor_daily_revenue")
    add_daily_revenue(_rides(spark, data_dir), run.out(), run.checkpoint())
    return read_daily_revenue(spark, run.out())


def latest_per_vendor(rides: DataFrame) -> DataFrame:
    """The latest ride of each vendor: greatest time, then topic, partition, offset."""
    order = F.struct("timestamp", "topic", "partition", "offset")
    payload = F.struct(
        "timestamp", "topic", "partition", "offset", "passenger_count", "trip_distance",
        "payment_type", "total_amount",
    )
    return rides.groupBy("vendor_id").agg(F.max_by(payload, order).alias("r")).select(
        "vendor_id", "r.*"
    )


def vendor_latest_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted table: the latest valid ride of every vendor."""
    return _run_versioned(spark, "vendor_latest_ride", latest_per_vendor(_valid(spark, data_dir)), ["vendor_id"])


def latest_both_services(rides: DataFrame) -> DataFrame:
    """Latest yellow and latest green ride per vendor, joined without a window.

    Both changelogs are reduced in one aggregation: each side's ``max_by``
    only sees its own topic's rows (the ordering is null for the other).
    """
    def side(topic):
        mine = F.col("topic") == F.lit(topic)
        order = F.when(mine, F.struct("timestamp", "partition", "offset"))
        return F.max_by(F.when(mine, F.struct("timestamp", "total_amount")), order)

    latest = rides.groupBy("vendor_id").agg(
        side(YELLOW_TOPIC).alias("y"), side(GREEN_TOPIC).alias("g")
    )
    return latest.select(
        "vendor_id",
        F.col("y.timestamp").alias("yellow_timestamp"),
        F.col("y.total_amount").alias("yellow_total_amount"),
        F.col("g.timestamp").alias("green_timestamp"),
        F.col("g.total_amount").alias("green_total_amount"),
    )


def vendor_latest_both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_versioned(
        spark, "vendor_latest_both_services", latest_both_services(_valid(spark, data_dir)), ["vendor_id"]
    )
    return out.filter(F.col("yellow_timestamp").isNotNull() & F.col("green_timestamp").isNotNull())


def ride_state(rides: DataFrame) -> DataFrame:
    """Running state per vendor: rides, exact amount sum, max amount, first and last time.

    Kept by a streaming aggregation, which combines each micro-batch
    map-side before the state update, so a vendor holding most rides costs
    one state row, not one task's worth of raw messages.
    """
    return rides.groupBy("vendor_id").agg(
        F.count("*").alias("rides"),
        F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("amount_cents"),
        F.max("total_amount").alias("max_amount"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def vendor_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_versioned(spark, "vendor_ride_state", ride_state(_valid(spark, data_dir)), ["vendor_id"])
    return out.select(
        "vendor_id",
        "rides",
        (F.col("amount_cents") / F.lit(100)).cast("double").alias("amount_sum"),
        "max_amount",
        "first_timestamp",
        "last_timestamp",
    )


# --------------------------------------------------------------------------
# Landing and archiving


ARCHIVE_COLUMNS = [
    "topic", "partition", "offset", "event_date", "timestamp", *RIDE_COLUMNS,
]


def archive_rides(messages: DataFrame, table: str, quarantine: str, checkpoint_root: str) -> None:
    """Land valid rides partitioned by event date and invalid messages in quarantine.

    Two file-sink queries over the same source, each with its own
    checkpoint: both are exactly-once and resume where they stopped.
    """
    checked = with_validation(messages)
    valid = checked.filter("valid").withColumn("event_date", utc_date("timestamp")).select(*ARCHIVE_COLUMNS)
    invalid = checked.filter(~F.col("valid")).select("topic", "partition", "offset", "reason", "value")
    append_files(valid, table, f"{checkpoint_root}/table", partition_by=["event_date"])
    append_files(invalid, quarantine, f"{checkpoint_root}/quarantine")


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*ARCHIVE_COLUMNS)


def ride_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _Run(spark, "ride_stream_archive")
    archive_rides(_rides(spark, data_dir), run.out("table"), run.out("quarantine"), run.checkpoint())
    return read_archive(spark, run.out("table"))


def consume_positions(messages: DataFrame, sink: str, checkpoint: str) -> None:
    """Land each message's position and time; progress is kept in ``checkpoint``."""
    append_files(messages.select("topic", "partition", "offset", "timestamp"), sink, checkpoint)


# --------------------------------------------------------------------------
# The same results stated in SQL over the message log, for DuckDB.

_INT_TYPES = "('BIGINT', 'UBIGINT')"
_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

RIDE_CHECK_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CAST(decode(value) AS VARCHAR) AS v FROM ride_messages),
j AS (SELECT * REPLACE (CASE WHEN json_valid(v) THEN v ELSE 'null' END AS v),
                 COALESCE(json_valid(v), false) AS parses FROM m),
o AS (SELECT *, parses AND json_type(v) = 'OBJECT' AS is_obj FROM j),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.vendorId') END AS t_vendor,
    CASE WHEN is_obj THEN json_type(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.passenger_count') END AS t_pc,
    CASE WHEN is_obj THEN json_type(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.trip_distance') END AS t_td,
    CASE WHEN is_obj THEN json_type(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.payment_type') END AS t_pt,
    CASE WHEN is_obj THEN json_type(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.total_amount') END AS t_ta,
    CASE WHEN is_obj THEN json_extract_string(CASE WHEN is_obj THEN v ELSE '{{}}' END, '$.vendorId') END AS s_vendor
  FROM o),
c AS (
  SELECT *,
    CASE WHEN t_vendor IN {_INT_TYPES} THEN TRY_CAST(s_vendor AS INTEGER)
         WHEN t_vendor = 'VARCHAR' AND regexp_full_match(s_vendor, '[0-9]+')
           THEN TRY_CAST(s_vendor AS INTEGER) END AS i_vendor,
    CASE WHEN t_pc IN {_INT_TYPES} THEN TRY_CAST(json_extract_string(v, '$.passenger_count') AS INTEGER) END AS i_pc,
    CASE WHEN t_td IN {_NUM_TYPES} THEN TRY_CAST(json_extract_string(v, '$.trip_distance') AS DOUBLE) END AS d_td,
    CASE WHEN t_pt IN {_INT_TYPES} THEN TRY_CAST(json_extract_string(v, '$.payment_type') AS INTEGER) END AS i_pt,
    CASE WHEN t_ta IN {_NUM_TYPES} THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS d_ta
  FROM t),
r AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN t_vendor IS NULL OR t_vendor = 'NULL' OR t_pc IS NULL OR t_pc = 'NULL'
           OR t_td IS NULL OR t_td = 'NULL' OR t_pt IS NULL OR t_pt = 'NULL'
           OR t_ta IS NULL OR t_ta = 'NULL' THEN 'missing_field'
         WHEN i_vendor IS NULL OR i_pc IS NULL OR d_td IS NULL OR i_pt IS NULL OR d_ta IS NULL
           THEN 'bad_type' END AS reason
  FROM c)
SELECT topic, "partition", "offset", "timestamp", key, value, v, is_obj, t_vendor, s_vendor,
       i_pc, d_td, i_pt, d_ta, reason, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN i_vendor END AS vendor_id,
       CASE WHEN reason IS NULL THEN i_pc END AS passenger_count,
       CASE WHEN reason IS NULL THEN d_td END AS trip_distance,
       CASE WHEN reason IS NULL THEN i_pt END AS payment_type,
       CASE WHEN reason IS NULL THEN d_ta END AS total_amount
FROM r
"""

_VALID = f"(SELECT * FROM ({RIDE_CHECK_SQL}) WHERE valid)"

RIDE_CONSUME_JSON_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", CAST(decode(key) AS VARCHAR) AS key_text,
       CASE WHEN t_vendor IS NOT NULL AND t_vendor <> 'NULL' THEN s_vendor END AS vendor_id,
       i_pc AS passenger_count, d_td AS trip_distance, i_pt AS payment_type, d_ta AS total_amount
FROM ({RIDE_CHECK_SQL})
"""

RIDE_VALIDATE_SQL = f"""
SELECT topic, "partition", "offset", valid, reason, vendor_id, passenger_count, trip_distance,
       payment_type, total_amount
FROM ({RIDE_CHECK_SQL})
"""

RIDE_PRICE_BRANCH_SQL = f"""
SELECT CASE WHEN total_amount >= 40.0 THEN 'rides.high_amount' ELSE 'rides.low_amount' END
         AS out_topic, topic, "partition", "offset", key, value
FROM {_VALID}
"""

VENDOR_RIDE_COUNTS_SQL = f"SELECT vendor_id, COUNT(*) AS rides FROM {_VALID} GROUP BY 1"

VENDOR_MINUTE_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60 + 60) AS window_end,
       vendor_id, COUNT(*) AS rides
FROM {_VALID} GROUP BY 1, 2, 3
"""

VENDOR_SLIDING_COUNTS_SQL = f"""
WITH w AS (
  SELECT vendor_id, floor(epoch_us("timestamp") / 300000000) * 300 - k * 300 AS s
  FROM {_VALID}, range(0, 2) AS r(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end, vendor_id,
       COUNT(*) AS rides
FROM w GROUP BY s, vendor_id
"""

VENDOR_SESSION_COUNTS_SQL = f"""
WITH o AS (
  SELECT vendor_id, "timestamp",
         CASE WHEN LAG("timestamp") OVER (PARTITION BY vendor_id ORDER BY "timestamp") IS NULL
                OR "timestamp" - LAG("timestamp") OVER (PARTITION BY vendor_id ORDER BY "timestamp")
                   > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM {_VALID}),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY vendor_id ORDER BY "timestamp"
                                   ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT vendor_id, MIN("timestamp") AS session_start,
       MAX("timestamp") + INTERVAL 5 MINUTE AS session_end, COUNT(*) AS rides
FROM s GROUP BY vendor_id, sid
"""

VENDOR_MINUTE_COUNTS_WATERMARK_SQL = f"""
WITH a AS (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({RIDE_CHECK_SQL}))
SELECT to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60 + 60) AS window_end,
       vendor_id, COUNT(*) AS rides
FROM a WHERE valid AND (prev_max IS NULL OR "timestamp" >= prev_max - INTERVAL 1 HOUR)
GROUP BY 1, 2, 3
"""

VENDOR_DAILY_REVENUE_SQL = f"""
WITH once AS (
  SELECT DISTINCT topic, "partition", "timestamp", key, value, vendor_id, total_amount FROM {_VALID})
SELECT vendor_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(*) AS rides,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM once GROUP BY 1, 2
"""

SERVICE_RIDE_INTERVAL_JOIN_SQL = f"""
SELECT y.vendor_id, y."partition" AS yellow_partition, y."offset" AS yellow_offset,
       y."timestamp" AS yellow_timestamp, y.total_amount AS yellow_total_amount,
       g."partition" AS green_partition, g."offset" AS green_offset,
       g."timestamp" AS green_timestamp, g.total_amount AS green_total_amount
FROM {_VALID} y JOIN {_VALID} g
  ON y.vendor_id = g.vendor_id
 AND g."timestamp" BETWEEN y."timestamp" - INTERVAL 10 SECOND AND y."timestamp" + INTERVAL 10 SECOND
WHERE y.topic = 'rides.yellow.json' AND g.topic = 'rides.green.json'
"""

VENDOR_LATEST_RIDE_SQL = f"""
SELECT vendor_id, "timestamp", topic, "partition", "offset", passenger_count, trip_distance,
       payment_type, total_amount
FROM {_VALID}
QUALIFY ROW_NUMBER() OVER (PARTITION BY vendor_id
                           ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""

VENDOR_LATEST_BOTH_SERVICES_SQL = f"""
WITH l AS (
  SELECT vendor_id, topic, "timestamp", total_amount FROM {_VALID}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY vendor_id, topic
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT y.vendor_id, y."timestamp" AS yellow_timestamp, y.total_amount AS yellow_total_amount,
       g."timestamp" AS green_timestamp, g.total_amount AS green_total_amount
FROM l y JOIN l g ON y.vendor_id = g.vendor_id
WHERE y.topic = 'rides.yellow.json' AND g.topic = 'rides.green.json'
"""

VENDOR_RIDE_STATE_SQL = f"""
SELECT vendor_id, COUNT(*) AS rides,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS amount_sum,
       MAX(total_amount) AS max_amount, MIN("timestamp") AS first_timestamp,
       MAX("timestamp") AS last_timestamp
FROM {_VALID} GROUP BY 1
"""

RIDE_STREAM_ARCHIVE_SQL = f"""
SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       "timestamp", vendor_id, passenger_count, trip_distance, payment_type, total_amount
FROM {_VALID}
"""
