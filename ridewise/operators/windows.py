"""Window aggregates over ordered rows and over time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_rows(df: DataFrame, group, order, preceding: int) -> Window:
    """Window of the current row and ``preceding`` earlier rows of its group."""
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(-preceding, 0)


def running(group, order) -> Window:
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )


def trailing_time_sum(
    df: DataFrame,
    key: str,
    ts: str,
    weight: str,
    span_seconds: int,
    out: str,
) -> DataFrame:
    """Sum ``weight`` over rows of the same ``key`` with time in ``[ts - span, ts]``.

    The window is not partitioned by ``key`` alone, which would send a hot
    key to one task.  Time is cut into buckets of ``span``; each row is
    copied once into the following bucket as a look-back row, so every
    bucket sees all rows it needs.  The window is then partitioned by
    (key, bucket) and only original rows are kept.  Work per task is bounded
    by one key's rows in two buckets, not by the key's whole history.
    Times are compared in microseconds, so sub-second times stay exact.
    """
    span = span_seconds * 1_000_000
    epoch = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)
    )
    base = df.withColumn("_us", epoch).withColumn("_bucket", F.floor(F.col("_us") / F.lit(span)))
    own = base.withColumn("_own", F.lit(True))
    lookback = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(lookback)
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-span, 0)
    summed = both.withColumn(out, F.sum(weight).over(w))
    return summed.filter("_own").drop("_us", "_bucket", "_own")
