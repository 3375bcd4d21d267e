"""Top-k over a whole table and top-n within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a take-ordered operator: every task keeps
    its own best ``k`` rows and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (ties broken by ``order``, then arbitrarily).

    Spark plans the rank filter as a window group limit that also runs before
    the shuffle, so at most ``n`` rows per group leave each map task even
    when one group holds a large share of the data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)
