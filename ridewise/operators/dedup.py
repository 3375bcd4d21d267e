"""Keep one row per key under a total order.

Implemented as an aggregation (``min`` of a struct whose leading fields are
the ordering columns) rather than a ``row_number`` window: the aggregation
combines map-side, so a key that holds a large share of all rows collapses
to one row per input partition before the shuffle instead of landing whole
in a single task.  Struct comparison is field by field, nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` then the other ``columns``.

    ``columns`` is the output column list (keys included); columns not in
    ``order`` break remaining ties in the listed order.  Rows still tied are
    identical in every output column, so the survivor is deterministic.
    """
    keys = list(keys)
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    ranked = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    carried = [F.col(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ranked, *carried)).alias("_best"))
    index = {c: f"_best._o{i}" for i, c in enumerate(order)}
    index.update({c: f"_best.{c}" for c in rest})
    return best.select(*[F.col(c) if c in keys else F.col(index[c]).alias(c) for c in columns])
