"""Joins of trip facts to small lookup tables.

A lookup side is broadcast only after its size is proven: a bounded count
(``limit(max_rows + 1).count()``) reads at most ``max_rows + 1`` rows.  A side
over the bound is joined with a normal shuffle join instead, so a lookup that
unexpectedly grows never exhausts executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever broadcast.  Zone lookups are a few
# hundred rows of short strings, far below this.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` if it has at most ``max_rows`` rows, else ``small``."""
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
