"""Broadcast a side of a join only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size under which a lookup side is sent to every task.  A row counts with its
# text and this much besides.
BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES = 32


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` if its rows take at most ``max_bytes``, else ``df`` as is.

    The size is one cheap aggregate over the side; beyond the bound the join is
    left to the planner (sort-merge with AQE skew handling).
    """
    text = [F.octet_length(F.col(name)) for name, kind in df.dtypes if kind in ("string", "binary")]
    row = sum((F.coalesce(size, F.lit(0)) for size in text), F.lit(ROW_BYTES))
    size = df.agg(F.sum(row.cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
