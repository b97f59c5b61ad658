"""Approximate distinct counts per group, from one mergeable sketch each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's buckets.  16 keeps the standard error near
# 0.3%, and a sketch never takes more than 64 kB.
SKETCH_BITS = 16


def approx_distinct_counts(
    rows: DataFrame, groups: Sequence[str], key: str, name: str = "approx_count"
) -> DataFrame:
    """Per group (NULL is a group of its own), the number of distinct non-NULL ``key``.

    Sketches merge before the shuffle, so a group that holds most rows costs
    no more than any other.  Small groups are counted by their hashes, which
    is exact but for collisions.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(SKETCH_BITS)))
    return rows.groupBy(*groups).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(name))
