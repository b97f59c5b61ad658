"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import gathered, join_groups, stored


def _star(edges: DataFrame, node: str, other: str, rows: int) -> DataFrame:
    """``edges``, at most ``rows``, with ``low``, the smallest ``other`` of each ``node``."""
    lows = stored(edges.groupBy(node).agg(F.min(other).alias("low"), F.count(F.lit(1)).alias("n")), rows)
    return gathered(join_groups(edges, lows, node, "n"), rows)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, of all nodes but the roots.

    ``links`` has columns ``u`` and ``v``.  Each round first links every
    node's larger neighbours to its smallest one, then does the same with its
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest path, and the links never outgrow the first ones.  Rounds end when
    every node links straight to its root.
    """
    edges = stored(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter("u != v")
        .distinct()
    )
    before = None
    while True:
        # u > v in every link; the sums tell whether a round changed anything.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, rows = now, 2 * now[0]
        edges = gathered(edges, now[0])
        both = stored(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), rows)
        large = stored(
            _star(both, "u", "v", rows)
            .select("u", "v", F.least("u", "low").alias("low"))
            .filter("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct(),
            rows,
        )
        small = _star(large, "u", "v", rows)
        edges = stored(
            small.select(F.explode(F.array(
                F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
            )).alias("e"))
            .select("e.*")
            .filter("u != v")
            .distinct(),
            rows,
        )
