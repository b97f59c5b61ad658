"""Top-k, top-k per group and distributed global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best and only those k * partitions rows meet in one task, so the
    single-partition window afterwards sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``rank``.

    Filtering directly on ``row_number`` lets Spark insert a partial
    WindowGroupLimit before the shuffle, so even a group that holds a third
    of all rows sends at most k rows per input partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n under a total ``order`` without a one-task window.

    Rows are range-partitioned and sorted on ``order``; each row's position
    inside its partition comes from ``monotonically_increasing_id`` (whose
    low 33 bits count rows within a partition), and each partition's offset
    from a per-partition count, which has one row per partition and is
    therefore safe to broadcast.

    Range boundaries come from sampling, which depends on row order after a
    shuffle; so the numbered rows are checkpointed once (to the session's
    checkpoint folder) and both the counts and the final numbering read that
    one copy.  ``order`` must be total (no ties).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pos = (
        ordered.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
        .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = pos.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    return numbered.drop("_part", "_id", "_local", "_offset")
