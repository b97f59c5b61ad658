"""Which rows a publish-time watermark drops, computed from the data.

Models a stream that processes one micro-batch per run (an available-now run
over newly landed files): before run r the watermark is the highest event
time seen in runs 1..r-1 minus the delay, and a row of run r whose event
time is at or before it is dropped, even when its key is new.  Rows with a
NULL event time always pass.  The report gives, per run, the rows read, the
rows dropped as late, how many of those carried a key not yet in the dedup
state, the keys first kept, and the keys in state after the run, so the
stream's own drop counter can be checked and the lost new videos counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstream.config import DEFAULT_WATERMARK


def late_row_report(
    rows: DataFrame, run: str = "run", key: str = "video_id", watermark=DEFAULT_WATERMARK
) -> DataFrame:
    """Per run: ``input_rows, late_rows, late_new_keys, new_keys, keys_in_state``.

    ``rows`` holds the cleaned rows each run fed to the dedup, tagged with
    their run number.  Everything runs as aggregations: per-run maxima (one
    row per run, so broadcast safely), then per (key, run) counts, which
    combine map-side even for a key holding most rows.
    """
    column, delay = watermark
    per_run = rows.groupBy(run).agg(F.max(column).alias("_max"))
    earlier = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select(
        run, (F.max("_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("_wm")
    )
    tagged = rows.join(F.broadcast(marks), run).withColumn(
        "_late", F.coalesce(F.col(column) <= F.col("_wm"), F.lit(False))
    )
    per_key = tagged.groupBy(key, run).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_late").alias("_late_n"),
        F.count_if(~F.col("_late")).alias("_kept_n"),
    )
    first = per_key.filter(F.col("_kept_n") > 0).groupBy(key).agg(F.min(run).alias("_first"))
    joined = per_key.join(first, key, "left")
    is_new = F.col("_first").isNull() | (F.col("_first") >= F.col(run))
    report = joined.groupBy(run).agg(
        F.sum("_n").alias("input_rows"),
        F.sum("_late_n").alias("late_rows"),
        F.sum(F.when(is_new, F.col("_late_n")).otherwise(F.lit(0))).alias("late_new_keys"),
        F.count_if(F.col("_first") == F.col(run)).alias("new_keys"),
    )
    total = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, 0)
    return report.withColumn("keys_in_state", F.sum("new_keys").over(total)).select(
        run,
        F.col("input_rows").cast("long"),
        F.col("late_rows").cast("long"),
        F.col("late_new_keys").cast("long"),
        F.col("new_keys").cast("long"),
        F.col("keys_in_state").cast("long"),
    )
