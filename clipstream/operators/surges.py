"""When a video gained more views than its own average pace explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def view_surges(snapshots: DataFrame) -> DataFrame:
    """The span of each video with the most views beyond its average pace.

    A span runs from one snapshot to a later one.  Its excess is what it gained
    minus its share of the video's gain from first to last snapshot.  Ties go to
    the earliest start, then the earliest end.  Videos that never beat their own
    pace have no row.

    With ``ahead`` the views beyond the average pace up to a snapshot, a span's
    excess is the difference of two such values; the best span ending at a
    snapshot starts at the lowest before it.  All of it is whole numbers (views
    times microseconds), so nothing is rounded before the end.
    """
    times = snapshots.filter("ingestion_time IS NOT NULL AND video_id IS NOT NULL").groupBy(
        "video_id", F.unix_micros("ingestion_time").alias("at")
    ).agg(F.max("views").alias("views"))
    video = Window.partitionBy("video_id").orderBy("at")
    whole = video.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = video.rowsBetween(Window.unboundedPreceding, -1)
    ends = times.withColumns({
        "first": F.first(F.struct("at", "views")).over(whole), "last": F.last(F.struct("at", "views")).over(whole),
    })
    ahead = F.expr(
        "cast(views - first.views AS decimal(19)) * cast(last.at - first.at AS decimal(18))"
        " - cast(last.views - first.views AS decimal(19)) * cast(at - first.at AS decimal(18))"
    )
    paced = ends.select("video_id", "at", "views", F.expr("last.at - first.at").alias("duration"), ahead.alias("ahead"))
    start = F.min(F.struct("ahead", "at", "views")).over(earlier)
    spans = paced.withColumn("start", start).withColumn("excess", F.expr("ahead - start.ahead")).filter("excess > 0")
    best = F.min(F.struct((-F.col("excess")).alias("rank"), F.col("start.at").alias("start"), F.col("at").alias("end"),
                          (F.col("views") - F.col("start.views")).alias("gained"), "duration")).alias("s")
    return spans.groupBy("video_id").agg(best).select(
        "video_id",
        F.timestamp_micros("s.start").alias("surge_start"),
        F.timestamp_micros("s.end").alias("surge_end"),
        F.col("s.gained").alias("views_gained"),
        F.expr("(s.duration - 2 * s.rank) div (2 * s.duration)").cast("bigint").alias("excess_views"),
    )
