"""Gold trend metrics: engagement, age, velocity, log views, bucket, score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.functions import metrics as M
from clipstream.operators.ranking import top_k


def score_trends(
    df: DataFrame,
    as_of: str | dt.datetime,
    weights=M.TREND_WEIGHTS,
    buckets=M.TIME_BUCKETS,
) -> DataFrame:
    """Append the six metric columns to valid silver rows.

    ``as_of`` is fixed per run so every table written in one run agrees; the
    scoring instant is a parameter rather than the wall clock.  Weights are
    (velocity, engagement, log views); no normalisation is applied.
    """
    scored = df.withColumns(
        {
            "engagement_rate": M.engagement_rate("likes", "views"),
            "hours_since_publish": M.hours_since("published_at", as_of),
        }
    ).withColumns(
        {
            "view_velocity": M.view_velocity("views", "hours_since_publish"),
            "log_views": M.log_views("views"),
            "time_bucket": M.time_bucket("hours_since_publish", buckets),
        }
    )
    terms = [F.col("view_velocity"), F.col("engagement_rate"), F.col("log_views")]
    return scored.withColumn("trend_score", M.weighted_score(terms, weights))


def two_term_scores(df: DataFrame, as_of: str | dt.datetime, weights=M.TWO_TERM_WEIGHTS) -> DataFrame:
    """The alternative score: velocity and engagement only."""
    hours = M.hours_since("published_at", as_of)
    terms = [M.view_velocity("views", hours), M.engagement_rate("likes", "views")]
    return df.select("video_id", M.weighted_score(terms, weights).alias("trend_score"))


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique, non-NULL 64-bit id; values are not consecutive or stable."""
    return df.withColumn(name, F.monotonically_increasing_id())


def with_hashtags(keyword_metrics: DataFrame, keyword: str = "keyword") -> DataFrame:
    """Append ``hashtag`` = '#' + keyword, unchanged otherwise."""
    return keyword_metrics.withColumn("hashtag", F.concat(F.lit("#"), F.col(keyword)))


def bucket_summary(trending: DataFrame) -> DataFrame:
    """Per age bucket: videos, mean views and mean non-NULL trend score."""
    return trending.groupBy("time_bucket").agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("trend_score").alias("avg_trend_score"),
    )


def bucket_counts(trending: DataFrame, big_views: int = 2_147_483_647) -> DataFrame:
    """Per age bucket: videos, NULL scores, and view counts beyond 32 bits."""
    return trending.groupBy("time_bucket").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("trend_score").isNull()).alias("null_scores"),
        F.count_if(F.col("views") > F.lit(big_views)).alias("big_views"),
    )


def group_summary(trending: DataFrame, group: str) -> DataFrame:
    """Per group: videos, mean views, mean non-NULL engagement and trend score."""
    return trending.groupBy(group).agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement"),
        F.avg("trend_score").alias("avg_trend_score"),
    )


def top_videos(trending: DataFrame, by: str = "trend_score", k: int = 10) -> DataFrame:
    """The ``k`` videos with the highest ``by`` (NULLs last, ties by video_id), ranked."""
    return top_k(trending, [F.desc_nulls_last(by), F.asc("video_id")], k)
