"""Gold jobs: trend scores, rankings, keywords and hashtags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.config import DEFAULT_AS_OF, Layout
from clipstream.functions.times import utc_date
from clipstream.operators import embedding as E
from clipstream.operators import feed as feed_ops
from clipstream.operators import keywords as K
from clipstream.operators import ranking, scoring
from clipstream.operators.word_vectors import train_word_vectors
from clipstream.plans import silver
from clipstream.plans.store import fresh_layout, overwrite_and_read
from clipstream.schemas import HASHTAG_SCHEMA, KEYWORD_METRICS_SCHEMA, TRENDING_SCHEMA
from clipstream.sources.tables import Buckets, ensure_database, load_table


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.valid_rows(silver.bronze(spark, data_dir))


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stop_words")


def trending_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scoring.score_trends(valid_rows(spark, data_dir), as_of)


def _score_order():
    return [F.desc_nulls_last("trend_score"), F.asc("video_id")]


def valid_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid silver table, overwritten and read back."""
    layout = fresh_layout(spark, "valid_videos")
    return overwrite_and_read(spark, valid_rows(spark, data_dir), layout, "valid_silver_videos")


def trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid video scored at the default scoring instant; stored as the trend table."""
    layout = fresh_layout(spark, "trend_scores")
    return overwrite_and_read(spark, trending_rows(spark, data_dir), layout, "gold_trending_videos")


def trend_scores_two_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative score 0.6 * velocity + 0.4 * engagement."""
    return scoring.two_term_scores(valid_rows(spark, data_dir), DEFAULT_AS_OF)


def top_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest trend scores."""
    top = scoring.top_videos(trending_rows(spark, data_dir), "trend_score", 10)
    return top.select("rank", "video_id", "title", "channel", "views", "likes", "trend_score")


def top_engagement_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest engagement rates."""
    top = scoring.top_videos(trending_rows(spark, data_dir), "engagement_rate", 10)
    return top.select("rank", "video_id", "title", "channel", "views", "likes", "engagement_rate")


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos, mean views and mean trend score per age bucket."""
    return scoring.bucket_summary(trending_rows(spark, data_dir))


def top_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring videos of each age bucket."""
    top = ranking.top_per_group(trending_rows(spark, data_dir), "time_bucket", _score_order(), 5)
    return top.select("time_bucket", F.col("rank").cast("int"), "video_id", "trend_score")


def top_per_niche_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring videos of each niche."""
    top = ranking.top_per_group(trending_rows(spark, data_dir), "niche", _score_order(), 10)
    return top.select("niche", F.col("rank").cast("int"), "video_id", "views", "trend_score")


def top_per_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-viewed silver videos of each niche, as the search call ranks."""
    rows = silver.silver_rows(silver.bronze(spark, data_dir))
    top = feed_ops.top_per_niche(rows, 10)
    return top.select("niche", F.col("rank").cast("int"), "video_id", "title", "views")


def niche_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per niche: videos, mean views, mean engagement and mean trend score."""
    return scoring.group_summary(trending_rows(spark, data_dir), "niche")


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: videos, total views, mean views, mean engagement, mean trend score."""
    trending = trending_rows(spark, data_dir)
    return trending.groupBy("channel").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement"),
        F.avg("trend_score").alias("avg_trend_score"),
    )


def keyword_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: videos carrying it and their mean trend score (viral keywords)."""
    joined = keyword_rows(spark, data_dir).select("video_id", "keyword").join(
        trending_rows(spark, data_dir).select("video_id", "trend_score"), "video_id"
    )
    return joined.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("trend_score").alias("avg_trend_score")
    )


def keyword_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and UTC publish day: videos and their mean view velocity.

    Shows which keywords' videos gather views fastest, day by day.
    """
    joined = keyword_rows(spark, data_dir).select("video_id", "keyword").join(
        trending_rows(spark, data_dir).select("video_id", "published_at", "view_velocity"), "video_id"
    )
    return joined.groupBy("keyword", utc_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("videos"), F.avg("view_velocity").alias("avg_view_velocity")
    )


def trending_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows with a unique 64-bit row id."""
    return scoring.with_row_id(trending_rows(spark, data_dir))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title words of each valid video, minus stop words."""
    return K.keyword_candidates(valid_rows(spark, data_dir), _stop_words(spark, data_dir))


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors learnt from all cleaned titles; stored for the keyword scorer."""
    layout = fresh_layout(spark, "title_word_vectors")
    titles = silver.clean_rows(silver.bronze(spark, data_dir)).select("title")
    return overwrite_and_read(spark, train_word_vectors(titles), layout, "title_word_vectors")


def embedding_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid title's three keywords by meaning: similarity of learnt word vectors."""
    encoder = E.WordVectorEncoder(title_word_vectors(spark, data_dir))
    return E.embedding_keywords(valid_rows(spark, data_dir), _stop_words(spark, data_dir), lambda: encoder)


def keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.tfidf_keywords(valid_rows(spark, data_dir), _stop_words(spark, data_dir))


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid video's three best TF-IDF title keywords."""
    return keyword_rows(spark, data_dir)


def keyword_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_metrics(keyword_rows(spark, data_dir), trending_rows(spark, data_dir))


def keyword_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views and engagement per keyword; stored as the gold keyword table."""
    layout = fresh_layout(spark, "keyword_metrics")
    return overwrite_and_read(spark, keyword_metric_rows(spark, data_dir), layout, "gold_keywords")


def keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords numbered by mean views, highest first, ties by keyword."""
    return K.rank_keywords(keyword_metric_rows(spark, data_dir))


def hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword metrics with '#keyword'; stored as the gold hashtag table."""
    layout = fresh_layout(spark, "hashtags")
    tagged = scoring.with_hashtags(keyword_metric_rows(spark, data_dir))
    return overwrite_and_read(spark, tagged, layout, "gold_hashtags")


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid videos per kept keyword."""
    return K.keyword_frequency(keyword_rows(spark, data_dir))


def refresh_gold(
    spark: SparkSession,
    valid: DataFrame,
    stop_words: DataFrame | None,
    layout: Layout,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    top_n: int = K.TOP_N,
    trend_buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the three gold tables from the valid table, with one ``as_of``.

    The trend table is written first and read back; keywords join the stored
    trend rows and hashtags derive from the stored keyword table, so no plan
    is computed twice.  Each table is replaced whole, so a rerun with the
    same input and ``as_of`` leaves them unchanged.  In a layout with a database
    the trend table can be kept in buckets by video.
    """
    if layout.database:
        ensure_database(spark, layout.database, layout.database_location)
    trending = overwrite_and_read(
        spark, scoring.score_trends(valid, as_of).select(*TRENDING_SCHEMA.fieldNames()),
        layout, "gold_trending_videos", Buckets("video_id", trend_buckets) if trend_buckets else None,
    )
    top = K.tfidf_keywords(trending, stop_words, top_n)
    metrics = overwrite_and_read(
        spark, K.keyword_metrics(top, trending).select(*KEYWORD_METRICS_SCHEMA.fieldNames()),
        layout, "gold_keywords",
    )
    tags = overwrite_and_read(
        spark, scoring.with_hashtags(metrics).select(*HASHTAG_SCHEMA.fieldNames()),
        layout, "gold_hashtags",
    )
    return {"gold_trending_videos": trending, "gold_keywords": metrics, "gold_hashtags": tags}


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, extract keywords, aggregate and tag; returns the hashtag table."""
    layout = fresh_layout(spark, "gold_refresh", database="video_analytics")
    tables = refresh_gold(spark, valid_rows(spark, data_dir), _stop_words(spark, data_dir), layout)
    return tables["gold_hashtags"]
