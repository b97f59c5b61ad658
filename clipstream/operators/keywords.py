"""Title keywords: candidates, TF-IDF top-n, per-keyword metrics.

Keyword extraction runs as Spark joins and aggregations over all titles at
once; no title is collected to the driver.  TF-IDF is the default scorer:

    score = tf * (ln((1 + N) / (1 + df)) + 1)

over the N valid videos (videos without words included), rounded to 4
decimals; ties break by keyword, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.functions.text import title_words
from clipstream.operators.ranking import global_row_number, top_k
from clipstream.sources.small import broadcast_if_small

TOP_N = 3
SCORE_DECIMALS = 4
# A word is hot if it makes up more than one in so many of all title words, so
# there are never more hot words than this.
HOT_SHARE = 1000


def title_word_rows(videos: DataFrame, stop_words: DataFrame | None, text: str = "title") -> DataFrame:
    """``(video_id, keyword)`` for every word occurrence of every title.

    Stop words are removed with an anti join; the stop list is broadcast only
    after its row count is checked.
    """
    words = videos.select(
        "video_id", F.explode(title_words(text)).alias("keyword")
    )
    if stop_words is None:
        return words
    stops = stop_words.select(F.col(stop_words.columns[0]).alias("keyword")).distinct()
    return words.join(broadcast_if_small(stops), "keyword", "left_anti")


def term_counts(videos: DataFrame, stop_words: DataFrame | None, text: str = "title") -> DataFrame:
    """``(video_id, keyword, tf)``: distinct words per video with their counts."""
    return title_word_rows(videos, stop_words, text).groupBy("video_id", "keyword").agg(
        F.count(F.lit(1)).alias("tf")
    )


def keyword_candidates(videos: DataFrame, stop_words: DataFrame | None, text: str = "title") -> DataFrame:
    """Distinct ``(video_id, keyword)`` pairs of each title minus stop words."""
    return term_counts(videos, stop_words, text).select("video_id", "keyword")


def tfidf_scores(videos: DataFrame, stop_words: DataFrame | None, text: str = "title") -> DataFrame:
    """``(video_id, keyword, score)`` for every distinct word of every title.

    Document frequencies come from a map-side-combined ``groupBy(keyword)``.
    Those of hot words, of which there are at most ``HOT_SHARE``, are broadcast,
    so their titles stay where they are; only the others' are shuffled by word.
    N is a scalar subquery over the videos, not a cross join.
    """
    tf = term_counts(videos, stop_words, text)
    df = tf.groupBy("keyword").agg(F.count(F.lit(1)).alias("df"))
    n_videos = videos.select(F.count(F.lit(1)).cast("double")).scalar()
    idf = F.ln((F.lit(1.0) + n_videos) / (F.lit(1.0) + F.col("df").cast("double"))) + F.lit(1.0)
    is_hot = F.col("df") * HOT_SHARE > df.agg(F.sum("df")).scalar()
    hot = F.broadcast(df.filter(is_hot))
    rare = tf.join(hot.select("keyword"), "keyword", "left_anti").join(df.filter(~is_hot), "keyword")
    return tf.join(hot, "keyword").unionByName(rare).select(
        "video_id",
        "keyword",
        F.round(F.col("tf").cast("double") * idf, SCORE_DECIMALS).alias("score"),
    )


def top_keywords(scored: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Each video's ``top_n`` best keywords with a 1-based ``rank``.

    Per-video groups are bounded by title length; the window partitions by
    video, which the dedup upstream makes unique, so no group is hot.
    """
    w = Window.partitionBy("video_id").orderBy(F.desc("score"), F.asc("keyword"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select("video_id", "keyword", F.col("rank").cast("int"), "score")


def tfidf_keywords(
    videos: DataFrame, stop_words: DataFrame | None, top_n: int = TOP_N, text: str = "title"
) -> DataFrame:
    """Each valid video's ``top_n`` TF-IDF keywords."""
    return top_keywords(tfidf_scores(videos, stop_words, text), top_n)


def join_keywords(keywords: DataFrame, trending: DataFrame) -> DataFrame:
    """Keyword rows joined to their video's trend row (inner: no keyword, no row)."""
    return keywords.select("video_id", "keyword").join(trending, "video_id")


def keyword_metrics(keywords: DataFrame, trending: DataFrame) -> DataFrame:
    """Per keyword: mean views and mean engagement (a mean of ratios).

    Inner join on video_id, so videos without keywords drop out.  ``avg``
    skips NULL engagement rates and is NULL when a keyword has none.
    """
    joined = join_keywords(keywords, trending.select("video_id", "views", "engagement_rate"))
    return joined.groupBy("keyword").agg(
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )


def keyword_order() -> list[Column]:
    return [F.desc("avg_views"), F.asc("keyword")]


def rank_keywords(metrics: DataFrame, limit: int | None = None) -> DataFrame:
    """Number keywords by mean views, highest first, ties by keyword.

    With ``limit`` only the first ``limit`` keywords are kept (a top-k, which
    needs no global numbering).
    """
    if limit is not None:
        ranked = top_k(metrics, keyword_order(), limit, "rank")
    else:
        ranked = global_row_number(metrics, keyword_order(), "rank")
    return ranked.select("rank", "keyword", "avg_views", "avg_engagement")


def keyword_frequency(keywords: DataFrame) -> DataFrame:
    """Videos per keyword among the kept keywords."""
    return keywords.groupBy("keyword").agg(F.count(F.lit(1)).alias("videos"))
