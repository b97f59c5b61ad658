"""Two-word phrases that titles use more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.functions.text import WORD_PATTERN
from clipstream.sources.small import broadcast_if_small

SCORE_DECIMALS = 4


def word_pairs(text: str) -> Column:
    """The distinct pairs of neighbouring words of a title, with only spaces between."""
    chains = F.regexp_extract_all(F.col(text), F.lit(f"{WORD_PATTERN}(?: +{WORD_PATTERN})+"), F.lit(0))

    def pairs(chain: Column) -> Column:
        words = F.split(chain, " +")
        return F.zip_with(
            F.slice(words, F.lit(1), F.size(words) - 1),
            F.slice(words, F.lit(2), F.size(words) - 1),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        )

    return F.array_distinct(F.flatten(F.transform(chains, pairs)))


def title_phrases(trending: DataFrame, stop_words: DataFrame | None, min_videos: int = 2) -> DataFrame:
    """Pairs of words that occur together more often than chance, by surprise.

    ``score`` is the log-likelihood ratio (Dunning, 1993) of the pair's words
    being independent, over all pairs of all titles; a pair counts once per
    video.  ``avg_views`` and ``avg_engagement`` are means over its videos.
    Pairs with a stop word, of fewer than ``min_videos`` videos, or no more
    frequent than chance are left out.
    """
    pairs = trending.select("views", "engagement_rate", F.inline(word_pairs("title"))).groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement"),
    )
    firsts = pairs.groupBy("first").agg(F.sum("videos").alias("row"))
    seconds = pairs.groupBy("second").agg(F.sum("videos").alias("col"))
    kept = pairs.filter(F.col("videos") >= min_videos)
    if stop_words is not None:
        stops = broadcast_if_small(stop_words.select(F.col(stop_words.columns[0]).alias("stop")).distinct())
        for word in ("first", "second"):
            kept = kept.join(stops, F.col(word) == F.col("stop"), "left_anti")
    n = pairs.agg(F.sum("videos").cast("double")).scalar()
    counted = kept.join(firsts, "first").join(seconds, "second").withColumn("n", n)

    def term(observed: str, row: str, col: str) -> Column:
        seen = F.expr(observed).cast("double")
        expected = F.expr(row).cast("double") * F.expr(col).cast("double") / F.col("n")
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    score = (
        term("videos", "row", "col")
        + term("row - videos", "row", "n - col")
        + term("col - videos", "n - row", "col")
        + term("n - row - col + videos", "n - row", "n - col")
    )
    return counted.filter("videos > row * col / n").select(
        F.concat_ws(" ", "first", "second").alias("phrase"),
        "videos",
        F.round(2 * score, SCORE_DECIMALS).alias("score"),
        "avg_views",
        "avg_engagement",
    )
