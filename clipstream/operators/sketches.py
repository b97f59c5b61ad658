"""Daily sketches: small stored summaries that answer later questions.

A sketch has a fixed size however many rows it summarises, and sketches of
several days combine into one of any period without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.functions.text import title_words
from clipstream.functions.times import utc_date
from clipstream.sources.small import broadcast_if_small

# Words that a sketch of frequent words follows.  Up to 12,000 different words
# counts are exact; beyond, one is off by at most N / 4000 of N words counted.
TRACKED_WORDS = 10_000
# Quantile sketches with this size place a value within 0.2% of its true rank.
QUANTILE_SIZE = 2048
# Quantiles that stand for a day when two days are compared.
STEPS = 400


def word_sketches(videos: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """``day`` and ``sketch``: the title words of the videos published on each UTC day.

    A word counts once per video; stop words are left out.
    """
    words = videos.select(
        utc_date("published_at").alias("day"), F.explode(F.array_distinct(title_words("title"))).alias("keyword")
    )
    if stop_words is not None:
        stops = stop_words.select(F.col(stop_words.columns[0]).alias("keyword")).distinct()
        words = words.join(broadcast_if_small(stops), "keyword", "left_anti")
    return words.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(keyword, {TRACKED_WORDS})").alias("sketch"))


def frequent_words(sketches: DataFrame, period: Column, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each ``period``, from daily sketches alone.

    Returns the period's columns, ``rank``, ``keyword`` and ``videos``; ties go
    to the smaller word.
    """
    # More than k, so that ties at the end are settled by the word.
    top = sketches.groupBy(period).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {5 * k})").alias("top"))
    periods = [c for c in top.columns if c != "top"]
    ordered = F.transform("top", lambda w: F.struct((-w["count"]).alias("n"), w["item"].alias("word")))
    ranked = top.select(*periods, F.posexplode(F.slice(F.sort_array(ordered), 1, k)).alias("rank", "w"))
    return ranked.select(
        *periods, (F.col("rank") + 1).alias("rank"), F.col("w.word").alias("keyword"), (-F.col("w.n")).alias("videos")
    )


def counter_sketches(snapshots: DataFrame, counters: tuple[str, ...] = ("views", "likes")) -> DataFrame:
    """``day``, ``counter``, ``snapshots`` and ``sketch``: each UTC day's distribution."""
    days = snapshots.filter("ingestion_time IS NOT NULL").groupBy(utc_date("ingestion_time").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.kll_sketch_agg_bigint(c, QUANTILE_SIZE).alias(c) for c in counters],
    )
    by_counter = F.explode(F.create_map(*[part for c in counters for part in (F.lit(c), F.col(c))]))
    return days.select("day", "snapshots", by_counter.alias("counter", "sketch"))


def drift(sketches: DataFrame) -> DataFrame:
    """How far each day's distribution lies from that of the day before it.

    ``distance`` is the largest difference between the two days' shares of
    values up to any number (Kolmogorov-Smirnov): 0 for equal distributions, 1
    for ones that don't overlap.  Each day is represented by its quantiles in
    steps of a quarter percent, which puts the distance within 0.01.
    """
    ranks = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    days = sketches.withColumn("values", F.kll_sketch_get_quantile_bigint("sketch", ranks))
    before = Window.partitionBy("counter").orderBy("day")
    pairs = days.withColumns({"previous_day": F.lag("day").over(before), "previous": F.lag("values").over(before)})

    def share(day: str, value: Column) -> Column:
        return F.size(F.filter(day, lambda v: v <= value)) / (STEPS + 1)

    gaps = F.transform(
        F.array_union("values", "previous"), lambda x: F.abs(share("values", x) - share("previous", x))
    )
    return pairs.select(
        "day",
        "counter",
        "snapshots",
        "previous_day",
        F.col("values")[STEPS // 2].cast("double").alias("median"),
        F.array_max(gaps).alias("distance"),
    )
