"""Reports on the feed and its videos: topic mix, growth, timing, charts, delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstream.functions.times import instant, parse_utc_timestamp, utc_date, utc_wall_clock
from clipstream.operators import feed as feed_ops
from clipstream.operators import forecast, phrases, quality, sketches, surges, topics
from clipstream.operators.clean import parse_messages
from clipstream.plans import gold, silver
from clipstream.plans.store import fresh_layout, overwrite_and_read
from clipstream.schemas import EVENT_FIELDS
from clipstream.sources.tables import load_table

# The past instant that the shipped datasets are forecast from.
FORECAST_CUT = "2026-11-24 00:00:00"


def niche_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingestion day, each niche's share of snapshots and of distinct videos.

    Snapshots are first counted per video, before any shuffle, so a video that
    holds most of them weighs no more than any other.
    """
    per_video = (
        silver.clean_snapshots(spark, data_dir)
        .groupBy(utc_date("ingestion_time").alias("day"), "niche", "video_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    niches = per_video.groupBy("day", "niche").agg(
        F.sum("n").alias("snapshots"), F.count("video_id").alias("videos")
    )
    days = per_video.select(F.col("day").alias("_day"), "video_id").distinct()
    days = days.groupBy("_day").agg(F.count("video_id").alias("_videos"))
    all_snapshots = F.sum("snapshots").over(Window.partitionBy("day"))
    return (
        niches.withColumn("snapshot_share", F.col("snapshots") / all_snapshots)
        .join(days, F.col("day").eqNullSafe(F.col("_day")))
        .withColumn("video_share", F.col("videos") / F.col("_videos"))
        .select("day", "niche", "snapshots", "videos", "snapshot_share", "video_share")
    )


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's counters at the end of every day it was seen, and what they gained.

    The last snapshot of a day is the latest; among equally late ones the one
    with the most views, then likes.  The window holds one row per day.
    """
    rows = silver.clean_snapshots(spark, data_dir).filter("ingestion_time IS NOT NULL")
    last = F.max(F.struct("ingestion_time", "views", "likes")).alias("last")
    days = rows.groupBy("video_id", utc_date("ingestion_time").alias("day")).agg(last)
    before = Window.partitionBy("video_id").orderBy("day")
    return days.select("video_id", "day", "last.views", "last.likes").withColumns(
        {
            "previous_day": F.lag("day").over(before),
            "views_gained": F.col("views") - F.lag("views").over(before),
            "likes_gained": F.col("likes") - F.lag("likes").over(before),
        }
    )


def publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median velocity and engagement per niche and UTC weekday and hour of publication."""
    published = utc_wall_clock("published_at")
    return (
        gold.trending_rows(spark, data_dir)
        .groupBy(
            "niche", (F.weekday(published) + 1).alias("weekday"), F.hour(published).alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.median("view_velocity").alias("median_velocity"),
            F.median("engagement_rate").alias("median_engagement"),
        )
    )


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag, the others on the same videos, most frequent first.

    A video has three keywords at most, so at most six pairs.  Ranking a
    hashtag sorts the distinct words it occurs with, not its videos.
    """
    words = gold.keyword_rows(spark, data_dir).groupBy("video_id").agg(
        F.collect_set("keyword").alias("words")
    )
    pairs = (
        words.select("words", F.explode("words").alias("keyword"))
        .select("keyword", F.explode("words").alias("other"))
        .groupBy("keyword", "other")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    # A keyword's pair with itself counts the keyword's videos.
    totals = pairs.filter("keyword = other").select("keyword", F.col("videos").alias("total"))
    others = totals.withColumnsRenamed({"keyword": "other", "total": "other_total"})
    order = Window.partitionBy("keyword").orderBy(F.desc("videos"), "other_total", "other")
    return (
        pairs.filter("keyword != other")
        .join(totals, "keyword")
        .join(others, "other")
        .select(
            F.concat(F.lit("#"), "keyword").alias("hashtag"),
            F.concat(F.lit("#"), "other").alias("related"),
            "videos",
            (F.col("videos") / F.col("total")).alias("share"),
            F.row_number().over(order).alias("rank"),
        )
    )


def hashtag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of hashtags that share videos: each hashtag's topic and how large it is."""
    closest = (F.col("rank") == 1).alias("first")
    links = related_hashtags(spark, data_dir).select(
        F.col("hashtag").alias("node"), F.col("related").alias("other"), F.col("videos").alias("weight"), closest
    )
    found = topics.find_topics(links)
    sizes = found.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "topic").select(F.col("node").alias("hashtag"), "topic", "size")


def title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that titles use more often than chance, with their videos' success."""
    return phrases.title_phrases(gold.trending_rows(spark, data_dir), load_table(spark, data_dir, "stop_words"))


def monthly_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent title words of each month of publication, from stored daily sketches."""
    layout = fresh_layout(spark, "monthly_keywords")
    videos = gold.valid_rows(spark, data_dir)
    days = sketches.word_sketches(videos, load_table(spark, data_dir, "stop_words"))
    days = overwrite_and_read(spark, days, layout, "daily_word_sketches")
    return sketches.frequent_words(days, F.trunc("day", "month").alias("month"))


def counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's distribution of views and likes lies from the day before."""
    layout = fresh_layout(spark, "counter_drift")
    days = sketches.counter_sketches(silver.clean_snapshots(spark, data_dir))
    return sketches.drift(overwrite_and_read(spark, days, layout, "daily_counter_sketches"))


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's views a week ahead, forecast at a past instant, beside what happened.

    The model learns from snapshots before that instant only; it is stored, so
    that later forecasts can load it.
    """
    cut = instant(FORECAST_CUT)
    snapshots = silver.clean_snapshots(spark, data_dir).filter("ingestion_time IS NOT NULL")
    states = forecast.daily_states(snapshots.filter(F.col("ingestion_time") < cut))
    model = forecast.train_forecast(states)
    if model is not None:
        model.write().save(fresh_layout(spark, "view_forecast").path("view_forecast_model"))
    outcome = snapshots.groupBy("video_id").agg(F.max(F.struct("ingestion_time", "views")).alias("last"))
    outcome = outcome.filter(F.col("last.ingestion_time") >= cut).select(
        "video_id", F.col("last.ingestion_time").alias("target_at"), F.col("last.views").alias("actual_views")
    )
    last = Window.partitionBy("video_id").orderBy(F.desc("at"))
    known = states.withColumn("n", F.row_number().over(last)).filter("n = 1").drop("n").join(outcome, "video_id")
    return forecast.forecast_views(known, model).select(
        "video_id", F.col("at").alias("known_at"), F.col("views").alias("known_views"), "target_at", "actual_views", "forecast_views"
    )


def view_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each video gained the most views beyond its own average pace."""
    return surges.view_surges(silver.clean_snapshots(spark, data_dir))


def chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each niche's search chart changes from one poll to the next.

    Every hit counts twice: in its own poll, and as the previous position in
    its niche's next poll; one aggregate brings both together.  Only the list
    of polls is ordered, one narrow row for each.
    """
    hits = feed_ops.search_hits(load_table(spark, data_dir, "search_responses"))
    charts = hits.groupBy("poll_id", "niche", "fetched_at", "video_id").agg(
        F.min("position").alias("position")
    )
    order = Window.partitionBy("niche").orderBy("fetched_at", "poll_id")
    polls = charts.select("poll_id", "niche", "fetched_at").distinct().select(
        "poll_id", F.lead("poll_id").over(order).alias("next_poll")
    )
    nothing = F.lit(None).cast("int")
    now = charts.select("poll_id", "niche", "video_id", "position", nothing.alias("previous_position"))
    later = charts.join(polls, "poll_id").filter("next_poll IS NOT NULL").select(
        F.col("next_poll").alias("poll_id"), "niche", "video_id",
        nothing.alias("position"), F.col("position").alias("previous_position"),
    )
    both = now.unionByName(later).groupBy("poll_id", "niche", "video_id").agg(
        F.max("position").alias("position"), F.max("previous_position").alias("previous_position")
    )
    move = (
        F.when(F.col("previous_position").isNull(), "new")
        .when(F.col("position").isNull(), "out")
        .when(F.col("position") < F.col("previous_position"), "up")
        .when(F.col("position") > F.col("previous_position"), "down")
        .otherwise("same")
    )
    return both.withColumn("move", move)


def video_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stages have each video, from search hit to trend table, and the last of them.

    Every stage marks its videos with a bit; the bits are joined before the
    shuffle, so a video with most of the snapshots weighs no more than others.
    """
    quarantined = load_table(spark, data_dir, "quarantine_store").select("video_id").unionByName(
        quality.rejected_rows(silver.labelled_silver(spark, data_dir)).select("video_id")
    )
    stages = {
        "searched": feed_ops.search_hits(load_table(spark, data_dir, "search_responses")),
        "detailed": feed_ops.flatten_details(load_table(spark, data_dir, "details_responses")),
        "delivered": parse_messages(load_table(spark, data_dir, "video_messages")),
        "stored": silver.bronze(spark, data_dir),
        "cleaned": silver.clean_snapshots(spark, data_dir),
        "quarantined": quarantined,
        "trending": gold.valid_rows(spark, data_dir),
    }
    marked = [rows.select("video_id", F.lit(1 << i).alias("bit")) for i, rows in enumerate(stages.values())]
    seen = reduce(DataFrame.unionByName, marked).filter("video_id IS NOT NULL")
    bits = seen.groupBy("video_id").agg(F.bit_or("bit").alias("bits"))
    names = F.array(*map(F.lit, stages))
    return bits.select(
        "video_id",
        *[(F.col("bits").bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(stages)],
        names[F.length(F.bin("bits")) - 1].alias("last_stage"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: lost offsets, unreadable messages, repeated and late events.

    Equal events are counted together first, which spreads a partition over
    all tasks.  An event is late when the broker took it more than an hour
    after its ingestion time.
    """
    messages = load_table(spark, data_dir, "video_messages")
    at = ["topic", "partition"]
    offsets = (
        messages.groupBy(*at, "offset").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*at)
        .agg(
            F.sum("n").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") + 1 - F.count("offset")).alias("missing_offsets"),
        )
    )
    due = parse_utc_timestamp("ingestion_time") + F.expr("INTERVAL 1 HOUR")
    events = parse_messages(messages, keep=[*at, "timestamp"])
    events = events.groupBy(*at, *EVENT_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("timestamp") > due).alias("late")
    )
    readable = F.coalesce(*[F.col(c).cast("string") for c in EVENT_FIELDS]).isNotNull()
    faults = events.groupBy(*at).agg(
        F.sum(F.when(readable, 0).otherwise(F.col("n"))).alias("unreadable"),
        F.sum(F.when(readable, F.col("n") - 1).otherwise(0)).alias("repeated"),
        F.sum("late").alias("late"),
    )
    return offsets.join(faults, at)
