"""Producer jobs: from polled search and details responses to topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.operators import feed
from clipstream.plans.store import fresh_layout
from clipstream.schemas import PUBLISHED_SCHEMA
from clipstream.sources.small import broadcast_if_small
from clipstream.sources.tables import load_table
from clipstream.sources.topic import FileTopic, write_messages


def _search(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_responses")


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "details_responses")


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ids of each search response, with their positions."""
    return feed.search_hits(_search(spark, data_dir))


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One video event per details item."""
    return feed.flatten_details(_details(spark, data_dir))


def hits_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.lookup_details(
        feed.flatten_details(_details(spark, data_dir)), feed.search_hits(_search(spark, data_dir))
    )


def details_for_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail events of the videos the same poll's search returned."""
    return hits_details(spark, data_dir)


def unseen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First detail event of each video not yet stored in bronze."""
    stored = load_table(spark, data_dir, "video_snapshots")
    return feed.unseen_events(hits_details(spark, data_dir), stored)


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's event from the first poll that returned it."""
    return feed.feed_events(_search(spark, data_dir), _details(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events encoded as keyed messages, written to a file topic and read back."""
    topic = FileTopic(fresh_layout(spark, "publish_messages").path("topic"))
    write_messages(feed.encode_messages(feed_events(spark, data_dir)), topic)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(topic.path)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: videos searched, how many got a details item, how many are new to bronze.

    Monitors the poller: a drop in details coverage points at failing details
    calls, and the new-video count shows how much each poll adds.
    """
    search = _search(spark, data_dir)
    hits = feed.search_hits(search).select("poll_id", "video_id").distinct()
    details = (
        feed.flatten_details(_details(spark, data_dir))
        .select("poll_id", "video_id")
        .filter(F.col("video_id").isNotNull())
        .distinct()
        .withColumn("_detailed", F.lit(True))
    )
    stored = load_table(spark, data_dir, "video_snapshots").select("video_id")
    wanted = broadcast_if_small(hits.select("video_id").distinct())
    seen = stored.join(wanted, "video_id", "left_semi").distinct().withColumn("_seen", F.lit(True))
    flags = hits.join(details, ["poll_id", "video_id"], "left").join(seen, "video_id", "left")
    per_poll = flags.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("searched"),
        F.count_if(F.col("_detailed").isNotNull()).alias("with_details"),
        F.count_if(F.col("_seen").isNull()).alias("new_videos"),
    )
    polls = search.select("poll_id", "niche", "fetched_at")
    out = polls.join(per_poll, "poll_id", "left")
    return out.select(
        "poll_id",
        "niche",
        "fetched_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("searched", "with_details", "new_videos")],
    )
