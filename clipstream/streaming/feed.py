"""Responses -> topic: the producer as a stream.

Search and details responses land as two streams.  The items of a details
response are joined to their poll's search response whichever lands first
(stream-stream inner join on ``poll_id``) and kept when the search listed them.
Of the videos of a batch, those published before are left out, and each other
one is published as the first poll returned it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.config import Layout
from clipstream.operators.feed import (
    encode_messages,
    flatten_details,
    response_items,
    string_video_id,
)
from clipstream.schemas import PUBLISHED_SCHEMA, RESPONSE_SCHEMA
from clipstream.sources.tables import append_rows, read_table_stream, table_or_empty
from clipstream.sources.topic import FileTopic, Topic, write_messages
from clipstream.streaming.lookup import append_new_keys

FEED = "feed_publisher"
# The keys sent to a broker, which cannot be searched for them.
PUBLISHED = "published_videos"


def search_id_lists(search: DataFrame) -> DataFrame:
    """``(hit_poll_id, hit_ids)``: the ids each search listed."""
    ids = F.transform(response_items("body"), string_video_id)
    return search.select(
        F.col("poll_id").alias("hit_poll_id"),
        F.filter(ids, lambda x: x.isNotNull()).alias("hit_ids"),
    )


def feed_event_stream(search: DataFrame, details: DataFrame) -> DataFrame:
    """The events of all videos that their poll's search listed.

    Responses are reduced to the fields in use before the join.  It keeps them
    all, so a details row finds its search row however late either lands.
    """
    events = flatten_details(details, keep=["fetched_at"])
    pairs = events.join(search_id_lists(search), F.col("poll_id") == F.col("hit_poll_id"))
    return pairs.filter("array_contains(hit_ids, video_id)").drop("hit_poll_id", "hit_ids")


def publish_feed(
    spark: SparkSession,
    search_path: str,
    details_path: str,
    topic: Topic,
    layout: Layout,
    search_file: str | None = None,
    details_file: str | None = None,
) -> list[dict]:
    """Drain newly landed responses and publish their new videos to ``topic``.

    No video is published twice, whatever the runs.  A broker can get messages
    again if a run fails between sending them and noting their keys.
    """
    search = read_table_stream(spark, search_path, RESPONSE_SCHEMA, "parquet", search_file)
    details = read_table_stream(spark, details_path, RESPONSE_SCHEMA, "parquet", details_file)
    sent = topic.path if isinstance(topic, FileTopic) else layout.path(PUBLISHED)

    def published() -> DataFrame:
        return table_or_empty(spark, sent, PUBLISHED_SCHEMA).select(F.col("key").cast("string").alias("video_id"))

    def publish(events: DataFrame) -> None:
        messages = encode_messages(events)
        if not isinstance(topic, FileTopic):
            messages = messages.persist()
        write_messages(messages, topic)
        if not isinstance(topic, FileTopic):
            append_rows(messages.select("key", F.lit(None).cast("binary").alias("value")), sent)
            messages.unpersist()

    return append_new_keys(
        feed_event_stream(search, details), "video_id", ["fetched_at", "poll_id", "position"],
        published, publish, layout.checkpoint(FEED),
    )
