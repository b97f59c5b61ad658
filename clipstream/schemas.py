"""Declared schemas for every table the jobs read or write.

Every schema is declared rather than inferred so that empty inputs still give
tables with the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a video event, as the producer serialises them.  Counters
# are 64-bit so that view counts beyond 2^31 survive parsing.
EVENT_FIELDS = (
    "video_id",
    "title",
    "channel",
    "published_at",
    "views",
    "likes",
    "niche",
    "ingestion_time",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("niche", T.StringType()),
        T.StructField("ingestion_time", T.StringType()),
    ]
)

# A message on the topic, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Key and value only: what the producer writes.
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("niche", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("processed_time", T.TimestampType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("validation_error", T.StringType())]
)

METRIC_FIELDS = [
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("hours_since_publish", T.DoubleType()),
    T.StructField("view_velocity", T.DoubleType()),
    T.StructField("log_views", T.DoubleType()),
    T.StructField("time_bucket", T.StringType()),
    T.StructField("trend_score", T.DoubleType()),
]

TRENDING_SCHEMA = T.StructType(SILVER_SCHEMA.fields + METRIC_FIELDS)

KEYWORD_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("avg_views", T.DoubleType()),
        T.StructField("avg_engagement", T.DoubleType()),
    ]
)

HASHTAG_SCHEMA = T.StructType(
    KEYWORD_METRICS_SCHEMA.fields + [T.StructField("hashtag", T.StringType())]
)

EXPECTATION_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
    ]
)

# Landed API responses: one row per call.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("niche", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``video_id STRING, views BIGINT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
