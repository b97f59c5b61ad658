"""Batch silver and data-quality reports over the bronze snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.config import DEFAULT_AS_OF
from clipstream.functions.text import clean_channel, clean_title
from clipstream.functions.times import parse_utc_timestamp, utc_date
from clipstream.operators import clean, quality
from clipstream.operators.clean import stamp_processed
from clipstream.operators.distinct import approx_distinct_counts
from clipstream.schemas import SILVER_COLUMNS
from clipstream.sources.tables import load_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "video_snapshots")


def clean_rows(bronze_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clean.clean_snapshots(bronze_rows, as_of)


def silver_rows(bronze_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clean.silver_dedup(clean.clean_snapshots(bronze_rows, as_of))


def labelled_rows(bronze_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.label_errors(silver_rows(bronze_rows, as_of))


def valid_rows(bronze_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.valid_rows(labelled_rows(bronze_rows, as_of))


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows cleaned as silver does before dedup."""
    return clean_rows(bronze(spark, data_dir))


def silver_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch silver: each video's first cleaned snapshot under a total order."""
    return silver_rows(bronze(spark, data_dir))


def silver_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per drop reason (null id, bad counters, duplicate) or kept."""
    return clean.drop_reason_counts(bronze(spark, data_dir))


def labelled_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with the first validation rule each breaks, or NULL."""
    return labelled_rows(bronze(spark, data_dir))


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five expectations over silver: rows checked, failing, passed."""
    return quality.expectation_report(silver_rows(bronze(spark, data_dir)))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per validation outcome (NULL = valid)."""
    return quality.outcome_counts(labelled_rows(bronze(spark, data_dir)))


def audit_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bronze row, converted, with its first broken rule; nothing dropped."""
    rows = bronze(spark, data_dir).withColumns(
        {
            "title": clean_title("title"),
            "channel": clean_channel("channel"),
            "published_at": parse_utc_timestamp("published_at"),
            "ingestion_time": parse_utc_timestamp("ingestion_time"),
        }
    )
    rows = stamp_processed(rows, DEFAULT_AS_OF).select(*SILVER_COLUMNS)
    return quality.label_errors(rows)


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per niche and UTC ingestion day.

    One sketch per group, merged map-side, so the cost per group is fixed
    however many snapshots a niche or day holds.
    """
    rows = clean_rows(bronze(spark, data_dir)).select(
        "niche", utc_date("ingestion_time").alias("day"), "video_id"
    )
    return approx_distinct_counts(rows, ["niche", "day"], "video_id", name="approx_videos")


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per rule and UTC ingestion day: stored plus this run's new ones.

    New rejections are those the quarantine append would add (no stored row
    equals them outside ``processed_time``), so the counts describe the table
    after the next append.
    """
    stored = quality.conform(load_table(spark, data_dir, "quarantine_store"))
    new = quality.unseen_rejections(
        quality.conform(quality.rejected_rows(labelled_rows(bronze(spark, data_dir)))), stored
    )
    rows = stored.unionByName(new)
    return rows.groupBy("validation_error", utc_date("ingestion_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("video_id").alias("videos")
    )


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: videos and the views they gained between first and latest snapshot.

    Over cleaned bronze snapshots with an ingestion time, a video's first
    snapshot is its earliest (ties: fewer views) and its latest the most
    recent (ties: more views, then the greater channel name); its growth is
    the difference in views, and it counts toward its latest channel.  Both
    ends are per-video aggregates, so a video with most of the snapshots
    combines map-side.  Ranks channels by growth rather than lifetime views.
    """
    rows = clean_rows(bronze(spark, data_dir)).filter(F.col("ingestion_time").isNotNull())
    ends = rows.groupBy("video_id").agg(
        F.min(F.struct("ingestion_time", "views")).alias("_first"),
        F.max(F.struct("ingestion_time", "views", "channel")).alias("_last"),
    )
    growth = ends.select(
        F.col("_last.channel").alias("channel"),
        (F.col("_last.views") - F.col("_first.views")).alias("growth"),
    )
    return growth.groupBy("channel").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("growth").alias("total_growth"),
        F.avg(F.col("growth").cast("double")).alias("avg_growth"),
        F.max("growth").alias("max_growth"),
    )
