"""One scheduled refresh: streams drain, then validation and gold rebuild.

Stages run in dependency order and share nothing but tables:

1. bronze stream: topic -> bronze (available-now, checkpointed)
2. silver stream: bronze -> silver (clean, watermark, first-wins dedup)
3. validation: silver -> valid table (overwrite) and quarantine (append);
   quarantined videos come back with a later snapshot that passes
4. gold: valid -> trend, keyword and hashtag tables (overwrite), one as_of

A second refresh with no new messages and the same ``as_of`` changes no
table: the streams find nothing new, quarantine appends nothing and the
overwrites rewrite the same rows.

``run_schedule`` puts the producer in front: it publishes what the feed has
returned since the last run, and then refreshes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clipstream.config import RefreshConfig
from clipstream.operators.clean import clean_snapshots
from clipstream.plans.gold import refresh_gold
from clipstream.plans.validate import validate_silver_rows
from clipstream.schemas import SILVER_SCHEMA
from clipstream.sources.tables import ensure_database, table_or_empty
from clipstream.sources.topic import Topic
from clipstream.streaming.bronze import BRONZE, ingest_bronze, read_bronze
from clipstream.streaming.feed import publish_feed
from clipstream.streaming.silver import SILVER, default_salt_buckets, refine_silver


def run_refresh(
    spark: SparkSession,
    config: RefreshConfig,
    topic: Topic,
    stop_words: DataFrame | None,
) -> dict[str, object]:
    """Run every stage once; returns progress reports and the stored tables."""
    layout = config.layout
    as_of = config.as_of or dt.datetime.now(dt.timezone.utc)
    buckets = config.dedup_salt_buckets or default_salt_buckets(spark)
    if layout.database:
        ensure_database(spark, layout.database, layout.database_location)
    bronze_progress = ingest_bronze(spark, topic, layout)
    silver_progress = refine_silver(
        spark, layout.path(BRONZE), layout, config.watermark, salt_buckets=buckets
    )
    silver = table_or_empty(spark, layout.path(SILVER), SILVER_SCHEMA, layout.fmt)
    validated = validate_silver_rows(spark, silver, layout, snapshots=clean_snapshots(read_bronze(spark, layout)))
    gold = refresh_gold(
        spark, validated["valid"], stop_words, layout, as_of, config.top_n_keywords, config.trend_buckets
    )
    return {
        "bronze_progress": bronze_progress,
        "silver_progress": silver_progress,
        "expectations": validated["report"],
        "valid": validated["valid"],
        "quarantine": validated["quarantine"],
        **gold,
    }


def run_schedule(
    spark: SparkSession,
    config: RefreshConfig,
    search_path: str,
    details_path: str,
    topic: Topic,
    stop_words: DataFrame | None,
) -> dict[str, object]:
    """One run of the whole system: publish the feed's new videos, then refresh.

    ``search_path`` and ``details_path`` are where the poller lands its
    responses.  A scheduler calls this every few minutes; each run continues
    from the last.  Without ``config.as_of`` all tables of a run are scored at
    the same current time.
    """
    published = publish_feed(spark, search_path, details_path, topic, config.layout)
    return {"feed_progress": published, **run_refresh(spark, config, topic, stop_words)}
