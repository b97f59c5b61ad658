import json
import os

from clipstream.config import DEFAULT_AS_OF, Layout
from clipstream.operators.clean import clean_snapshots, parse_messages, silver_dedup
from clipstream.operators.keywords import join_keywords
from clipstream.operators.quality import label_errors
from clipstream.plans import gold
from clipstream.plans.validate import VALID, recover_quarantined, validate_silver_rows
from clipstream.sources.tables import load_table
from tests.helpers import spark_rows

TABLES = ("bronze_videos", "silver_videos", "valid_silver_videos", "quarantine_videos",
          "gold_trending_videos", "gold_keywords", "gold_hashtags")


def _snapshot(spark, layout):
    return {t: spark_rows(spark.read.table(layout.name(t))) for t in TABLES}


def test_recovery_wins_back_videos_with_a_later_good_snapshot(spark, tmp_path):
    day = "2024-01-0{} 00:00:00"
    rows = [
        ("late", None, 1, 1), ("late", "second", 2, 5), ("late", "third", 3, 9),
        ("never", None, 1, 1), ("never", None, 2, 2),
        ("fine", "first", 1, 1), ("fine", None, 2, 2),
    ]
    bronze = spark.createDataFrame(
        [(v, t, "c", day.format(1), n, 0, "music", day.format(d)) for v, t, d, n in rows],
        "video_id string, title string, channel string, published_at string, views long, likes long,"
        " niche string, ingestion_time string",
    )
    cleaned = clean_snapshots(bronze, DEFAULT_AS_OF)
    layout = Layout(str(tmp_path / "lake"), database=None)
    validate_silver_rows(spark, silver_dedup(cleaned), layout)

    def recover():
        found = recover_quarantined(spark, cleaned, layout).collect()
        valid = spark.read.parquet(layout.path(VALID)).collect()
        return {(r.video_id, r.outcome, r.title, r.views) for r in found}, sorted((r.video_id, r.title) for r in valid)

    valid = [("fine", "first"), ("late", "second")]
    assert recover() == ({("late", "recovered", "second", 5), ("never", "waiting", None, None)}, valid)
    # The next run finds the video in the valid table and adds nothing.
    assert recover() == ({("late", "valid", "second", 5), ("never", "waiting", None, None)}, valid)


def test_bucketed_trend_table_is_joined_in_place(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    valid, stops = gold.valid_videos(spark, data_dir), load_table(spark, data_dir, "stop_words")
    layouts = [Layout(str(tmp_path / name), database=f"buckets_{name}") for name in ("plain", "parts")]
    plain = gold.refresh_gold(spark, valid, stops, layouts[0], DEFAULT_AS_OF)
    for buckets in (8, 9, 8, None, 8):  # other numbers take over the same name
        parts = gold.refresh_gold(spark, valid, stops, layouts[1], DEFAULT_AS_OF, trend_buckets=buckets)
        for name, table in plain.items():
            assert spark_rows(spark.read.table(layouts[1].name(name))) == spark_rows(table)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keywords = gold.keyword_rows(spark, data_dir).select("video_id", "keyword")
        joined = {k: join_keywords(keywords, t["gold_trending_videos"]) for k, t in (("plain", plain), ("parts", parts))}
        shuffles = {k: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for k, df in joined.items()}
        assert shuffles["parts"] == shuffles["plain"] - 1
        assert spark_rows(joined["plain"]) == spark_rows(joined["parts"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
