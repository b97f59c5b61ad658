"""Plan checks: Python runs only in the embedding scorer; filters reach the scan."""

import os

import pytest

from clipstream.plans import feed, gold, silver
from tests.helpers import spark_rows

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    silver.clean_snapshots, silver.silver_clean_dedup, silver.silver_drop_counts,
    silver.expectation_report, silver.quarantine_summary, silver.audit_bronze_rows,
    gold.trend_scores_two_term, gold.top_trending_videos, gold.top_engagement_videos,
    gold.bucket_summary, gold.top_per_bucket, gold.top_per_niche_by_score, gold.top_per_niche,
    gold.trending_with_row_id, gold.keyword_candidates, gold.tfidf_keywords,
    gold.keyword_frequency, gold.niche_summary, gold.keyword_trend_scores,
    feed.search_hits, feed.flatten_details, feed.details_for_hits, feed.unseen_events, feed.feed_events,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_embedding_scorer_is_the_python_step(spark, data_root):
    plan = _plan(gold.embedding_keywords(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan


def test_cleaning_filters_reach_the_scan(spark, data_root):
    plan = _plan(silver.clean_snapshots(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(views), IsNotNull(likes), IsNotNull(video_id), GreaterThanOrEqual(views,0)" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (spark_rows(silver.silver_clean_dedup(spark, data_dir)), spark_rows(gold.tfidf_keywords(spark, data_dir)))
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    jobs = [silver.clean_snapshots, silver.approx_distinct_videos, feed.flatten_details, gold.trend_scores_two_term]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(tuple(str(v) for v in r) for r in job(spark, data_dir).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_feed_coverage_laws(spark, data_root):
    rows = feed.feed_coverage(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(r.searched >= r.with_details >= 0 and 0 <= r.new_videos <= r.searched for r in rows)
    assert len({r.poll_id for r in rows}) == len(rows)
