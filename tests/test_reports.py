import datetime as dt
import json
import math

import pytest

from clipstream.plans import feed, gold, reports, silver
from clipstream.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, QUARANTINE_SCHEMA, RESPONSE_SCHEMA
from tests.helpers import norm_rows, spark_rows

T0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_delivery_audit_counts_each_fault(spark, tmp_path):
    # Made-up messages, some deliberately broken.
    def event(vid, at="2024-01-01 12:00:00"):
        return json.dumps({"video_id": vid, "title": "t", "views": 1, "likes": 1, "ingestion_time": at}).encode()

    values = {
        0: {3: event("a"), 4: event("a"), 6: event("a"), 7: b"{broken", 9: None, 10: event("b", "2024-01-01 10:59:59")},
        1: {0: event("a"), 1: event("c", "2024-01-01 11:00:00"), 2: event("d", None)},
    }
    rows = [(b"k", v, "t", p, o, T0, 0) for p, offsets in values.items() for o, v in offsets.items()]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "video_messages.parquet"))
    found = reports.delivery_audit(spark, str(tmp_path)).orderBy("partition").collect()
    assert [tuple(r) for r in found] == [("t", 0, 6, 3, 10, 2, 2, 2, 1), ("t", 1, 3, 0, 2, 0, 0, 0, 0)]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Six made-up videos and four polls, with nulls, ties, repeats and a broken response."""
    folder = str(tmp_path_factory.mktemp("tables"))
    old, night = "2026-11-29T22:00:00Z", "2026-11-30 "
    late = ("a", "red fox", "X", "2026-11-30T23:00:00Z", 300, 20, "n1", "2026-12-01 00:30:00")
    snapshots = [
        ("a", "red fox", "X", "2026-11-30T23:00:00Z", 100, 10, "n1", night + "23:30:00"), late, late,
        ("b", "red owl", " X ", "2026-11-30T22:00:00Z", 400, 0, "n1", night + "23:40:00"),
        ("c", "the owl", None, old, 0, 0, None, night + "10:00:00"),
        ("d", None, "Y", old, 5, 1, "n1", night + "11:00:00"),
        ("e", "red", "Y", None, 7, 1, "n2", None),
        (None,) * 8,
    ]
    first = dt.datetime(2026, 11, 29, tzinfo=dt.timezone.utc)
    hours = [first + dt.timedelta(hours=h) for h in range(40)]
    lost = ("z", None, "Y", None, 5, 1, "n1", first, first, "missing_title")
    stored = [("d", None, "Y", hours[22], 5, 1, "n1", hours[35], first, "missing_title"), lost, lost]

    def search(*ids):
        return json.dumps({"items": [{"id": {"videoId": i}} for i in ids]})

    def details(*ids):
        return json.dumps({"items": [{"id": i} for i in ids]})

    searches = [(1, "n1", hours[0], search("a", "b", "q")), (2, "n1", hours[1], search("b", "a", "r")),
                (3, "n1", hours[2], "{broken"), (4, None, hours[3], search("q", "q"))]
    tables = {
        "video_snapshots": (snapshots, EVENT_SCHEMA), "quarantine_store": (stored, QUARANTINE_SCHEMA),
        "stop_words": ([("the",)], "word string"), "search_responses": (searches, RESPONSE_SCHEMA),
        "details_responses": ([(1, "n1", hours[0], details("a", "q")), (2, "n1", hours[1], details("b", "a", "x"))], RESPONSE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


SUNDAY, MONDAY, TUESDAY = (dt.date(2026, 11, 29) + dt.timedelta(days=d) for d in range(3))
# One and two hours old: half the velocity, 0.3 of the engagement, 0.2 of ln(views + 1).
FOX = 0.5 * 100 + 0.3 * 0.1 + 0.2 * math.log(101)
OWL = 0.5 * 200 + 0.2 * math.log(401)
EXPECTED = {
    gold.niche_summary: [("n1", 2, 250.0, 0.05, (FOX + OWL) / 2), (None, 1, 0.0, None, None)],
    gold.channel_summary: [("X", 2, 500, 250.0, 0.05, (FOX + OWL) / 2), (None, 1, 0, 0.0, None, None)],
    gold.keyword_velocity: [("fox", MONDAY, 1, 100.0), ("owl", SUNDAY, 1, 0.0), ("owl", MONDAY, 1, 200.0), ("red", MONDAY, 2, 150.0)],
    gold.keyword_trend_scores: [("fox", 1, FOX), ("owl", 2, OWL), ("red", 2, (FOX + OWL) / 2)],
    silver.quarantine_trend: [("missing_published_at", None, 1, 1), ("missing_title", SUNDAY, 2, 1), ("missing_title", MONDAY, 1, 1)],
    silver.channel_growth: [("X", 2, 200, 100.0, 200), ("Y", 1, 0, 0.0, 0), (None, 1, 0, 0.0, 0)],
    reports.niche_share_by_day: [
        (None, "n2", 1, 1, 1.0, 1.0), (MONDAY, "n1", 3, 3, 0.75, 0.75), (MONDAY, None, 1, 1, 0.25, 0.25), (TUESDAY, "n1", 2, 1, 1.0, 1.0),
    ],
    reports.daily_view_gains: [
        ("a", MONDAY, 100, 10, None, None, None), ("a", TUESDAY, 300, 20, MONDAY, 200, 10),
        ("b", MONDAY, 400, 0, None, None, None), ("c", MONDAY, 0, 0, None, None, None), ("d", MONDAY, 5, 1, None, None, None),
    ],
    reports.publish_slots: [("n1", 1, 22, 1, 200.0, 0.0), ("n1", 1, 23, 1, 100.0, 0.1), (None, 7, 22, 1, 0.0, None)],
    reports.related_hashtags: [("#fox", "#red", 1, 1.0, 1), ("#owl", "#red", 1, 0.5, 1), ("#red", "#fox", 1, 0.5, 1), ("#red", "#owl", 1, 0.5, 2)],
    reports.chart_moves: [
        (1, "n1", "a", 1, None, "new"), (1, "n1", "b", 2, None, "new"), (1, "n1", "q", 3, None, "new"),
        (2, "n1", "a", 2, 1, "down"), (2, "n1", "b", 1, 2, "up"), (2, "n1", "q", None, 3, "out"), (2, "n1", "r", 3, None, "new"),
        (4, None, "q", 1, None, "new"),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_by_hand(spark, small_tables, job):
    assert spark_rows(job(spark, small_tables)) == norm_rows(EXPECTED[job])


def test_feed_coverage_by_hand(spark, small_tables):
    got = feed.feed_coverage(spark, small_tables).drop("fetched_at")
    assert spark_rows(got) == [(1, "n1", 3, 2, 1), (2, "n1", 3, 2, 1), (3, "n1", 0, 0, 0), (4, None, 1, 0, 1)]
