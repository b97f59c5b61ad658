import datetime as dt

from clipstream.operators import quality
from clipstream.schemas import QUARANTINE_SCHEMA, SILVER_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_labels_follow_rule_order(spark):
    rows = [
        ("ok", "", "c", T0, 0, 0, "n", T0, T0),
        (None, None, "c", T0, 1, 1, "n", T0, T0),
        ("t", None, "c", T0, -1, 1, "n", T0, T0),
        ("nv", "x", "c", T0, -1, -1, "n", T0, T0),
        ("nl", "x", "c", None, 1, -1, "n", T0, T0),
        ("np", "x", "c", None, 1, 1, "n", T0, T0),
        ("mv", "x", "c", T0, None, 1, "n", T0, T0),
        ("ml", "x", "c", T0, 1, None, "n", T0, T0),
    ]
    df = _silver(spark, rows)
    labels = {r.video_id: r.validation_error for r in quality.label_errors(df).collect()}
    assert labels == {
        "ok": None,
        None: "missing_video_id",
        "t": "missing_title",
        "nv": "negative_views",
        "nl": "negative_likes",
        "np": "missing_published_at",
        "mv": "missing_views",
        "ml": "missing_likes",
    }
    valid, rejected = quality.split_valid(df)
    assert valid.count() + rejected.count() == df.count()
    assert [r.video_id for r in valid.collect()] == ["ok"]


def test_expectation_report_counts_and_empty_input(spark):
    rows = [
        ("a", None, "c", T0, -1, None, "n", T0, T0),
        ("b", "x", "c", None, 5, 2, "n", T0, T0),
    ]
    report = {(r.rule, r.column_name): r for r in quality.expectation_report(_silver(spark, rows)).collect()}
    assert len(report) == 5
    assert report[("not_null", "title")].unexpected_count == 1
    assert report[("not_null", "title")].unexpected_percent == 50.0
    assert report[("between", "views")].unexpected_count == 1
    assert report[("between", "likes")].unexpected_percent == 0.0
    assert report[("between", "likes")].element_count == 2
    assert report[("not_null", "video_id")].success is True
    empty = quality.expectation_report(_silver(spark, [])).collect()
    assert len(empty) == 5
    assert all(r.element_count == 0 and r.unexpected_percent is None and r.success for r in empty)


def test_unseen_rejections_is_null_safe_and_idempotent(spark):
    stored_rows = [
        ("a", None, "c", T0, 1, 1, None, T0, T0, "missing_title"),
        ("a", None, "c", T0, 1, 1, None, T0, T0, "missing_title"),
    ]
    new_rows = [
        ("a", None, "c", T0, 1, 1, None, T0, dt.datetime(2024, 2, 1), "missing_title"),
        ("b", "x", "c", None, 1, 1, None, T0, dt.datetime(2024, 2, 1), "missing_published_at"),
    ]
    stored = spark.createDataFrame(stored_rows, QUARANTINE_SCHEMA)
    new = spark.createDataFrame(new_rows, QUARANTINE_SCHEMA)
    fresh = quality.unseen_rejections(new, stored).collect()
    assert [r.video_id for r in fresh] == ["b"]
    after = stored.unionByName(quality.unseen_rejections(new, stored))
    assert quality.unseen_rejections(new, after).count() == 0
