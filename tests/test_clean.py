import datetime as dt


from clipstream.operators import clean
from clipstream.schemas import EVENT_SCHEMA



def _messages(spark, values):
    return spark.createDataFrame(
        [(None if v is None else v.encode("utf-8"),) for v in values], "value binary"
    )


def test_parse_messages_nulls_out_bad_payloads(spark):
    # Deliberately broken payloads, made up for the test.
    values = [
        '{"message": "hello"}',
        '{"video_id": "v1", "title": "x"',
        "",
        None,
        "[1, 2]",
    ]
    rows = clean.parse_messages(_messages(spark, values)).collect()
    assert len(rows) == 5
    assert all(all(v is None for v in r) for r in rows)


def test_parse_messages_notices_anything_after_the_event(spark):
    # Made-up payloads: one event, then text that some parsers stop before.
    event = '{"video_id": "v1"}'
    tails = ["", " \n", " junk", ",{}] junk", ",0] junk", event, f",{event}", ",{\"video_id\":\"0\"}] junk"]
    rows = clean.parse_messages(_messages(spark, [event + tail for tail in tails])).collect()
    assert [r.video_id for r in rows] == ["v1", "v1", *[None] * 6]


def test_parse_messages_keeps_fields_and_64_bit_counters(spark):
    values = [
        '{"video_id": "v1", "title": "caf\\u00e9 \\ud83d\\udd25", "views": 3000000000, "likes": 5, "extra": 1}',
        '{"video_id": "v2", "views": "12", "likes": 1.5, "niche": "music"}',
        '{"video_id": "v3", "title": "日本語\\t\\n", "views": null}',
    ]
    rows = {r.video_id: r for r in clean.parse_messages(_messages(spark, values)).collect()}
    assert rows["v1"].title == "café 🔥"
    assert rows["v1"].views == 3_000_000_000 and rows["v1"].likes == 5
    assert rows["v2"].views is None and rows["v2"].likes is None and rows["v2"].niche == "music"
    assert rows["v3"].title == "日本語\t\n" and rows["v3"].views is None


def _bronze(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_clean_snapshots_drops_and_normalises(spark):
    rows = [
        ("a", "  Fast PASTA  ", "  Home Kitchen ", "2024-01-01T10:00:00+02:00", 10, 1, "c", "2024-01-02 00:00:00"),
        ("b", "\tTab\n", "x", "not-a-date", 3_000_000_000, 0, "c", "2024-01-02 00:00:00"),
        ("c", "neg", "x", "2024-01-01T00:00:00Z", -1, 0, "c", "2024-01-02 00:00:00"),
        ("d", "neg", "x", "2024-01-01T00:00:00Z", 1, -1, "c", "2024-01-02 00:00:00"),
        (None, "no id", "x", "2024-01-01T00:00:00Z", 1, 1, "c", "2024-01-02 00:00:00"),
        ("e", None, None, "", 0, None, None, None),
        ("f", "ΟΔΟΣ İstanbul", "y", "2024-01-01T10:00:00.000Z", 5, 5, None, "2024-01-02"),
    ]
    out = {r.video_id: r for r in clean.clean_snapshots(_bronze(spark, rows), "2024-01-31 00:00:00").collect()}
    assert set(out) == {"a", "b", "f"}
    assert out["a"].title == "fast pasta" and out["a"].channel == "Home Kitchen"
    assert out["a"].published_at == dt.datetime(2024, 1, 1, 8, 0)
    assert out["b"].title == "\ttab\n" and out["b"].published_at is None
    assert out["b"].views == 3_000_000_000
    assert out["f"].title == "οδος i̇stanbul"
    assert out["f"].ingestion_time is None
    assert out["a"].processed_time == dt.datetime(2024, 1, 31)


def test_silver_dedup_takes_first_by_total_order(spark):
    rows = [
        ("v", "late", "c", "2024-01-01T00:00:00Z", 1, 1, "n", "2024-01-03 00:00:00"),
        ("v", "b", "c", "2024-01-01T00:00:00Z", 5, 1, "n", "2024-01-02 00:00:00"),
        ("v", "a", "c", "2024-01-01T00:00:00Z", 5, 1, "n", "2024-01-02 00:00:00"),
        ("v", "z", "c", "2024-01-01T00:00:00Z", 9, 1, "n", "2024-01-02 00:00:00"),
        ("w", "no time", "c", "2024-01-01T00:00:00Z", 1, 1, "n", None),
        ("w", None, "c", "2024-01-01T00:00:00Z", 1, 1, "n", "2024-01-05 00:00:00"),
        ("W", "case", "c", "2024-01-01T00:00:00Z", 1, 1, "n", None),
    ]
    cleaned = clean.clean_snapshots(_bronze(spark, rows).repartition(3), "2024-01-31 00:00:00")
    out = {r.video_id: r for r in clean.silver_dedup(cleaned).collect()}
    assert out["v"].title == "z"
    assert out["w"].title is None
    assert out["W"].title == "case"


def test_drop_reason_counts_laws(spark):
    rows = [
        (None, "t", "c", None, 1, 1, None, None),
        ("a", "t", "c", None, None, 1, None, None),
        ("a", "t", "c", None, 1, -1, None, None),
        ("a", "t", "c", None, 1, 1, None, "2024-01-01 00:00:00"),
        ("a", "t", "c", None, 1, 1, None, "2024-01-01 00:00:00"),
        ("b", "t", "c", None, 2, 1, None, None),
    ]
    out = dict(clean.drop_reason_counts(_bronze(spark, rows)).collect())
    assert out == {"null_video_id": 1, "bad_views": 1, "bad_likes": 1, "kept": 2, "duplicate": 1}


def test_time_text_with_a_trailing_line_feed_is_no_time(spark):
    from clipstream.functions.times import parse_utc_timestamp

    df = spark.createDataFrame([("2026-01-01T00:00:00Z",), ("2026-01-01T00:00:00Z\n",), ("2026-01-01 00:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_utc_timestamp("t")).collect()] == [False, True, True]
