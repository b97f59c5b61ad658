import datetime as dt
import json

from clipstream.operators import feed
from clipstream.operators.clean import parse_messages
from clipstream.schemas import RESPONSE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def _responses(spark, bodies):
    rows = [(i, "music", T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _search_body(*ids):
    items = [{"kind": "video", "id": ({"kind": "video", "videoId": i} if i else {"kind": "channel"})} for i in ids]
    return json.dumps({"items": items, "pageInfo": {}})


def test_search_hits_positions_and_bad_bodies(spark):
    # Made-up response bodies, some deliberately broken.
    bodies = [
        _search_body("a", None, "b", "a"),
        '{"error": {"code": 403}}',
        '{"items": []}',
        '{"items": [{"id": {"videoId": "x"}}',
        '{"pageInfo": {}}',
    ]
    got = sorted((r.poll_id, r.position, r.video_id) for r in feed.search_hits(_responses(spark, bodies)).collect())
    assert got == [(0, 1, "a"), (0, 3, "b"), (0, 4, "a")]


def test_search_hits_notice_anything_after_the_body(spark):
    # Made-up bodies: one response, then text that some parsers stop before.
    body = _search_body("a")
    tails = ["", "\n", " junk", ",0] junk", ",{}] junk", body, f",{body}", ',"0"] junk']
    got = feed.search_hits(_responses(spark, [body + tail for tail in tails])).collect()
    assert sorted(r.poll_id for r in got) == [0, 1]


def _details_body(*items):
    return json.dumps({"items": list(items)})


def _item(vid, title="T", views="10", likes="2"):
    stats = {"viewCount": views}
    if likes is not None:
        stats["likeCount"] = likes
    return {"kind": "video", "id": vid, "snippet": {"publishedAt": "2024-01-01T00:00:00Z", "title": title, "channelTitle": " Ch "}, "statistics": stats}


def test_flatten_details_counters_and_text(spark):
    # Made-up details bodies; the last one is deliberately truncated.
    bodies = [_details_body(_item("a", "  Mixed Case\t", "3000000000", None), _item("b", views="1.5", likes="abc")), "{bad"]
    rows = {r.video_id: r for r in feed.flatten_details(_responses(spark, bodies)).collect()}
    assert rows["a"].title == "  Mixed Case\t" and rows["a"].channel == " Ch "
    assert rows["a"].views == 3_000_000_000 and rows["a"].likes == 0
    assert rows["b"].views == 0 and rows["b"].likes == 0 and rows["b"].position == 2
    assert rows["a"].ingestion_time == "2024-01-01 12:00:00"


def test_feed_events_publish_each_video_once(spark):
    search = _responses(spark, [_search_body("a", "b"), _search_body("b", "c"), _search_body("a")])
    details = _responses(spark, [
        _details_body(_item("a"), _item("b"), _item("z")),
        _details_body(_item("b", "later"), _item("c")),
        _details_body(_item("a", "later")),
    ])
    got = {r.video_id: (r.poll_id, r.title) for r in feed.feed_events(search, details).collect()}
    assert got == {"a": (0, "T"), "b": (0, "T"), "c": (1, "T")}


def test_unseen_events_skip_stored_ids(spark):
    search = _responses(spark, [_search_body("a", "b")])
    details = _responses(spark, [_details_body(_item("a"), _item("b"))])
    stored = spark.createDataFrame([("a",), (None,), ("a",)], "video_id string")
    hits = feed.lookup_details(feed.flatten_details(details), feed.search_hits(search))
    assert [r.video_id for r in feed.unseen_events(hits, stored).collect()] == ["b"]


def test_encode_then_parse_round_trips(spark):
    # Made-up events with non-ASCII text, tabs, newlines and a NULL field.
    rows = [
        ("v1", "日本語 \t tab\nline \"q\" 🔥", None, "2024-01-01T00:00:00Z", 3_000_000_000, 0, "music", "2024-01-01 00:00:00"),
        ("v2", None, "ch", None, None, 5, None, None),
    ]
    events = spark.createDataFrame(
        rows,
        "video_id string, title string, channel string, published_at string, views bigint, likes bigint, niche string, ingestion_time string",
    )
    messages = feed.encode_messages(events)
    decoded = json.loads(messages.collect()[1].value.decode("utf-8"))
    assert set(decoded) == {"video_id", "title", "channel", "published_at", "views", "likes", "niche", "ingestion_time"}
    assert decoded["title"] is None
    back = {tuple(r) for r in parse_messages(messages).collect()}
    assert back == set(rows)
    assert {r.key for r in messages.collect()} == {b"v1", b"v2"}


def test_search_hits_need_string_ids(spark):
    # Made-up bodies with ids of the wrong JSON type.
    bodies = ['{"items": [{"id": {"videoId": 12}}, {"id": {"videoId": "ok"}}, null, {"id": "x"}]}', '{"items": {"a": 1}}', "[1, 2]"]
    got = [(r.position, r.video_id) for r in feed.search_hits(_responses(spark, bodies)).collect()]
    assert got == [(2, "ok")]


def test_only_whole_json_objects_are_responses(spark):
    # Made-up bodies: valid JSON with something wrong around or inside it.
    good = _details_body(_item("a"))
    bodies = [good + " ", good + " xyz", good + good, good + "," + good, good + "],[1", "[" + good + "]",
              good.replace('"', "'"), "", None, '{"items": {"id": "x"}}', '{"items": ["s", {"id": "z"}, null]}']
    got = [(r.poll_id, r.position, r.video_id) for r in feed.flatten_details(_responses(spark, bodies)).collect()]
    assert sorted(got, key=str) == [(0, 1, "a"), (10, 1, None), (10, 2, "z"), (10, 3, None)]
    search = _search_body("a")
    hits = feed.search_hits(_responses(spark, [search, search + " xyz", search + search, search.replace('"', "'")]))
    assert [(r.poll_id, r.video_id) for r in hits.collect()] == [(0, "a")]


def test_only_whole_json_objects_are_messages(spark):
    # Made-up payloads, some deliberately corrupted.
    good = b'{"video_id": "a", "title": "T", "views": "7", "likes": 3, "extra": {"x": 1}}'
    bad = [good + b" xyz", good + good, good + b"," + good, good + b"],[1", good.replace(b'"', b"'"), good[:-1], b"", None,
           good.replace(b"T", b"\xff\xfe"), b'{"message": "hello"}', b"[" + good + b"]", b"7"]
    rows = parse_messages(spark.createDataFrame([(v,) for v in [good, *bad]], "value binary")).collect()
    assert (rows[0].video_id, rows[0].title, rows[0].views, rows[0].likes) == ("a", "T", None, 3)
    assert all(v is None for r in rows[1:] for v in r) and len(rows) == len(bad) + 1
