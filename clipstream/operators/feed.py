"""Shaping polled API responses into video events and topic messages.

A poll is one search call (which videos) and one details call (their
metadata and counters), landed as rows of ``poll_id, niche, fetched_at,
body``.  Bodies are parsed with declared schemas; failed, truncated or empty
responses simply give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.functions.times import format_utc
from clipstream.operators.clean import first_per_key
from clipstream.operators.ranking import top_per_group
from clipstream.schemas import EVENT_FIELDS
from clipstream.sources.small import broadcast_if_small

FEED_COLUMNS = ("poll_id", "position", *EVENT_FIELDS)

# A counter string the producer accepts: an optionally signed run of decimal
# digits, surrounding white space allowed.
_DECIMAL_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def response_items(body: Column | str) -> Column:
    """The ``items`` array of a response body as variants.

    NULL unless the whole body is one JSON object whose ``items`` is an array.
    The parser stops after the first value it can read, so the body is parsed
    as the first of two array elements.  The second one is the body's own hash:
    anything after the object would take its place.
    """
    c = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(c).cast("string")
    parsed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(parsed, "$[1]", "string") == mark) & F.try_variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0].items", "array<variant>"))


def string_video_id(item: Column) -> Column:
    """``id.videoId`` of a search item when it is a JSON string, else NULL."""
    vid = F.try_variant_get(item, "$.id.videoId", "variant")
    return F.when(F.schema_of_variant(vid) == F.lit("STRING"), F.try_variant_get(vid, "$", "string"))


def search_hits(search: DataFrame) -> DataFrame:
    """One row per search item with a video id, at its 1-based position.

    Items without a string ``id.videoId`` (channel results) give no row but
    keep their position; a video listed twice gives two rows.  Bodies are
    parsed as variants so the JSON type of the id can be checked.
    """
    items = search.select(
        "poll_id", "niche", "fetched_at", F.posexplode(response_items("body")).alias("pos", "item")
    )
    return items.select(
        "poll_id",
        "niche",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        string_video_id(F.col("item")).alias("video_id"),
    ).filter(F.col("video_id").isNotNull())


def counter(col: Column) -> Column:
    """A counter string as a 64-bit integer; 0 when absent or not an integer."""
    value = F.when(col.rlike(_DECIMAL_INTEGER), F.trim(col).try_cast("long"))
    return F.coalesce(value, F.lit(0).cast("long"))


def flatten_details(details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One video event per details item, with the poll id and position.

    Text fields keep case and white space; counters default to 0; the
    ingestion time is the response's fetch time as UTC text.  An item without
    the expected fields gives an event of NULLs and zeros.  Columns of
    ``details`` named in ``keep`` are carried along.
    """
    items = details.select(
        "poll_id", "niche", "fetched_at", *[c for c in keep if c != "fetched_at"],
        F.posexplode(response_items("body")).alias("pos", "item"),
    )

    def text(path: str) -> Column:
        return F.try_variant_get("item", path, "string")

    return items.select(
        "poll_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        text("$.id").alias("video_id"),
        text("$.snippet.title").alias("title"),
        text("$.snippet.channelTitle").alias("channel"),
        text("$.snippet.publishedAt").alias("published_at"),
        counter(text("$.statistics.viewCount")).alias("views"),
        counter(text("$.statistics.likeCount")).alias("likes"),
        F.col("niche"),
        format_utc("fetched_at").alias("ingestion_time"),
        *keep,
    )


def lookup_details(events: DataFrame, hits: DataFrame) -> DataFrame:
    """Detail events whose (poll_id, video_id) the same poll's search returned.

    A semi join emits each detail row at most once, however often search
    listed the video.
    """
    wanted = hits.select("poll_id", "video_id").distinct()
    return events.join(wanted, ["poll_id", "video_id"], "left_semi").select(*events.columns)


def only_unseen(events: DataFrame, seen_ids: DataFrame, key: str = "video_id") -> DataFrame:
    """Drop events whose key occurs among ``seen_ids`` (NULL ids never match).

    ``seen_ids`` is usually the bronze table: far larger than one feed, with
    a popular video repeated many times.  It is first narrowed to the keys of
    ``events`` (a semi join against them, broadcast after a size check, so
    bronze is filtered where it lies), then reduced to distinct keys, and
    only then anti-joined.
    """
    wanted = broadcast_if_small(events.select(key).filter(F.col(key).isNotNull()).distinct())
    seen = seen_ids.select(key).join(wanted, key, "left_semi").distinct()
    return events.join(seen, key, "left_anti")


def first_event_per_video(events: DataFrame, order: list[Column | str]) -> DataFrame:
    """Each video's first event under ``order``."""
    return first_per_key(events, "video_id", order)


def unseen_events(hits_details: DataFrame, stored: DataFrame) -> DataFrame:
    """First detail event per video not already stored, so nothing is resent."""
    first = first_event_per_video(hits_details, ["ingestion_time", "poll_id", "position"])
    return only_unseen(first, stored).select(*FEED_COLUMNS)


def feed_events(search: DataFrame, details: DataFrame) -> DataFrame:
    """Events to publish: each video the first time any poll returns it.

    Polls are ordered by the details response's fetch time, then poll id;
    within a poll by position.  First-seen per video is an aggregate, so the
    most popular video (returned by nearly every poll) combines map-side.
    """
    events = flatten_details(details, keep=["fetched_at"])
    kept = lookup_details(events, search_hits(search))
    first = first_event_per_video(kept, ["fetched_at", "poll_id", "position"])
    return first.select("poll_id", *EVENT_FIELDS)


def top_per_niche(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed videos of each niche (views descending, ties by id).

    This is the ranking the search call applies; a NULL niche is a group of
    its own.  The row-number filter lets Spark cut each group to ``k`` rows
    per partition before the shuffle.
    """
    return top_per_group(events, "niche", [F.desc("views"), F.asc("video_id")], k)


def encode_messages(events: DataFrame, key: str = "video_id") -> DataFrame:
    """Keyed topic messages: key = video id bytes, value = the event as JSON.

    NULL fields are written as JSON null rather than left out, so a reader
    always sees all eight fields.
    """
    payload = F.to_json(
        F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"}
    )
    return events.select(
        F.col(key).cast("binary").alias("key"), payload.cast("binary").alias("value")
    )
