"""Bronze -> silver cleaning and first-snapshot dedup.

Order matters: rows without an id or with a negative or missing counter are
dropped before dedup, so they never claim their video's slot; a row with a
NULL title does claim it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstream.functions.text import clean_channel, clean_title
from clipstream.functions.times import instant, parse_utc_timestamp
from clipstream.schemas import EVENT_SCHEMA, SILVER_COLUMNS

COUNTERS = ("views", "likes")
TIME_COLUMNS = ("published_at", "ingestion_time")


def parse_messages(
    messages: DataFrame, value: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message's JSON value into the eight event fields.

    One row per message; columns of ``messages`` named in ``keep`` go first.  Unparseable, empty, NULL or off-schema payloads give
    a row of NULLs; a counter that is not a JSON integer is NULL on its own.

    The parser stops after the first value it can read, so each payload is
    parsed as the first of two array elements.  The second one holds the
    payload's own hash: anything after the event would take its place.
    """
    text = F.try_validate_utf8(F.col(value).cast("string"))
    mark = F.xxhash64(value).cast("string")
    both = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"video_id":"'), mark, F.lit('"}]')),
        T.ArrayType(EVENT_SCHEMA),
        {"allowSingleQuotes": "false"},
    )
    alone = (F.size("both") == 2) & (F.col("both")[1]["video_id"] == F.col("mark"))
    event = F.when(alone, F.col("both")[0]).alias("event")
    rows = messages.select(*keep, both.alias("both"), mark.alias("mark"))
    return rows.select(*keep, event).select(*keep, "event.*")


def require_key(df: DataFrame, key: str = "video_id") -> DataFrame:
    """Drop rows whose key is NULL."""
    return df.filter(F.col(key).isNotNull())


def require_non_negative(df: DataFrame, cols: Sequence[str] = COUNTERS) -> DataFrame:
    """Keep rows whose counters are all >= 0 (which also drops NULLs)."""
    cond = None
    for c in cols:
        term = F.col(c) >= 0
        cond = term if cond is None else cond & term
    return df.filter(cond)


def normalize_text(df: DataFrame) -> DataFrame:
    """Lowercase and strip the title; strip the channel, keeping its case."""
    return df.withColumns({"title": clean_title("title"), "channel": clean_channel("channel")})


def parse_times(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse ISO-8601 text columns to UTC timestamps; bad text becomes NULL."""
    return df.withColumns({c: parse_utc_timestamp(c) for c in cols})


def widen_counters(df: DataFrame, cols: Sequence[str] = COUNTERS) -> DataFrame:
    """Make the counters 64-bit integers; values that do not fit become NULL."""
    return df.withColumns({c: F.col(c).try_cast("long") for c in cols})


def stamp_processed(df: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Add ``processed_time``: ``as_of`` if given, else the query's current time."""
    value = instant(as_of) if as_of is not None else F.current_timestamp()
    return df.withColumn("processed_time", value)


def clean_snapshots(bronze: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Silver cleaning before dedup; one output row per kept bronze row."""
    df = widen_counters(bronze)
    df = require_non_negative(require_key(df))
    df = parse_times(normalize_text(df))
    return stamp_processed(df, as_of).select(*SILVER_COLUMNS)


def silver_order() -> list[Column | str]:
    """The total order that picks a video's first snapshot.

    ingestion_time ascending with NULLs last, views and likes descending, then
    title, channel, published_at and niche ascending with NULLs last.  Rows
    tied on all of these are identical in every event field.  Plain column
    names mark ascending columns that ``first_per_key`` can return directly.
    """
    return [
        F.col("ingestion_time").isNull(),
        "ingestion_time",
        -F.col("views"),
        -F.col("likes"),
        F.col("title").isNull(),
        "title",
        F.col("channel").isNull(),
        "channel",
        F.col("published_at").isNull(),
        "published_at",
        F.col("niche").isNull(),
        "niche",
    ]


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row under ``order`` (every term ascending).

    Written as ``min(struct(order..., rest))`` per key rather than a window:
    the aggregate combines map-side, so a key holding a large share of the
    rows is reduced to one row per input partition before the shuffle
    instead of landing whole in one task.  Order terms given as column names
    are read back from the order itself, so they are not shuffled twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    named = {o: i for i, o in enumerate(order) if isinstance(o, str)}
    carried = [c for c in others if c not in named]
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    if carried:
        fields.append(F.struct(*[F.col(c) for c in carried]).alias("_row"))
    first = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    values = [
        F.col(f"_first._o{named[c]}").alias(c) if c in named else F.col(f"_first._row.{c}").alias(c)
        for c in others
    ]
    return first.select(*keys, *values).select(*df.columns)


def silver_dedup(clean: DataFrame) -> DataFrame:
    """Batch silver: each video's first cleaned snapshot."""
    return first_per_key(clean, "video_id", silver_order())


def drop_reason_counts(bronze: DataFrame) -> DataFrame:
    """Count bronze rows by why silver drops or keeps them.

    Reasons, first match wins: null_video_id, bad_views, bad_likes; a clean
    row is ``kept`` if it is the copy silver keeps, else ``duplicate``.  One
    copy per video is kept, so kept = distinct ids among clean rows and
    duplicate = clean rows - kept; no row-level dedup is needed.
    """
    views = F.col("views").try_cast("long")
    likes = F.col("likes").try_cast("long")
    stage = (
        F.when(F.col("video_id").isNull(), F.lit("null_video_id"))
        .when(views.isNull() | (views < 0), F.lit("bad_views"))
        .when(likes.isNull() | (likes < 0), F.lit("bad_likes"))
        .otherwise(F.lit("clean"))
    )
    counts = bronze.select(stage.alias("stage"), "video_id").groupBy("stage").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("video_id").alias("videos")
    )
    reasons = counts.select(
        F.explode(
            F.when(
                F.col("stage") == "clean",
                F.array(
                    F.struct(F.lit("kept").alias("reason"), F.col("videos").alias("n")),
                    F.struct(
                        F.lit("duplicate").alias("reason"),
                        (F.col("rows") - F.col("videos")).alias("n"),
                    ),
                ),
            ).otherwise(
                F.array(F.struct(F.col("stage").alias("reason"), F.col("rows").alias("n")))
            )
        ).alias("r")
    ).select("r.reason", F.col("r.n").cast("long").alias("n"))
    return reasons.filter(F.col("n") > 0)
