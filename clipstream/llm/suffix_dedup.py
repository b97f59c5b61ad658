"""Repeated passages, found byte by byte with a distributed suffix array.

A passage is repeated if its ``WINDOW`` bytes also start earlier: in a document
of smaller id, or further up in the same one.  Sorting one suffix for each byte
would move every text a hundred times, so suffixes start at anchors only: the
anchor of a window is where the leading bytes with the smallest hash stand.
Equal windows have equal anchors, and neighbouring windows share one; together
they are a block.

1. Blocks are range-partitioned by the leading bytes of their anchor's suffix,
   at splitters that Spark samples, and sorted within their bucket.  A block
   that equals an earlier one is repeated whole.
2. What is left are blocks that differ but may share windows: the ends of
   repeated passages.  Their text is range-partitioned by suffix, and all their
   windows are sorted by multikey quicksort.
3. A bucket can end within a run of equal suffixes.  The first window of each
   such run is compared across buckets.

Ids break ties in both partitionings, so a passage that a third of all
documents hold spreads over as many buckets as its size needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from clipstream.session import fresh_work_dir

WINDOW = 100
LEAD = 16
SPAN = WINDOW - LEAD + 1  # places of the anchor in its window
# A block's windows are compared in strips, by how far before the anchor they start.
STRIP = 22
# A shared window holds at least HALF bytes before the anchor, or more than
# WINDOW - HALF from the anchor on.
HALF = 2 * STRIP
# Texts are hashed in pieces that fit the processor's cache.
PIECE = 1 << 18
# Text of one bucket of the suffix array.
BUCKET_BYTES = 32 << 20
# Size of the filter of document ids that every task gets: 8 MB.  A false match
# moves a text that could have stayed; it changes no result.
FILTER_BITS = 1 << 26

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = "lead bigint, next bigint, name bigint, doc bigint, place bigint"
_FOUND = "doc bigint, start int, stop int, anchor int, shares int, name bigint"


def _name(text: bytes | memoryview) -> int:
    """What ``xxhash64`` returns for the text in Spark, as an unsigned number."""
    return xxh64_intdigest(text, 42)


def _words(data: bytes | np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each position on, as numbers in byte order."""
    return np.ndarray(count, ">u8", data, strides=(1,))


def _hash_at(words: np.ndarray, at: np.ndarray, offsets: list[int]) -> np.ndarray:
    """A 9-bit number from 1 on for the bytes at the given offsets from ``at``."""
    mixed = np.zeros(len(at), np.uint64)
    for offset in offsets:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + words[np.clip(at + offset, 0, len(words) - 1)]
    return ((mixed * _MIX >> np.uint64(40)) % np.uint64(511)).astype(np.int64) + 1


def find_blocks(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The blocks of texts that lie end to end: start, stop, anchor and half hashes.

    The anchor of a window is the leftmost position whose leading bytes have
    the smallest hash, so it depends on the window's bytes alone.
    """
    for piece in range(0, max(0, int(ends[-1]) - WINDOW + 1), PIECE):
        text = np.ascontiguousarray(data[piece : piece + PIECE + WINDOW - 1])
        if len(text) < WINDOW:
            return
        words = _words(text, len(text) - 7)
        eight = words.astype(np.uint64)
        mixed = eight[:-8] * _MIX + (eight[8:] ^ (eight[8:] >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        best = mixed & np.uint64(0xFFFFFFFF00000000) | np.arange(len(mixed), dtype=np.uint64)
        size = 1
        while 2 * size <= SPAN:
            best = np.minimum(best[:-size], best[size:])
            size *= 2
        best = np.minimum(best[: len(best) - (SPAN - size)], best[SPAN - size :])
        anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
        low, high = np.searchsorted(ends, [piece, piece + len(text)], side="right")
        for end in (ends[low:high] - piece).tolist():
            anchor[max(0, end - WINDOW + 1) : end] = -1  # windows that cross into the next text
        change = np.flatnonzero(np.diff(anchor)) + 1
        first = np.concatenate([[0], change])
        last = np.concatenate([change, [len(anchor)]]) - 1
        held = anchor[first] >= 0
        first, last = first[held], last[held]
        at = anchor[first]
        before = _hash_at(eight, at, [-44, -36, -28, -20, -12, -8])
        after = _hash_at(eight, at, [0, 8, 16, 24, 32, 40, 48, 49])
        before[at - first < HALF] = 0  # no window of the block reaches so far
        after[at - last >= HALF] = 0
        yield first + piece, last + piece + WINDOW, at + piece, before, after


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow column end to end, and where each value begins and the last ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def _table(*columns: np.ndarray, names: str) -> pa.RecordBatch:
    fields = [field.split() for field in names.split(", ")]
    kinds = {"bigint": pa.int64(), "int": pa.int32()}
    arrays = [pa.array(c.astype(np.int64), pa.int64()).cast(kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block of the given documents, by the leading bytes of its anchor.

    ``place`` packs where the anchor is in the text, how far the block reaches
    on both sides, and the half hashes.
    """
    sign = np.uint64(1 << 63)  # keeps the order of the bytes in signed numbers
    for batch in batches:
        docs = batch.column(0).to_numpy()
        data, bounds = _texts(batch.column(1))
        if len(data) < WINDOW:
            continue
        raw = memoryview(data)
        words = _words(data, len(data) - 7)
        for start, stop, at, before, after in find_blocks(data, bounds[1:]):
            names = np.fromiter(
                (_name(raw[i:j]) for i, j in zip(start.tolist(), stop.tolist(), strict=True)),
                np.uint64, len(start),
            )
            owner = np.searchsorted(bounds[1:], start, side="right")
            place = at - bounds[owner]
            for value, bits in ((at - start, 7), (stop - at, 7), (before, 9), (after, 9)):
                place = place << bits | value
            lead = words[at].astype(np.uint64) ^ sign
            following = words[at + 8].astype(np.uint64) ^ sign
            yield _table(lead.view(np.int64), following.view(np.int64), names.view(np.int64), docs[owner], place, names=_PLACE)


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, ...]:
    after, before = place & 511, place >> 9 & 511
    at = place >> 32
    return at - (place >> 25 & 127), at + (place >> 18 & 127), at, before, after


def multikey_ties(keys: list[Callable], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort that keeps only ties: positions and their group.

    Each of ``keys`` gives the sort keys of the positions it is asked for.  It
    sorts only what all keys before it left tied; a position without an equal
    drops out.  Within a group positions keep their order.
    """
    left, group = np.arange(count), np.zeros(count, np.int64)
    for key_of in keys:
        if not len(left):
            break
        key = key_of(left)
        order = np.lexsort((key, group))
        left, group, key = left[order], group[order], key[order]
        new = np.concatenate([[True], (np.diff(group) != 0) | (key[1:] != key[:-1])])
        group = np.cumsum(new) - 1
        tied = np.bincount(group)[group] > 1
        left, group = left[tied], group[tied]
    return left, group


def _later(left: np.ndarray, group: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Of tied positions in order of (doc, at), those behind the first of their group.

    Rows that repeat an id and its text are the same place and not behind.
    """
    first = left[np.searchsorted(group, group)]
    return left[(doc[left] != doc[first]) | (at[left] != at[first])]


def _shared(group: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Whether another member of the group has the same half hash."""
    _, where, count = np.unique(group * 512 + half, return_inverse=True, return_counts=True)
    return (half > 0) & (count[where] > 1)


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a bucket of blocks: those that repeat an earlier one, and open ones.

    Open blocks have their anchor's position; they may share windows with a
    block that differs, or that lies in another bucket.  ``shares`` says which:
    1 for those that start less than HALF bytes before the anchor, 2 for the
    others, 3 for both.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    bucket = pa.Table.from_batches(rows)
    lead, following, name, doc, place = (c.to_numpy() for c in bucket.columns)
    order = np.lexsort((place, doc))
    lead, following, name, doc, place = (c[order] for c in (lead, following, name, doc, place))
    start, stop, at, before, after = _unpacked(place)
    left, group = multikey_ties([lead.take, following.take], len(lead))
    # The bucket's ends may cut a run of equal leading bytes.
    edge = np.zeros(len(lead), bool)
    for end in (np.min, np.max):
        outer = lead == end(lead)
        edge |= outer & (following == end(following[outer]))
    same, copies = multikey_ties([group.take, name[left].take], len(left))
    same = left[same]
    later = _later(same, copies, doc, at)
    none = np.zeros(len(later), int)
    yield _table(doc[later], start[later], stop[later], none - 1, none, name[later], names=_FOUND)
    only = np.ones(len(lead), bool)
    only[same] = False
    only[same[np.searchsorted(copies, copies)]] = True  # one block of each name
    held = only[left]
    left, group = left[held], group[held]
    shares = np.where(edge & only, 3, 0)
    shares[left] |= _shared(group, after[left]) | _shared(group, before[left]) * 2
    opened = shares > 0
    yield _table(*(c[opened] for c in (doc, start, stop, at, shares, name)), names=_FOUND)


def _matched_length(suffixes: list[bytes], other: bytes) -> np.ndarray:
    """How many leading bytes each suffix shares with another one."""
    padded = np.array(suffixes, f"S{WINDOW}").view(np.uint8).reshape(-1, WINDOW)
    differs = padded != np.frombuffer(other.ljust(WINDOW, b"\0"), np.uint8)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), WINDOW)


def _strips(blocks: DataFrame) -> DataFrame:
    """Open blocks cut into strips: doc, ``start``, ``anchor``, ``block`` and ``suffix``.

    A strip's suffix starts where its last window could start, so all of its
    windows share most of it.
    """
    reach = F.explode(F.sequence(F.lit(0), F.lit(SPAN - 1), F.lit(STRIP)))
    wanted = F.col("shares").bitwiseAND(F.when(F.col("reach") < HALF, 1).otherwise(2)) != 0
    far = F.least(F.col("anchor") - F.col("start"), F.col("reach") + STRIP - 1)
    near = F.greatest(F.col("anchor") - F.col("stop") + WINDOW, F.col("reach"))
    strips = blocks.withColumn("reach", reach).filter(wanted).withColumns({"far": far, "near": near}).filter("near <= far")
    first, suffix = F.col("anchor") - F.col("far"), F.col("anchor") - F.col("reach")
    end = F.col("anchor") - F.col("near") + WINDOW
    return strips.select(
        "doc",
        first.alias("start"),
        suffix.alias("anchor"),
        F.substring("block", first - F.col("start") + 1, end - first).alias("block"),
        F.substring("block", suffix - F.col("start") + 1, end - suffix).alias("suffix"),
    )


def _sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a bucket of strips: repeated windows, and those to compare elsewhere.

    The latter have a ``digest``: the first of each run of equal windows that
    may go on in another bucket.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    bucket = pa.Table.from_batches(rows).combine_chunks()
    doc, start, anchor = (bucket.column(c).to_numpy().astype(np.int64) for c in ("doc", "start", "anchor"))
    data, bounds = _texts(bucket.column("block").chunk(0))
    raw = memoryview(data)
    blocks = np.lexsort((start, doc))
    counts = (bounds[blocks + 1] - bounds[blocks]) - WINDOW + 1
    block = np.repeat(np.arange(len(blocks)), counts)
    within = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[blocks][block] + within
    doc, start, anchor = doc[blocks], start[blocks], anchor[blocks]
    place = start[block] + within

    words = _words(data, len(data) - 7)
    depths = [*range(0, WINDOW - 8, 8), WINDOW - 8]
    keys = [lambda chosen, depth=d: words[at[chosen] + depth].astype(np.uint64) for d in depths]
    left, group = multikey_ties(keys, len(at))
    repeated = np.zeros(len(at), bool)
    repeated[_later(left, group, doc[block], place)] = True
    found: dict[str, list] = {"doc": [], "start": [], "stop": [], "name": [], "digest": []}

    def add(position: int, size: int, whole: bool) -> None:
        text = raw[at[position] : at[position] + size]
        found["doc"].append(doc[block[position]])
        found["start"].append(place[position])
        found["stop"].append(place[position] + size)
        found["name"].append(np.uint64(_name(text)).view(np.int64))
        found["digest"].append(None if whole else xxh3_128_digest(text))

    runs = np.flatnonzero(repeated)
    breaks = np.flatnonzero((np.diff(runs) != 1) | (np.diff(block[runs]) != 0)) + 1
    for run in np.split(runs, breaks) if len(runs) else []:
        add(run[0], len(run) + WINDOW - 1, True)

    tails = zip((bounds[blocks] + anchor - start).tolist(), bounds[blocks + 1].tolist(), strict=True)
    suffixes = [bytes(raw[i:j]) for i, j in tails]
    shared = np.maximum(_matched_length(suffixes, min(suffixes)), _matched_length(suffixes, max(suffixes)))
    # Bytes of each window from the anchor on: equal windows share them all.
    behind = WINDOW - (anchor[block] - place)
    for position in np.flatnonzero(~repeated & (behind <= shared[block])).tolist():
        add(position, WINDOW, False)
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(v, k) for v, k in zip(found.values(), kinds, strict=True)], list(found)
    )


def _slot(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) * _MIX) >> np.uint64(64 - FILTER_BITS.bit_length() + 1)


def _maybe_in(ids: DataFrame) -> Column:
    """A condition on column ``doc`` that holds for all ``ids`` and few others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[_slot(batch.column(0).to_numpy())] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    # Eight tables of 8 MB reach the driver, whatever the number of documents.
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in ids.select("doc").repartition(8).mapInArrow(mark, "bits binary").toLocalIterator():
        table |= np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def maybe(docs: pd.Series) -> pd.Series:
        slot = _slot(docs.to_numpy())
        bit = shared.value[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8)) & 1
        return pd.Series(bit.astype(bool))

    return maybe("doc")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each text's repeated spans and removes them."""
    for batch in batches:
        removed, kept = [], []
        for text, found in zip(batch.column("bytes").to_pylist(), batch.column("found").to_pylist(), strict=True):
            spans: list[list[int]] = []
            for span in sorted(found or [], key=lambda s: s["start"]):
                start, stop = span["start"], span["stop"]
                # Rows that repeat an id can have another text in this place.
                if stop > len(text) or np.uint64(_name(text[start:stop])).view(np.int64) != span["name"]:
                    continue
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": i, "stop": j} for i, j in spans])
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, batch.column("bytes").to_pylist()), pa.int64()),
             pa.array(removed, spans_type), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, ``n_bytes`` (of the UTF-8 text), ``removed`` (maximal runs
    of removed bytes, in order) and ``kept`` (the other bytes).  A byte goes if
    a repeated window covers it; windows are judged on the given texts, and the
    first occurrence stays.  NULL and empty texts, and those shorter than a
    window, are kept as they are.  ``doc_id`` is a whole number; rows without
    one come before all others.  Rows of one id count as one document: a
    passage is repeated in them if it starts further up in any of their texts,
    and rows that are equal in id and text keep the same bytes.  ``docs`` is
    read several times and should be a stored table.
    """
    spark = docs.sparkSession
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    texts = docs.select("doc_id", doc.alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    total = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES + 1)
    folder = fresh_work_dir(spark, "repeats")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = texts.select("doc", "bytes").mapInArrow(_blocks_of, _PLACE)
    blocks = blocks.repartitionByRange(buckets, "lead", "next", "name", "doc", "place")
    found = written(blocks.mapInArrow(_sort_blocks, _FOUND), "blocks")

    opened = found.filter("anchor >= 0")
    block = F.substring("bytes", F.col("start") + 1, F.col("stop") - F.col("start"))
    cut = texts.filter(_maybe_in(opened)).select("doc", "bytes").join(opened, "doc").select(
        "doc", "start", "stop", "anchor", "shares", "name", block.alias("block")
    )
    cut = _strips(cut.filter(F.xxhash64("block") == F.col("name")))
    cut = cut.repartitionByRange(buckets, "suffix", "doc", "start").drop("suffix")
    window = "doc bigint, start int, stop int, name bigint, digest binary"
    windows = written(cut.mapInArrow(_sort_windows, window), "windows")

    edges = windows.filter("digest IS NOT NULL")
    firsts = edges.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    across = edges.join(firsts.filter("n > 1"), "digest").filter(F.struct("doc", "start") > F.col("first"))
    span = ["doc", "start", "stop", "name"]
    repeated = written(
        found.filter("anchor < 0").select(span)
        .unionByName(windows.filter("digest IS NULL").select(span))
        .unionByName(across.select(span)),
        "spans",
    )
    lists = repeated.groupBy("doc").agg(F.collect_set(F.struct("start", "stop", "name")).alias("found"))
    maybe = _maybe_in(repeated)
    touched = texts.filter(maybe).join(lists, "doc", "left").select("doc_id", "bytes", "found")
    cleaned = touched.mapInArrow(
        _cut_out, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
        "removed array<struct<start: int, stop: int>>, kept binary",
    )
    whole = texts.filter(~maybe).select(
        "doc_id", F.octet_length("bytes").cast("bigint").alias("n_bytes"),
        F.expr("cast(array() AS array<struct<start: int, stop: int>>)").alias("removed"),
        F.col("bytes").alias("kept"),
    )
    return cleaned.unionByName(whole)
