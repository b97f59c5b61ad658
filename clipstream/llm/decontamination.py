"""Benchmark passages in training documents: a prefix-filtered set join.

A window of benchmark words lies in a document only if all of its shingles do.
So it is enough to look for one of them, the rarest: every window is filed
under the shingle that the documents hold least often.  Documents report where
they hold such a shingle, together with the words around it, and the window is
compared word by word at the only position where it could lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import stored

WINDOW = 10
SHINGLE = 3
# Size of the shingle filter that every task gets: 2 MB however many benchmark
# items there are.  A false match costs a look-up and changes no result.
FILTER_BITS = 1 << 24

# Byte translation: A-Z to a-z, all other ASCII but digits and letters to a space.
_WORDS = bytes(
    b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
    for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit number for each run of ``length`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(length)
    rolled = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(rolled)]
        rolled ^= rolled >> np.uint64(29)
    return rolled


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(7)) % np.uint64(FILTER_BITS)


def _marked(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The positions of the shingles that the filter may hold."""
    slot = _slot(shingles)
    bit = table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
    return np.flatnonzero(bit)


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """A bit table of fixed size that marks all values of column ``shingle``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, np.bool_)
        for batch in batches:
            bits[_slot(batch.column(0).to_numpy())] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([packed])], ["bits"])

    # Eight tables of 2 MB reach the driver, whatever the number of shingles.
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in shingles.select("shingle").repartition(8).mapInArrow(mark, "bits binary").collect():
        table |= np.frombuffer(row["bits"], np.uint8)
    return table


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, ``words`` of each window of each item, and its ``shingles``.

    A window is ``WINDOW`` consecutive words; a shorter item is one window.
    Items without words (NULL, empty, symbols only) have none.
    """

    @F.pandas_udf("array<struct<words: array<binary>, shingles: array<bigint>>>")
    def cut(texts: pd.Series) -> pd.Series:
        rows = []
        for words in map(split_words, texts):
            span = min(WINDOW, len(words))
            length = min(SHINGLE, span)
            hashes = shingle_hashes(words, length).view(np.int64).tolist() if words else []
            starts = range(len(words) - span + 1 if words else 0)
            rows.append([
                {"words": words[i : i + span], "shingles": hashes[i : i + span - length + 1]}
                for i in starts
            ])
        return pd.Series(rows)

    return benchmark.select("item_id", F.inline(cut("text")))


def _shingle_counts(docs: DataFrame, table: Broadcast, lengths: list[int]) -> DataFrame:
    """How often all documents together hold each shingle that the filter marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for words in map(split_words, batch.column(0).to_pylist()):
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    found.append(hashes[_marked(table.value, hashes)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"]
            )

    counted = docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def _with_places(docs: DataFrame, table: Broadcast, lengths: list[int]) -> DataFrame:
    """doc_id, n_words and the ``places`` where a document holds a marked shingle.

    With each shingle go its position ``place`` and the words ``near`` it,
    from position ``low`` on, that a window around it could cover.
    """

    @F.pandas_udf(
        "n_words bigint, "
        "places array<struct<place: int, shingle: bigint, low: int, near: array<binary>>>"
    )
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            counts, places = [], []
            for words in map(split_words, batch):
                found = []
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    for at in _marked(table.value, hashes).tolist():
                        low = max(0, at - WINDOW + 1)
                        near = words[low : at + WINDOW]
                        shingle = int(hashes[at].view(np.int64))
                        found.append({"place": at, "shingle": shingle, "low": low, "near": near})
                counts.append(len(words))
                places.append(found)
            yield pd.DataFrame({"n_words": counts, "places": places})

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document holds of the benchmark: one row for each input row.

    Returns doc_id, ``n_words``, ``spans`` (start and length in words of every
    benchmark window found, sorted), ``n_hit`` (words inside any of them) and
    ``item_ids`` (the items they come from, as sorted text).  The lists are
    empty and the counts 0 for clean, empty and NULL texts and for an empty
    benchmark.  Items of the same id count as one.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark))
    shingle = windows.select("words", F.posexplode("shingles").alias("at", "shingle")).distinct()
    sizes = windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct()
    lengths = sorted(row["n"] for row in sizes.collect())  # SHINGLE values at most

    held = _shingle_counts(docs, spark.sparkContext.broadcast(_filter_of(shingle)), lengths)
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")
    filed = shingle.join(held, "shingle", "left").groupBy("words").agg(F.min(rarity).alias("r"))
    # A window that the documents hold no shingle of needs no search.
    filed = stored(filed.filter("r.n > 0").select("words", "r.at", "r.shingle"))

    table = spark.sparkContext.broadcast(_filter_of(filed))
    scanned = stored(
        _with_places(docs, table, lengths).withColumn("row", F.monotonically_increasing_id())
    )
    start = F.col("place") - F.col("at")
    span = F.size("words")
    hits = stored(
        scanned.select("row", "n_words", F.inline("places"))
        .join(filed, "shingle")
        .filter((start >= 0) & (start + span <= F.col("n_words")))
        .filter(F.slice("near", F.greatest(start - F.col("low"), F.lit(0)) + 1, span) == F.col("words"))
        .select("row", start.alias("start"), span.alias("span"), "words")
    )
    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "span"))).alias("spans"))
    items = (
        hits.select("row", "words").distinct()
        .join(windows.select("words", F.col("item_id").cast("string").alias("item")).distinct(), "words")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    )
    # Spans in order: each adds the words beyond the furthest end so far.
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0, 'end', 0), (a, s) -> named_struct("
        "'n', a.n + greatest(0, s.start + s.span - greatest(a.end, s.start)), "
        "'end', greatest(a.end, s.start + s.span)), a -> a.n)"
    )
    return (
        scanned.drop("places")
        .join(spans, "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("spans", F.expr("array()")).alias("spans"),
            F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.expr("cast(array() AS array<string>)")).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window; rows without an id go."""
    clean = find_benchmark(docs, benchmark).filter("n_hit = 0").select("doc_id")
    return docs.join(clean, "doc_id", "left_semi").select(docs.columns)
