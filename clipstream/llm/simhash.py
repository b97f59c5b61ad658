"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most two bits meet halfway: some 64-bit
point lies within one bit of both.  Each fingerprint therefore enumerates the
balls of one flipped bit inside each of its segments (the other segments stay
as they are) and looks the points up in one shared table.  A point can be
reached from 65 fingerprints at most, so no table entry grows with the data,
however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clipstream.llm.common import gathered, join_groups, stored
from clipstream.llm.components import connected_components

BITS = 64
SEGMENT_BITS = 16
HASH_SEED = 42
MAX_DISTANCE = 2
# Byte translation that lower-cases A-Z.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space.  A text of
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, windows), repeat(HASH_SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * ones.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``fp`` of every row."""

    @F.pandas_udf("bigint")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", fp("text").alias("fp"))


def _balls() -> list[int]:
    """The flips to try: none, then each bit of each segment, as signed masks."""
    flips = [0]
    for start in range(0, BITS, SEGMENT_BITS):
        flips += [1 << bit for bit in range(start, start + SEGMENT_BITS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in flips]


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within two bits.

    ``prints`` has distinct values ``fp``.  Every member of a table entry is
    linked to the entry's smallest member; the complete distance of each link
    is verified.  Entries keep their members as one mask of flipped bits, so
    the lookup is a plain aggregation of fixed-width rows.
    """
    flips = F.array(*[F.lit(m).cast("bigint") for m in _balls()])
    met = (
        prints.select("fp", F.explode(flips).alias("flip"))
        .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), "flip")
        .groupBy("point")
        .agg(F.bit_or("flip").alias("flips"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )

    def is_member(flip: Column) -> Column:
        unflipped = F.col("n") > F.bit_count("flips")  # the point itself is a fingerprint
        return F.when(flip == 0, unflipped).otherwise(F.col("flips").bitwiseAND(flip) != 0)

    members = F.transform(F.filter(flips, is_member), lambda m: F.col("point").bitwiseXOR(m))
    return (
        met.select(members.alias("members"))
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .filter((F.col("a") != F.col("b")))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, ``fp`` and ``component_id`` for every document.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component_id`` is the smallest doc_id reachable over links.  Texts
    without words (NULL, empty) share fingerprint 0 and are linked like any
    other.  Copies are reduced to one fingerprint before any link is searched.
    """
    prints = stored(fingerprints(docs, shingle))
    rows = prints.count()
    prints = gathered(prints, rows)
    distinct = stored(
        prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), rows
    )
    ends = distinct.select("fp", "first")
    links = (
        close_fingerprints(distinct)
        .join(ends.withColumnsRenamed({"fp": "a", "first": "u"}), "a")
        .join(ends.withColumnsRenamed({"fp": "b", "first": "v"}), "b")
        .select("u", "v")
    )
    roots = connected_components(links)
    groups = stored(
        distinct.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
            "fp", F.coalesce("root", "first").alias("component_id"), "n"
        ),
        rows,
    )
    return join_groups(prints, groups, "fp", "n").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents that are the smallest id of their group of near duplicates.

    Rows with the same id stand and fall together; rows without an id go.
    """
    found = near_duplicates(docs, shingle)
    kept = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
