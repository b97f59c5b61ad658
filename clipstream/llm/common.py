"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.session import checkpoint_root

# A key is hot when it holds more than one in HOT_SHARE rows, so there can
# never be more than HOT_SHARE hot keys, whatever the size of the input.
HOT_SHARE = 1000
# So many narrow rows take a task about as long as the task takes to start.
TASK_ROWS = 10_000


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of at most ``rows`` narrow rows, in no more partitions than they fill.

    A shuffle deals even a short table out to all its partitions.  Steps that
    join such tables again and again would mostly start tasks without rows.
    """
    return df.coalesce(max(1, -(-rows // TASK_ROWS)))


def stored(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Cuts the lineage, so that later steps and lost executors start from the
    stored rows.  ``rows``, the most that ``df`` can have, keeps short tables
    in few partitions.
    """
    checkpoint_root(df.sparkSession)
    return (df if rows is None else gathered(df, rows)).checkpoint()


def id_remainder(doc_id: str | Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a stable fold number."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row for each key.

    ``groups[members]`` counts the rows of the key.  Keys that hold more than
    a thousandth of all counted rows (so at most a thousand keys) are
    broadcast, which leaves their rows where they are; all others are shuffled.
    ``rows`` and ``groups`` are read twice and should be stored.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    is_hot = F.col(members) * HOT_SHARE > total
    hot = F.broadcast(groups.filter(is_hot).drop(members))
    cold = groups.filter(~is_hot).drop(members)
    shuffled = rows.join(hot.select(key), key, "left_anti").join(cold, key, "left")
    return rows.join(hot, key).unionByName(shuffled)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with a non-null label: doc_id, text, label.

    The ids are chosen first, by hash, from the two narrow columns; only the
    chosen documents' texts are then read.  The chosen ids are bounded by
    ``rows`` and therefore broadcast.
    """
    known = docs.select("doc_id").join(
        labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label")),
        "doc_id",
    )
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id"
    )
