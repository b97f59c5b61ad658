"""Sampling sources to target weights with balanced totals (the cube method).

Each source gets a target number of words.  Its documents then share one rate,
target over size; the whole part of the rate is copies that every document
gets, the fraction is the chance of one copy more.  Instead of independent
draws, the cube method moves these chances along directions that keep the sums
of words and of documents unchanged until nearly all chances are 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstream.llm.common import gathered, join_groups, stored

MAX_COPIES = 2
BLOCK_ROWS = 2_000
# Rows of each source that are settled last, all together.
LANDING_ROWS = 10
# Tolerance under which a chance counts as 0 or 1.
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``target`` words of every source.

    ``sizes`` has one row for each source with ``source_size``.  Sources in
    code-point order (NULL last) take ``weights`` in turn and share ``share``
    times all words by weight.  No target exceeds ``MAX_COPIES`` times its
    source; the excess is shared among the others by weight.

    Sorted by how soon they fill up, the full sources come first, so running
    sums find where filling stops without iterating.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1)
    cap = MAX_COPIES * F.col("source_size")
    everything = Window.partitionBy()
    fills = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum(
        "_weight"
    ).over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumns({"_weight": weight.cast("double"), "_cap": cap.cast("double")})
        .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything))
        .withColumn("_level", level)
        # The first source that its level leaves unfilled sets the level for all;
        # later ones subtract caps that are not reached and come out lower.
        .withColumn(
            "_level",
            F.max(F.when(F.col("_level") < F.col("_fills_at"), F.col("_level"))).over(everything),
        )
        .withColumn(
            "target",
            F.least(F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")), F.col("_cap")),
        )
        .drop("_weight", "_cap", "_fills_at", "_all", "_level")
    )


def flight(size: Sequence[int], chance: Sequence[float], draw: Sequence[float]) -> list[float]:
    """Moves the chances until at most two are neither 0 nor 1.

    Three open chances at a time move along the null space of their words and
    counts, u = (s2 - s3, s3 - s1, s1 - s2), so both sums stay.  The direction
    is drawn with odds that leave every expectation as it was.
    """
    chance = list(chance)
    free: list[int] = []
    for at, p in enumerate(chance):
        if not _EPS < p < 1 - _EPS:
            chance[at] = float(round(p))
            continue
        free.append(at)
        if len(free) < 3:
            continue
        a, b, c = free
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if u == (0, 0, 0):
            u = (1, -1, 0)
        up = down = float("inf")
        for i, d in zip(free, u, strict=True):
            if d > 0:
                up, down = min(up, (1 - chance[i]) / d), min(down, chance[i] / d)
            elif d < 0:
                up, down = min(up, chance[i] / -d), min(down, (1 - chance[i]) / -d)
        step = up if draw[at] * (up + down) < down else -down
        still = []
        for i, d in zip(free, u, strict=True):
            p = chance[i] + step * d
            if _EPS < p < 1 - _EPS:
                chance[i] = p
                still.append(i)
            else:
                chance[i] = float(round(p))
        free = still
    return chance


def landing(size: Sequence[int], chance: Sequence[float]) -> list[float]:
    """Settles the last few open chances: of all choices, the one that misses
    their words and count the least."""
    free = [i for i, p in enumerate(chance) if _EPS < p < 1 - _EPS]
    sizes, open_ = np.array([size[i] for i in free], float), np.array([chance[i] for i in free])
    picks = np.arange(1 << len(free))[:, None] >> np.arange(len(free)) & 1
    miss = np.abs(picks @ sizes - open_ @ sizes) + np.abs(picks.sum(axis=1) - open_.sum())
    out = list(chance)
    for i, taken in zip(free, picks[miss.argmin()].tolist(), strict=True):
        out[i] = float(taken)
    return out


def _fly(block: pa.Table) -> pa.Table:
    """The flight of one block; a stratum's last block keeps a few rows to land with."""
    block = block.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
    sizes, chance, draws = (block[c].to_pylist() for c in ("size", "chance", "draw"))
    last, at = block["last"][0].as_py(), block.schema.get_field_index("chance")
    kept = LANDING_ROWS if last else 0
    chance = chance[:kept] + flight(sizes[kept:], chance[kept:], draws[kept:])
    if last:
        chance = landing(sizes, chance)
    return block.set_column(at, block.schema.field(at), pa.array(chance, pa.float64()))


def balanced_copies(docs: DataFrame) -> DataFrame:
    """Decides the extra copy of each row: ``chance`` becomes 0 or 1.

    ``docs`` has ``doc_id``, ``stratum``, ``size``, ``chance`` and any narrow
    columns to carry along.  Each stratum is dealt into blocks of about
    ``BLOCK_ROWS`` rows, whatever its share of all rows.  A block leaves at
    most two chances open; these meet in fewer blocks in the next round, until
    one block for each stratum lands.
    """
    decided: DataFrame | None = None
    still, level, rows = docs, 0, docs.count()
    while True:
        counts = still.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
        counts = stored(counts.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)), rows)
        most = counts.agg(F.max("blocks")).first()[0] or 1
        dealt = join_groups(still, counts, "stratum", "n").withColumns(
            {
                "block": F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("blocks")),
                "draw": F.pmod(F.xxhash64("doc_id", F.lit(f"draw {level}")), F.lit(1 << 40))
                / float(1 << 40),
                "last": F.col("blocks") == 1,
            }
        )
        flown = dealt.groupBy("stratum", "block").applyInArrow(_fly, dealt.schema)
        flown = stored(flown.select(docs.columns), rows)
        settled = flown.filter("chance IN (0, 1)")
        decided = settled if decided is None else decided.unionByName(settled)
        if most == 1:
            return decided
        still, level = stored(flown.filter("chance NOT IN (0, 1)")), level + 1


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words of the text; NULL has none), ``source``,
    ``source_size``, ``target`` and ``copies`` (0 to ``MAX_COPIES``).  Each
    source's taken words come within a few words of its target, or of what its few documents allow.
    The draws come from hashes of ids, so a rerun takes the same documents.
    Repeated rows are decided one by one; texts without words are drawn too.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("bigint").alias("size"))
    )
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")
    )
    targets = source_targets(totals, weights, share).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    rows = sized.count()
    sized = gathered(sized, rows)
    # A number for each source, NULL included, joins without null-safe keys.
    stratum = F.coalesce(F.xxhash64(F.lit("source"), "source"), F.lit(0))
    targets = stored(targets.withColumn("stratum", stratum).drop("source"), rows)
    rated = join_groups(sized.withColumn("stratum", stratum), targets, "stratum", "n")
    base = F.floor("rate").cast("int")
    rated = stored(rated.withColumns({"base": base, "chance": F.col("rate") - base}), rows)
    return balanced_copies(rated).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("base") + F.col("chance").cast("int")).alias("copies"),
    )
