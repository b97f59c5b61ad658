"""Groups of nodes that are linked more closely than chance: topics of hashtags.

A grouping is judged by its modularity (Newman, 2006): the share of link weight
inside groups minus the share expected if links were dealt out at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.session import rewritten

# Done when at most this share of nodes would gain by moving alone.
MOVABLE_SHARE = 0.02
MAX_ROUNDS = 60


def _meet(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Inner join that never gathers a side on the driver.

    Every round joins anew, and broadcast tables would stay there until the
    driver happens to collect its garbage.
    """
    return rows.join(others.hint("merge"), key)


def merge_chains(links: DataFrame) -> DataFrame:
    """``node`` and ``topic``: the smallest node that undirected ``links`` lead to.

    Nodes take the smallest name among their neighbours' and then that node's
    own, which halves the remaining way each round.
    """
    both = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = rewritten(both.distinct())
    topics = rewritten(both.groupBy("node").agg(F.least("node", F.min("other")).alias("topic")))
    while True:
        of_other = topics.withColumnsRenamed({"node": "other", "topic": "near"})
        near = _meet(both, of_other, "other").groupBy("node").agg(F.min("near").alias("near"))
        jump = topics.select(F.col("node").alias("topic"), F.col("topic").alias("far"))
        merged = rewritten(
            _meet(_meet(topics, near, "node"), jump, "topic")
            .select("node", F.least("topic", "near", "far").alias("now"), F.col("topic").alias("before"))
        )
        changed = merged.filter("now != before").limit(1).count()
        topics = merged.select("node", F.col("now").alias("topic"))
        if not changed:
            return topics


def best_moves(links: DataFrame, nodes: DataFrame, all_weight: int) -> DataFrame:
    """``nodes`` with the ``best`` topic for each one alone, and the ``gain``.

    ``nodes`` has node, ``degree`` (the weight of its links) and ``topic``;
    ``all_weight`` is the sum of all degrees.  ``best`` is NULL for a topic of
    its own.  Gains are modularity times half the squared total weight, in
    whole numbers, so that ties are exact.
    """
    sums = nodes.groupBy(F.col("topic").alias("near")).agg(F.sum("degree").alias("total"))
    of_other = nodes.select(F.col("node").alias("other"), F.col("topic").alias("near"))
    pulls = _meet(links, of_other, "other").select("node", "near", F.col("weight").alias("pull"))
    # A node's own topic counts even if nothing in it is linked to the node.
    own = nodes.select("node", F.col("topic").alias("near"), F.lit(0).cast("bigint").alias("pull"))
    pulls = pulls.unionByName(own).groupBy("node", "near").agg(F.sum("pull").alias("pull"))
    wide = "decimal(38)"
    is_own = F.col("near") == F.col("topic")
    rest = F.col("total") - F.when(is_own, F.col("degree")).otherwise(0)
    weight = F.lit(all_weight).cast("decimal(18)")
    value = F.col("pull").cast("decimal(19)") * weight - F.col("degree").cast("decimal(18)") * rest.cast("decimal(19)")
    rated = _meet(_meet(pulls, sums, "near"), nodes, "node").withColumn("value", value.cast(wide))
    best = F.max(F.struct("value", is_own.alias("stays"), "near"))
    zero = F.lit(0).cast(wide)
    now = F.max(F.when(is_own, F.col("value"))).alias("now")
    return rated.groupBy("node", "degree", "topic").agg(best.alias("b"), now).select(
        "node",
        "degree",
        "topic",
        F.when(F.col("b.value") >= zero, F.col("b.near")).alias("best"),
        (F.greatest("b.value", zero) - F.col("now")).alias("gain"),
    )


def modularity(links: DataFrame, topics: DataFrame) -> float:
    """How much more link weight lies inside the groups than chance would put there."""
    ends = _meet(_meet(links, topics, "node"), topics.withColumnsRenamed({"node": "other", "topic": "near"}), "other")
    sums = ends.groupBy("topic").agg(
        F.sum("weight").cast("double").alias("total"),
        F.sum(F.when(F.col("near") == F.col("topic"), F.col("weight")).otherwise(0)).alias("inside"),
    )
    all_weight = F.sum("total")
    return sums.agg(F.sum("inside") / all_weight - F.sum(F.pow("total", F.lit(2))) / F.pow(all_weight, F.lit(2))).first()[0] or 0.0


def find_topics(links: DataFrame) -> DataFrame:
    """``node`` and ``topic`` (its smallest node) for every node of ``links``.

    ``links`` has node, other and ``weight``, each link in both directions, and
    ``first`` where the other node is the closest.  Groups start as chains of
    closest nodes.  In each round about half of the nodes that would gain by it
    move to another group, or to one of their own; which half changes by round,
    so that neighbours don't keep swapping.  Ends when hardly any node would
    still gain; the result is never worse than the chains.  Nodes without a chain
    of links between them never share a group, and reruns agree.
    """
    links = rewritten(links)
    chains = merge_chains(links.filter("first"))
    degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
    topics = rewritten(_meet(chains, degrees, "node"))
    all_weight = topics.agg(F.sum("degree")).first()[0]
    for turn in range(MAX_ROUNDS):
        moves = rewritten(best_moves(links, topics, all_weight))
        count, movable = moves.agg(F.count(F.lit(1)), F.count_if(F.col("gain") > 0)).first()
        if movable <= MOVABLE_SHARE * count:
            break
        goes = (F.col("gain") > 0) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        # The marks keep a new group apart from one that its node once gave its name to.
        alone = F.concat(F.lit(f"{turn}\0"), "node")
        topic = F.when(goes, F.coalesce("best", alone)).otherwise(F.col("topic")).alias("topic")
        topics = moves.select("node", "degree", topic)
    if modularity(links, topics) < modularity(links, chains):
        topics = chains
    names = topics.groupBy("topic").agg(F.min("node").alias("name"))
    return _meet(topics, names, "topic").select("node", F.col("name").alias("topic"))
