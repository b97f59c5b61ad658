"""Topics of a weighted graph, on links made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clipstream.operators import topics

LINKS = "node string, other string, weight long, first boolean"


def graph(spark, pairs):
    """Links in both directions; ``first`` marks each node's heaviest."""
    both = {**pairs, **{(b, a): w for (a, b), w in pairs.items()}}
    closest = {}
    for (a, b), weight in sorted(both.items()):
        if weight > closest.get(a, (0,))[0]:
            closest[a] = (weight, b)
    rows = [(a, b, w, closest[a][1] == b) for (a, b), w in both.items()]
    return rows, spark.createDataFrame(rows, LINKS)


def score(rows, groups):
    """Modularity by its definition."""
    weight = sum(r[2] for r in rows)
    inside, total = Counter(), Counter()
    for a, b, w, _ in rows:
        total[groups[a]] += w
        inside[groups[a]] += w * (groups[a] == groups[b])
    return sum(inside[g] / weight - (total[g] / weight) ** 2 for g in total)


def movable(rows, groups):
    """Nodes that would raise the modularity by moving alone."""
    now, count = score(rows, groups), 0
    for node in groups:
        near = {groups[b] for a, b, _, _ in rows if a == node} | {"a new group"}
        count += any(score(rows, {**groups, node: g}) > now + 1e-12 for g in near)
    return count


def test_planted_topics_are_found(spark):
    rng = random.Random(1)
    pairs = {}
    for group in range(4):
        for i in range(12):
            for j in range(i):
                if rng.random() < 0.6:
                    pairs[f"{group}-{i:02}", f"{group}-{j:02}"] = rng.randrange(3, 9)
    for _ in range(30):
        a, b = (f"{g}-{rng.randrange(12):02}" for g in rng.sample(range(3), 2))  # group 3 stays apart
        pairs.setdefault((a, b), 1) if (b, a) not in pairs else None
    rows, links = graph(spark, pairs)
    found = {r.node: r.topic for r in topics.find_topics(links).collect()}
    assert found == {r[0]: f"{r[0][0]}-00" for r in rows}
    assert found == {r.node: r.topic for r in topics.find_topics(links.repartition(5)).collect()}


def test_topics_of_a_random_graph(spark):
    rng = random.Random(2)
    pairs = {}
    while len(pairs) < 160:
        a, b = sorted(rng.sample(range(70), 2))
        pairs[f"n{a:02}", f"n{b:02}"] = rng.randrange(1, 4)
    rows, links = graph(spark, pairs)
    found = topics.find_topics(links)
    groups = {r.node: r.topic for r in found.collect()}
    assert set(groups) == {r[0] for r in rows}
    assert abs(topics.modularity(links, found) - score(rows, groups)) < 1e-9
    chains = {r.node: r.topic for r in topics.merge_chains(links.filter("first")).collect()}
    assert score(rows, groups) >= score(rows, chains)
    assert movable(rows, groups) <= 0.05 * len(groups)


def test_size_estimates_do_not_grow_by_round(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample([f"n{i:02}" for i in range(40)], 2))): 1 for _ in range(90)}
    found = topics.find_topics(graph(spark, pairs)[1])
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200


def test_chains_and_no_links(spark):
    chain = {(f"c{i:03}", f"c{i + 1:03}"): 1 for i in range(120)} | {("x", "y"): 1}
    rows, links = graph(spark, chain)
    merged = {r.node: r.topic for r in topics.merge_chains(links).collect()}
    assert merged == {r[0]: "x" if r[0] in "xy" else "c000" for r in rows}
    assert topics.find_topics(links.limit(0)).count() == 0


def test_rounds_gather_no_table_on_the_driver(spark):
    """Sides small enough to broadcast are joined in place all the same."""
    rows, links = graph(spark, {(f"c{i:02}", f"c{i + 1:02}"): 1 for i in range(20)})
    nodes = links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("topic", F.substring("node", 1, 2))
    moves = topics.best_moves(links.checkpoint(), nodes.checkpoint(), len(rows))
    assert moves.count() == 21
    moves.collect()
    plan = moves._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
