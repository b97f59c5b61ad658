from pyspark.sql import functions as F

from clipstream.operators import ranking


def test_top_per_group_keeps_null_group_and_ties_by_id(spark):
    rows = [(g, f"v{i:03d}", float(i % 5)) for i, g in enumerate(["a", "b", None] * 20)]
    df = spark.createDataFrame(rows, "g string, id string, score double").repartition(4)
    order = [F.desc_nulls_last("score"), F.asc("id")]
    got = sorted((r.g or "", r.rank, r.id) for r in ranking.top_per_group(df, "g", order, 3).collect())
    expected = []
    for g in ["a", "b", None]:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g or "", i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(expected)


def test_top_k_with_null_scores_last(spark):
    rows = [(f"v{i}", None if i % 3 == 0 else float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "id string, score double").repartition(6)
    got = [(r.rank, r.id) for r in ranking.top_k(df, [F.desc_nulls_last("score"), F.asc("id")], 10).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:10]
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_global_row_number_matches_sorted_order(spark):
    df = spark.range(0, 10000, numPartitions=9).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("v")
    )
    got = ranking.global_row_number(df, [F.desc("v"), F.asc("id")], num_partitions=6)
    rows = sorted((r.rank, r.id) for r in got.collect())
    expected = sorted(((i * 7919) % 1000, i) for i in range(10000))
    expected = sorted(expected, key=lambda t: (-t[0], t[1]))
    assert rows == [(i + 1, e[1]) for i, e in enumerate(expected)]
