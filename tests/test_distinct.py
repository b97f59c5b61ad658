from pyspark.sql import functions as F

from clipstream.operators.distinct import approx_distinct_counts


def test_small_groups_exact_and_large_groups_within_five_percent(spark):
    big = spark.range(0, 200000, numPartitions=8).select(
        F.lit("big").alias("g"), (F.col("id") % 60000).cast("string").alias("k")
    )
    small = spark.createDataFrame(
        [("small", "a"), ("small", "b"), ("small", "a"), (None, "x"), (None, None), ("only_null", None)],
        "g string, k string",
    )
    got = {r.g: r.n for r in approx_distinct_counts(big.unionByName(small), ["g"], "k", name="n").collect()}
    assert got["small"] == 2.0
    assert got[None] == 1.0
    assert got["only_null"] == 0.0
    assert abs(got["big"] - 60000) <= 0.05 * 60000
