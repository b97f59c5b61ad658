"""From raw documents to a sharded training mix.

``run`` applies the stages of ``STAGES`` in order.  Each stage reads what the
one before has stored, so a failed run repeats one stage at most.  A stage
takes (spark, docs, data_dir); all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstream.llm import decontamination, language_id, mixing, sharding, simhash
from clipstream.llm.queries import MIX_WEIGHTS, SHARDS
from clipstream.session import fresh_work_dir
from clipstream.sources.tables import load_table

# The mix has as many words as its input; sources above their share repeat
# documents up to twice, others leave documents out.
MIX_SHARE = 1.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language."""
    model = language_id.train(docs, docs.select("doc_id", "lang"))
    known = language_id.identify(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark.

    Texts are told apart by id and text, so two texts of one id are judged alone.
    """
    keyed = docs.withColumn("_given", F.col("doc_id")).withColumn("doc_id", F.xxhash64("doc_id", "text"))
    clean = decontamination.drop_contaminated(keyed, load_table(spark, data_dir, "benchmark"))
    return clean.withColumn("doc_id", F.col("_given")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights.

    Rows of the same id are taken equally often, as often as the luckiest.
    """
    mixed = mixing.mix_sources(docs, MIX_WEIGHTS, MIX_SHARE)
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("n")).filter("n > 0")
    times = copies.select("doc_id", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("_copy"))
    return docs.join(times, "doc_id").select(docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it.

    Rows that repeat an id, with the same text or another, each get a place of
    their own.
    """
    text = F.coalesce("text", F.lit(""))
    # Numbers equal rows, so that each finds one place.
    nth = F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_text"))
    places = sharding.shard_documents(docs, SHARDS).select(
        F.xxhash64("doc_id").alias("_id"), F.struct("size", "text_crc32").alias("_text"), "shard", "slot"
    )
    texts = docs.drop("shard", "slot").withColumns({
        "_id": F.xxhash64("doc_id"),
        "_text": F.struct((F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")),
    })
    keys = ["_id", "_text", "_nth"]
    return texts.withColumn("_nth", nth).join(places.withColumn("_nth", nth), keys).drop(*keys)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the stored result."""
    docs = load_table(spark, data_dir, "documents")
    folder = fresh_work_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
