"""The document operators over whole tables, with production parameters.

Each function reads ``<data_dir>/<table>.parquet`` and returns one row for each
row of the table it judges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.llm import (
    decontamination,
    infilling,
    language_id,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from clipstream.llm.common import id_remainder
from clipstream.sources.tables import load_table

SHARDS = 24
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
# A score from here on is taken for the label 1.
DECISION = 0.3
POLICY = "v2"

URL_RULES = [
    url_filter.UrlRule("net/", "block"),
    url_filter.UrlRule("example.net/en/", "allow"),
    url_filter.UrlRule("example.com/de/", "block"),
    url_filter.UrlRule("org/fr/", "allow"),
]
# Hosts with these words are known gambling, pharmacy, adult, link-farm and
# tracking sites; they label the URLs that the URL model learns from.
BAD_HOST_WORDS = ("casino", "bets", "pills", "adult", "spam", "track")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    urls = load_table(spark, data_dir, "pages").select("page_id", "url")
    known_bad = F.col("host").rlike("|".join(BAD_HOST_WORDS)).cast("int")
    labelled = url_filter.url_parts(urls).select("url", known_bad.alias("bad"))
    return url_filter.judge_urls(urls, URL_RULES, url_filter.train_url_model(labelled)).drop("url")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document and the current policy's verdict."""
    ledger = quality_rules.rule_ledger(load_table(spark, data_dir, "documents"))
    return ledger.withColumns(
        {"base_failed": quality_rules.fails("base"), "kept": ~quality_rules.fails(POLICY)}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text without its site's boilerplate lines."""
    return line_dedup.clean_pages(load_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mixing.mix_sources(load_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_benchmark(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality probability for every document; one fold in five is never learnt from."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    return _decided(quality_model.score_quality(docs, quality_model.train(docs, labels)), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(load_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity probability for every document; one fold in four is never learnt from."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 4) == 2
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    return _decided(toxicity.score_toxicity(docs, toxicity.train(docs, labels)), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold in five is never learnt from."""
    docs = load_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    texts = docs.select("doc_id", "text")
    model = language_id.train(texts, docs.filter(~held_out).select("doc_id", "lang"))
    return language_id.identify(texts, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats a passage that also starts earlier."""
    cleaned = suffix_dedup.drop_repeats(load_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back."""
    texts = infilling.rearrange(load_table(spark, data_dir, "documents"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    return texts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
