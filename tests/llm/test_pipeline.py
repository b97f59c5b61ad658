"""The corpus pipeline over small tables made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def stored_tables(spark, folder, documents, items):
    spark.createDataFrame(documents, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_drops_copies_and_benchmark_passages(spark, tmp_path):
    rng = random.Random(3)
    passage = prose(rng, 12)
    texts = [prose(rng, 60) for _ in range(40)]
    texts += [texts[0], texts[0], f"{prose(rng, 30)} {passage} {prose(rng, 9)}", None, "", "12 !!"]
    rows = [(i, t, "en", None, 1) for i, t in enumerate(texts)]
    found = corpus_pipeline.run(spark, stored_tables(spark, tmp_path, rows, [("q", passage)])).collect()
    taken = Counter(r.doc_id for r in found)
    assert taken == dict.fromkeys(range(40), 1)
    assert all(r.text == texts[r.doc_id] for r in found)
    sizes = Counter(r.shard for r in found).values()
    assert max(sizes) - min(sizes) <= 1


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored_tables(spark, tmp_path, [], [])).count() == 0


def test_texts_of_one_id_are_judged_alone(spark, tmp_path):
    rng = random.Random(5)
    passage = prose(rng, 12)
    texts = [prose(rng, 20), f"{prose(rng, 9)} {passage}", prose(rng, 20), prose(rng, 20), None]
    ids = [1, 1, 1, None, 2]
    folder = stored_tables(spark, tmp_path, list(zip(ids, texts, ["en"] * 5, ["s"] * 5, [1] * 5)), [("q", passage)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert clean.columns == docs.columns
    expected = Counter((i, t) for i, t in zip(ids, texts) if t != texts[1])
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == expected
    placed = corpus_pipeline.place_in_shards(spark, docs.union(docs), folder).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter([*zip(ids, texts)] * 2)
    assert len({(r.shard, r.slot) for r in placed}) == 10


@pytest.mark.parametrize("copies", [2, 5])
def test_mix_takes_repeated_ids_twice_at_most(spark, copies):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20), "en", f"s{i % 3}", 1) for i in range(30)] * copies
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2 * copies
