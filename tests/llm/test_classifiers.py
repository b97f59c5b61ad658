"""The trained operators: held-out accuracy on texts made up for the tests."""

import math
import random

import numpy as np
import pytest

from clipstream.llm import language_id, quality_model, toxicity

# Made-up languages: syllables that words are built from.
SYLLABLES = {"aa": ["tha", "ing", "er", "ou"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["ción", "ña", "os", "el"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """400 made-up documents: every third is junk, every fifth holds insults."""
    rng, rows = random.Random(12), []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        text = prose(rng, lang, rng.randrange(5, 120))
        if i % 3 == 0:
            text = " | ".join(text.split())
        if i % 5 == 0:
            insults = rng.choices(["idiot", "scum", "pathetic", "trash", "clown", "oaf"], k=4)
            text = f"{text} {' '.join(insults)}."
        rows.append((i, text, lang, int(i % 3 != 0), int(i % 5 == 0)))
    rows += [(400 + k, t, None, None, None) for k, t in enumerate([None, "", "12 !!", "\U0001f600", "x" * 200_000])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def fold(df, held):
    return df.filter("doc_id % 4 = 0" if held else "doc_id % 4 != 0")


def test_languages(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = language_id.train(docs, fold(labelled, False))
    rows = language_id.identify(labelled, model).collect()
    assert len(rows) == labelled.count()
    held = [r for r in rows if r.doc_id % 4 == 0 and r.lang]
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert [r.lang_pred for r in rows if 400 <= r.doc_id < 404] == ["und"] * 4
    assert all(0 <= r.lang_score <= 1 for r in rows)
    untrained = language_id.identify(labelled, language_id.train(docs, labelled.limit(0)))
    assert untrained.filter("lang_pred != 'und'").count() == 0


def slow_cost(counts, languages, lang, text):
    """The code length of a text by walking from the longest context down."""
    bits = 0.0
    seen = [b"   " + text][0]
    for at in range(3, len(seen)):
        share = 1.0
        for order in (3, 2, 1, 0):
            context = seen[at - order : at]
            if order and sum(n for (_, g), n in counts.items() if g[3 - order : 3] == context) < language_id.MIN_CONTEXT:
                continue
            held = {}
            for (name, gram), n in counts.items():
                if name == lang and gram[3 - order : 3] == context:
                    held[gram[3]] = held.get(gram[3], 0) + n
            if not held:
                continue
            total = sum(held.values()) + len(held)
            if seen[at] in held:
                bits -= math.log2(share * held[seen[at]] / total)
                break
            share *= len(held) / total
        else:
            bits -= math.log2(share / 256)
    return bits


def test_code_lengths_are_exact():
    import pandas as pd

    rng, counts = random.Random(3), {}
    for lang in ("aa", "bb"):
        text = b"   " + prose(rng, lang, 60).encode()
        for at in range(3, len(text)):
            key = (lang, text[at - 3 : at + 1])
            counts[key] = counts.get(key, 0) + 1
    table = [(lang, int.from_bytes(gram), n) for (lang, gram), n in counts.items()]
    model = language_id.build_model(pd.DataFrame(table, columns=["lang", "gram", "n"]))
    texts = [b"tha ing", b"schung", b"q", b"thaver ou zz"]
    expected = [[slow_cost(counts, model.languages, lang, t) for lang in model.languages] for t in texts]
    assert np.allclose(model.costs(texts), expected, rtol=1e-4)


def accuracy(rows, label):
    held = [r for r in rows if r.doc_id % 4 == 0 and r[label] is not None]
    return sum((r.score >= 0.5) == bool(r[label]) for r in held) / len(held)


def test_quality(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = quality_model.train(docs, fold(labelled, False))
    rows = quality_model.score_quality(labelled, model).collect()
    assert len(rows) == labelled.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, "quality") > 0.95
    assert quality_model.train(docs, labelled.limit(0)) is None
    assert quality_model.score_quality(labelled, None).filter("score != 0.5").count() == 0


def test_toxicity_learns_words_that_no_voter_knows(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = toxicity.train(docs, fold(labelled, False))
    rows = toxicity.score_toxicity(labelled, model).collect()
    assert len(rows) == labelled.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, "toxic") > 0.95
    assert not any("oaf" in words for words in toxicity.LEXICONS.values())
    assert model.weights["oaf"] > 0.5
    assert toxicity.train(docs, labelled.limit(0)).weights == {}


def test_toxicity_learns_stems_of_insults_in_other_languages(spark):
    """Made-up inflected insults: no list knows them, and no word of them is frequent."""
    rng, rows = random.Random(5), []
    for i in range(600):
        words = prose(rng, "bb", rng.randrange(40, 120)).split()
        if i % 6 == 0:
            words[10:10] = ["grobian" + prose(rng, "bb", 1) for _ in range(4)]
        elif i % 6 == 1:
            words[10:10] = ["grobianisch"]  # one such word is no evidence
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, fold(docs, False))).filter("doc_id % 4 = 0")
    assert scored.filter("(score >= 0.3) != (toxic = 1)").count() <= 3


def test_stems_need_two_different_words():
    assert toxicity.terms_of("Grobiane grobianisch", [6]) == {"grobiane", "grobianisch", "grobia*"}
    assert toxicity.terms_of("grobiane grobiane grobia", [6]) == {"grobiane", "grobia"}
    assert toxicity.terms_of("grobiane grobianisch " + "und " * 600, [6]) == {"grobiane", "grobianisch", "und"}
    assert toxicity.terms_of(None) == toxicity.terms_of("") == set()


@pytest.mark.parametrize("before", [0, 290, 450, 10_000, 19_997])
def test_stems_of_one_passage_count_in_long_texts(before):
    passage = "grobiane grobianisch grobianen "
    text = "und " * before + passage + "und " * (19_997 - before)
    assert "grobia*" in toxicity.terms_of(text, [6])
    apart = "grobiane " + "und " * 700 + "grobianisch " + "und " * 700 + "grobianen"
    assert "grobia*" not in toxicity.terms_of(apart, [6])


def test_label_model_discounts_copies_of_a_voter():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    votes = np.stack([np.where(truth, rng.random(20_000) < hit, rng.random(20_000) < 0.03) for hit in (0.9, 0.8, 0.7)], 1)
    annotator = np.where(truth, rng.random(20_000) < 0.95, rng.random(20_000) < 0.01)
    marks = np.column_stack([votes, votes[:, 2], votes[:, 2], annotator])
    patterns, counts = np.unique(marks, axis=0, return_counts=True)
    model = toxicity.fit_label_model(patterns.astype(int), counts.astype(float))
    assert np.allclose(model.toxic[:5], [0.9, 0.8, 0.7, 0.7, 0.7], atol=0.08)
    assert model.weight[3] < 0.5 < model.weight[0]
