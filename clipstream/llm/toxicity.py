"""Toxicity scores by weak supervision.

Many weak voters (word lists, patterns, the annotators' labels) mark a sample
of documents.  A generative model of the votes estimates how accurate each
voter is and which voters repeat each other, without taking any of them for
the truth.  Its posterior labels train a linear classifier on words and word
stems, which then scores every document, also where no voter speaks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import labelled_sample, stored

TRAIN_ROWS = 12_000
FEATURES = 400
# A word must be in this many sampled documents to become a feature.
MIN_DOCS = 5
# ... and its toxic documents this many standard deviations above their share.
MIN_SURPRISE = 4
# Words that add less than this to the log odds are left out.
MIN_WEIGHT = 0.5
# Inflected insults share a stem: the first letters of several words of a text.
STEM_LETTERS = (4, 5, 6, 7)
# A stem counts when more than one in so many words are different words with it,
STEM_EVERY = 300
# ... in a whole text or in any stretch of so many words of a longer one.  Different
# words grow scarce as a text goes on, and abuse may be one passage of many.
STEM_WINDOW = 600
# How often annotators miss a toxic document, and how often they mark a clean one.
ANNOTATOR_MISSES, ANNOTATOR_ERRS = 0.05, 0.01

# Word lists that vote for toxic when a text holds one of their words.
LEXICONS: dict[str, frozenset[str]] = {
    "intelligence": frozenset("idiot idiots moron morons stupid dumb imbecile fool brainless".split()),
    "worth": frozenset("worthless loser losers useless pathetic failure".split()),
    "contempt": frozenset("scum trash garbage filth vermin parasite".split()),
    "mockery": frozenset("clown clowns joke laughable ridiculous".split()),
    "disgust": frozenset("disgusting revolting gross vile repulsive".split()),
}
# Patterns that vote for toxic when they are found in the lower-cased text.
PATTERNS: dict[str, re.Pattern] = {
    "address": re.compile(r"\byou(?:'re| are)? (?:an? )?(?:\w+ )?(?:idiot|moron|loser|clown|fool|scum|trash)s?\b"),
    "command": re.compile(r"\b(?:shut up|go to hell|drop dead|get lost)\b"),
    "disguise": re.compile(r"\b(?:1d1ot|id1ot|m0r0n|l0ser|stup1d|tr4sh|[a-z]+\*{2,}[a-z]+)\b"),
}
VOTERS = (*LEXICONS, *PATTERNS, "several", "annotator")
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def terms_of(text: str | None, letters: Iterable[int] = STEM_LETTERS) -> set[str]:
    """The text's words and its frequent stems, which end in ``*``.

    A stem needs two different words that go on after it.  ``letters`` are the
    lengths of stems to look for.  Windows overlap by half, so a passage of
    half a window is always seen whole.
    """
    found = _WORD.findall((text or "").lower())
    size = min(len(found), STEM_WINDOW)
    last = len(found) - size
    terms = set(found)
    for start in (*range(0, last, STEM_WINDOW // 2), last):
        words = set(found[start : start + size])
        for n in letters:
            begins = Counter([word[:n] for word in words if len(word) > n])
            terms |= {f"{b}*" for b, k in begins.items() if k > 1 and STEM_EVERY * k > size}
    return terms


def votes(text: str | None, words: set[str], label: int) -> int:
    """One bit for each of ``VOTERS`` that marks the text as toxic.

    ``several`` looks for two different words of any list; it repeats what the
    lists say, which the label model has to find out.
    """
    low = (text or "").lower()
    marks = [not words.isdisjoint(lexicon) for lexicon in LEXICONS.values()]
    marks += [bool(p.search(low)) for p in PATTERNS.values()]
    marks += [sum(len(words & lexicon) for lexicon in LEXICONS.values()) > 1, label == 1]
    return sum(mark << i for i, mark in enumerate(marks))


@dataclass
class LabelModel:
    """Chances of each voter to mark toxic and clean documents, and its weight."""

    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray
    prior: float

    def posterior(self, marks: np.ndarray) -> np.ndarray:
        """The chance of toxic for rows of votes; repeated evidence counts less.

        Where no list or pattern finds anything, they may not know the text's
        language: all abstain, and the annotator, who comes last, decides alone.
        """
        says = np.where(
            marks, np.log(self.toxic / self.clean), np.log((1 - self.toxic) / (1 - self.clean))
        )
        heard = marks[:, :-1].any(axis=1)
        odds = np.where(heard, says @ self.weight, says[:, -1]) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(marks: np.ndarray, counts: np.ndarray, rounds: int = 60) -> LabelModel:
    """Estimates accuracies and correlations of voters from vote patterns.

    ``marks`` has one row for each distinct pattern, ``counts`` its documents.
    The annotator, who comes last, has given error rates and sets the share of
    toxic documents; this says which class is which.  Expectation maximisation
    finds the rates of all other voters.  A voter's weight is one over the sum
    of its correlations with all voters among documents of one class, so copies
    of a voter share one vote.
    """
    voters, total = marks.shape[1], counts.sum()
    prior = float(np.clip(counts @ marks[:, -1] / total, 0.01, 0.5))
    model = LabelModel(np.full(voters, 0.5), np.full(voters, 0.02), np.ones(voters), prior)
    model.toxic[-1], model.clean[-1] = 1 - ANNOTATOR_MISSES, ANNOTATOR_ERRS
    for _ in range(rounds):
        chance = model.posterior(marks)
        toxic, clean = counts * chance, counts * (1 - chance)
        model.toxic = np.clip((toxic @ marks + 0.5) / (toxic.sum() + 1), 1e-4, 1 - 1e-4)
        # A voter that marks toxic documents less often than clean ones says nothing.
        model.clean = np.clip((clean @ marks + 0.01) / (clean.sum() + 1), 1e-4, model.toxic)
        model.toxic[-1], model.clean[-1] = 1 - ANNOTATOR_MISSES, ANNOTATOR_ERRS
        related = np.zeros((voters, voters))
        for share, mean in ((toxic, model.toxic), (clean, model.clean)):
            off = marks - mean
            cov = (off * share[:, None]).T @ off / max(share.sum(), 1)
            sd = np.sqrt(np.diag(cov)) + 1e-6
            related += np.clip(cov / np.outer(sd, sd), 0, 1) * share.sum() / total
        np.fill_diagonal(related, 1)
        model.weight = 1 / related.sum(axis=1)
    return model


@dataclass
class ToxicityModel:
    """A linear classifier on the presence of words and stems."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0

    def score(self, text: str | None) -> float:
        letters = {len(term) - 1 for term in self.weights if term.endswith("*")}
        found = terms_of(text, letters) & self.weights.keys()
        total = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_linear(x: np.ndarray, chance: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels with a small L2 penalty.

    Words can only add evidence: a negative weight on common words would add
    up over a long text and hide an insult.
    """
    weight, bias = np.zeros(x.shape[1]), float(np.log((chance.mean() + 1e-3) / (1 - chance.mean() + 1e-3)))
    speed, turn = np.zeros_like(weight), 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weight + bias, -30, 30))) - chance
        slope = x.T @ error / len(x) + 1e-4 * weight
        speed, turn = 0.9 * speed - 2.0 * slope, 0.9 * turn - 0.5 * error.mean()
        weight, bias = np.maximum(weight + speed, 0), bias + turn
    return weight, bias


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fits label model and classifier on at most ``rows`` labelled documents.

    ``labels`` has doc_id and ``toxic`` (0 or 1).  The driver sees one count
    for each vote pattern and, for each sampled document, its few feature
    words and stems.  Without labelled documents every score is that of the bias.
    """

    @F.pandas_udf("votes int, words array<string>")
    def vote(texts: pd.Series, label: pd.Series) -> pd.DataFrame:
        words = [words_of(t) for t in texts]
        marks = [votes(t, w, y) for t, w, y in zip(texts, words, label, strict=True)]
        return pd.DataFrame({"votes": marks, "words": [sorted(terms_of(t)) for t in texts]})

    sample = labelled_sample(docs, labels, "toxic", rows)
    voted = stored(sample.select("doc_id", vote("text", F.col("label").cast("int")).alias("v")).select("doc_id", "v.*"))
    patterns = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if not len(patterns):
        return ToxicityModel()
    marks = patterns["votes"].to_numpy()[:, None] >> np.arange(len(VOTERS)) & 1
    chance = fit_label_model(marks, patterns["n"].to_numpy(float)).posterior(marks)
    posterior = docs.sparkSession.createDataFrame(
        pd.DataFrame({"votes": patterns["votes"], "chance": chance})
    )
    # The words that toxic documents hold far more often than chance would have it.
    judged = stored(voted.join(F.broadcast(posterior), "votes").select("doc_id", "words", "chance"))
    mean = judged.agg(F.avg("chance")).first()[0]
    n = F.count(F.lit(1))
    surprise = (F.sum("chance") - n * mean) / F.sqrt(n * max(mean * (1 - mean), 1e-9))
    chosen = (
        judged.select("chance", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(n.alias("n"), surprise.alias("surprise"))
        .filter((F.col("n") >= MIN_DOCS) & (F.col("surprise") > MIN_SURPRISE))
        .orderBy(F.desc("surprise"), "word")
        .limit(FEATURES)
    )
    names = [row["word"] for row in chosen.collect()]
    if not names:
        return ToxicityModel()
    features = F.array(*map(F.lit, names))
    found = F.transform(F.array_intersect("words", features), lambda w: F.array_position(features, w))
    rows_ = judged.select(found.alias("found"), "chance").collect()
    x = np.zeros((len(rows_), len(names)), np.float32)
    for i, row in enumerate(rows_):
        x[i, np.array(row["found"], int) - 1] = 1
    chance = np.array([row["chance"] for row in rows_])
    kept = np.flatnonzero(fit_linear(x, chance)[0] >= MIN_WEIGHT)
    # The few words that matter are fitted again, alone and for longer.
    weight, bias = fit_linear(x[:, kept], chance, steps=5000)
    return ToxicityModel({names[k]: w for k, w in zip(kept, weight.tolist(), strict=True)}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the text is toxic.

    NULL and empty texts hold no words and get the lowest evidence, the bias.
    No row is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))
