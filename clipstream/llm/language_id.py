"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes.  A byte costs
what its longest known context says; a context that never saw the byte pays an
escape and asks the next shorter one.  The language that codes a text in the
fewest bits is its language.  The statistics are frozen after training, so a
byte's cost depends on its context alone and whole texts are scored by table
look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import labelled_sample

ORDER = 3
TRAIN_ROWS = 8_000
# Contexts seen less often than this use the next shorter context.
MIN_CONTEXT = 8
UNKNOWN = "und"
# Texts scored together.
CHUNK = 64
_PAD = b"   "
# Byte translation: ASCII letters to lower case, other ASCII to a space.
_LETTERS = bytes(
    b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)
)


def letters(text: str | None) -> bytes:
    """The text's letters as lower-cased UTF-8, other ASCII as single spaces."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def _grams(raw: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it as one number."""
    wide = raw.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


@dataclass
class LanguageModel:
    """``bits[row, symbol, language]`` is a byte's cost after context ``row``."""

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text (not empty) in each language."""
        raw = np.frombuffer(b"".join(_PAD + t for t in texts), np.uint8)
        codes = self.symbol[raw]
        size = len(self.symbol_range)
        context = (codes[:-3] * size + codes[1:-2]) * size + codes[2:-1]
        each = self.bits[self.row[context], codes[3:]]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths + 3) - lengths - 3
        # The last three sums of a text belong to the next one's padding.
        edges = np.stack([starts, starts + lengths], axis=1).ravel()
        each = np.vstack([each, np.zeros((1, each.shape[1]), each.dtype)])
        return np.add.reduceat(each, edges, axis=0, dtype=np.float64)[::2]

    @property
    def symbol_range(self) -> range:
        return range(int(self.symbol.max()) + 1)


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """The model of 4-byte counts with columns ``lang``, ``gram`` and ``n``.

    Escapes follow method C: a context with q different followers leaves
    them q of its N + q shares.
    """
    languages = sorted(counts["lang"].unique())
    gram = counts["gram"].to_numpy(np.int64)
    used = np.unique(np.concatenate([gram >> s & 255 for s in (0, 8, 16, 24)]))
    symbol = np.zeros(256, np.int64)  # 0 stands for every byte not seen in training
    symbol[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    parts = [symbol[gram >> s & 255] for s in (24, 16, 8)]
    follower = symbol[gram & 255]
    lang = np.searchsorted(languages, counts["lang"])
    n = counts["n"].to_numpy(np.float64)

    row = np.zeros(size**ORDER, np.int32)
    tables = [np.full((1, size, len(languages)), 1 / 256)]
    known = 0  # rows so far
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), np.int64)
        for part in parts[ORDER - order :]:
            context = context * size + part
        seen, at = np.unique(context, return_inverse=True)
        often = np.bincount(at, n) >= (MIN_CONTEXT if order else 0)
        keep = often[at]
        seen, at = np.unique(context[keep], return_inverse=True)
        held = np.zeros((len(seen), size, len(languages)))
        np.add.at(held, (at, follower[keep], lang[keep]), n[keep])
        total, kinds = held.sum(axis=1, keepdims=True), (held > 0).sum(axis=1, keepdims=True)
        # The shorter context's row: the one that this context has had so far.
        older = np.concatenate(tables)[row[seen]] if order else np.repeat(tables[0], len(seen), 0)
        share = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / share, 1.0)
        tables.append(np.where(held > 0, held / share, escape * older))
        # All contexts that end in a seen one now point to it.
        known = sum(map(len, tables[:-1]))
        ends = np.arange(size**ORDER) % size**order
        place = np.full(size**order, -1, np.int32)
        place[seen] = np.arange(known, known + len(seen))
        row = np.where(place[ends] >= 0, place[ends], row)
    return LanguageModel(languages, symbol, row, -np.log2(np.concatenate(tables)).astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Fits the model on whole texts of at most ``rows`` labelled documents.

    ``labels`` has doc_id and ``lang``.  Without labelled text there is no model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_lang.setdefault(lang, []).append(_PAD + letters(text))
            for lang, texts in by_lang.items():
                grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts]
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"],
                )

    sample = labelled_sample(docs, labels, "lang", rows)
    counts = (
        sample.select("label", "text")
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return build_model(counts) if len(counts) else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its probability.

    A NULL text, one without letters, or any text without a model is ``und``
    with score 0.  Equal costs go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            found = [(UNKNOWN, 0.0)] * len(batch)
            known = [
                (i, raw) for i, t in enumerate(batch)
                if model and t and any(map(str.isalpha, t)) and (raw := letters(t))
            ]
            for at in range(0, len(known), CHUNK):
                part = known[at : at + CHUNK]
                bits = model.costs([raw for _, raw in part])
                pick = bits.argmin(axis=1)
                odds = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                for (i, _), lang, score in zip(part, pick, 1 / odds, strict=True):
                    found[i] = (model.languages[lang], float(score))
            yield pd.DataFrame(found, columns=["lang", "score"])

    scored = docs.withColumn("_best", best.asNondeterministic()(F.col(text)))
    return scored.withColumns({"lang_pred": F.col("_best.lang"), "lang_score": F.col("_best.score")}).drop("_best")
