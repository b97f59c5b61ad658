"""Fill-in-the-middle: texts rearranged so that a model learns to fill gaps.

A text is cut at two line ends into prefix, middle and suffix, and written in
another order between marks.  Where a line ends is looked up in a learned rank
index: straight segments that pass every boundary at a bounded distance predict
its offset from its rank, and a stored residual corrects the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# Predictions are at most so many characters off: residuals fit one byte.
MAX_ERROR = 126


class RankIndex:
    """Increasing offsets as straight segments over their ranks, with residuals.

    Segments are fitted in one pass: one ends where no slope comes within
    ``max_error`` of all its offsets.
    """

    def __init__(self, offsets: list[int], max_error: int = MAX_ERROR) -> None:
        first, slopes = [0], []
        start, base, low, high = 0, offsets[0], 0.0, math.inf
        for rank, offset in enumerate(offsets[1:], 1):
            run, rise = rank - start, offset - base
            lower, upper = max(low, (rise - max_error) / run), min(high, (rise + max_error) / run)
            if lower <= upper:
                low, high = lower, upper
                continue
            slopes.append((low + high) / 2)
            first.append(rank)
            start, base, low, high = rank, offset, 0.0, math.inf
        slopes.append((low + high) / 2 if high < math.inf else 0.0)
        exact = np.array(offsets)
        self.first, self.slope = np.array(first), np.array(slopes)
        self.base = exact[self.first]
        self.residual = (exact - self.predict(np.arange(len(exact)))).astype(np.int8)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of the boundaries with these ranks, within the bound."""
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries with these ranks."""
        return self.predict(ranks) + self.residual[ranks]


def line_ends(text: str) -> list[int]:
    """0 and where each line ends, newline included; a last line may have none."""
    lines = text.split("\n")
    ends = [0, *accumulate(len(line) + 1 for line in lines[:-1])]
    return [*ends, len(text)] if lines[-1] else ends


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Lines of each text, and where the lines end that two draws choose."""
    for batch in batches:
        rows = []
        for text, one, other in zip(*batch, strict=True):
            index = RankIndex(line_ends(text))
            lines = len(index.residual) - 1
            ranks = np.sort(np.array([one, other]) % (lines + 1))
            rows.append((lines, *index.locate(ranks)))
        yield pd.DataFrame(rows, columns=["n", "prefix_end", "middle_end"])


def rearrange(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Every document's text, rearranged for ``percent`` of them.

    Returns doc_id, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  The form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first, ``spm_percent`` of the rearranged ones) or ``plain``: texts
    without characters, or that hold a mark themselves, stay as they are.  NULL
    texts count as empty.  All draws depend on ``seed`` and doc_id alone, so
    rows of one id draw the same numbers, and reruns agree.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.sha2(key, 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(MARKS) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    cuts = F.pandas_udf(_cuts, "n bigint, prefix_end int, middle_end int")
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts(text, draws[0], draws[1]).alias("cut"))
    cut = cut.select("doc_id", "text", "form", "cut.*")

    def part(start: Column, end: Column) -> Column:
        return F.col("text").substr(start + 1, end - start)

    first, second = F.col("prefix_end"), F.col("middle_end")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second, F.char_length("text"))
    rearranged = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(rearranged, first).cast("bigint").alias("prefix_chars"),
        F.when(rearranged, second - first).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given."""
    parts = F.split(output, MARKS)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = output
    for name, order in in_order.items():
        text = F.when(form == name, F.concat(*[parts[i] for i in order])).otherwise(text)
    return text
