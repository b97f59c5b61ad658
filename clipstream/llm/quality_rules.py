"""Quality rules as a ledger: measure once, decide as often as needed.

``rule_ledger`` reads every text once and stores its measurements and one bit
for each failed rule.  Policies are named sets of rules; applying one, or
asking what a rule contributes to it, is bit arithmetic on the stored ledger
and never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts"
)

# Bit i of the ledger is set when a text fails the i-th rule.  New rules go to
# the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols_for_words": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "10 * n_shouts > n_words",
}

BASE_RULES = ("too_few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols_for_words", "repeated_lines"),
    "v2": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``.

    Words are separated by ASCII white space.  NULL and empty texts measure 0.
    """
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode()
    words = raw.split()
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW)), strict=False))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0  # words before this position are counted
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + REPEAT_WINDOW - max(at, covered)
                covered = at + REPEAT_WINDOW
    lines = [line for line in raw.split(b"\n") if line.split()]
    spaces = len(raw) - sum(map(len, words))
    return (
        len(words),
        len(text) - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        raw.count(b"!"),
    )


def _measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")


def _mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, the measurements and ``failed``, a bit mask of the failed rules.

    One row for each input row, repeated ids included; no shuffle.  A NULL
    text has no words and fails ``too_few_words``.
    """
    measures = F.pandas_udf(_measures, ", ".join(f"{m} bigint" for m in MEASURES))
    measured = docs.select("doc_id", measures(F.col(text)).alias("m")).select("doc_id", "m.*")
    bits = [
        F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
        for i, rule in enumerate(RULES.values())
    ]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(_mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes: one row for each rule.

    ``n_failed`` documents fail it, and ``n_only`` of them fail no other rule
    of the policy, so dropping the rule would win those back.  One aggregate
    over the ledger; an empty ledger gives zeros.
    """
    mask = F.col("failed").bitwiseAND(F.lit(_mask(POLICIES[policy])))
    sums = []
    for rule in POLICIES[policy]:
        bit = _mask((rule,))
        sums.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(mask.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
                F.count_if(mask == bit).alias("n_only"),
            )
        )
    return ledger.agg(F.array(*sums).alias("r")).select(F.inline("r"))
