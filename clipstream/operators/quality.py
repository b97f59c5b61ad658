"""Data-quality rules: expectation report, error labels and the valid split.

Rules are plain Column predicates so Catalyst can push them into scans.  The
label is two-valued: every row is either valid (NULL label) or carries the
first rule it breaks, so valid + rejected always equals the input, including
rows with a NULL counter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.schemas import EXPECTATION_SCHEMA, QUARANTINE_SCHEMA
from clipstream.sources.small import broadcast_if_small


@dataclass(frozen=True)
class Expectation:
    """One column expectation: ``not_null`` or ``between(min, max)``."""

    rule: str
    column: str
    min_value: float | None = None
    max_value: float | None = None

    def unexpected(self) -> Column:
        """True where the row breaks the expectation (NULL is skipped by between)."""
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        cond = F.lit(False)
        if self.min_value is not None:
            cond = cond | (c < F.lit(self.min_value))
        if self.max_value is not None:
            cond = cond | (c > F.lit(self.max_value))
        return c.isNotNull() & cond

    def checked(self) -> Column:
        """True where the row counts toward the percentage's denominator."""
        if self.rule == "not_null":
            return F.lit(True)
        return F.col(self.column).isNotNull()


def not_null(column: str) -> Expectation:
    return Expectation("not_null", column)


def between(column: str, min_value=None, max_value=None) -> Expectation:
    return Expectation("between", column, min_value, max_value)


# The five expectations checked over silver, in report order.
SILVER_EXPECTATIONS = (
    not_null("video_id"),
    not_null("title"),
    between("views", min_value=0),
    between("likes", min_value=0),
    not_null("published_at"),
)

# Validation labels in priority order: the first failing rule names the row.
# Each rule is (label, predicate builder); builders keep Columns out of import time.
ERROR_RULES = (
    ("missing_video_id", lambda: F.col("video_id").isNull()),
    ("missing_title", lambda: F.col("title").isNull()),
    ("negative_views", lambda: F.col("views") < 0),
    ("negative_likes", lambda: F.col("likes") < 0),
    ("missing_published_at", lambda: F.col("published_at").isNull()),
    ("missing_views", lambda: F.col("views").isNull()),
    ("missing_likes", lambda: F.col("likes").isNull()),
)


def expectation_report(df: DataFrame, rules=SILVER_EXPECTATIONS) -> DataFrame:
    """One row per expectation from a single aggregate pass over ``df``.

    A failed expectation is reported, never raised.  An empty input gives
    counts of 0, a NULL percentage and success.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.unexpected()).alias(f"u{i}"))
        aggs.append(F.count_if(r.checked()).alias(f"d{i}"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col("n").alias("element_count"),
            F.col(f"u{i}").alias("unexpected_count"),
            F.when(
                F.col(f"d{i}") > 0, F.col(f"u{i}").cast("double") * 100.0 / F.col(f"d{i}")
            ).alias("unexpected_percent"),
            (F.col(f"u{i}") == 0).alias("success"),
        )
        for i, r in enumerate(rules)
    ]
    out = totals.select(F.inline(F.array(*rows)))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in EXPECTATION_SCHEMA.fields])


def error_label(rules=ERROR_RULES) -> Column:
    """The first failing rule's name, or NULL when the row is valid."""
    expr = None
    for name, cond in rules:
        expr = (F.when if expr is None else expr.when)(cond(), F.lit(name))
    return expr


def label_errors(df: DataFrame, rules=ERROR_RULES) -> DataFrame:
    """Append ``validation_error``."""
    return df.withColumn("validation_error", error_label(rules))


def valid_rows(labelled: DataFrame) -> DataFrame:
    """Rows that pass every rule, without the label."""
    return labelled.filter(F.col("validation_error").isNull()).drop("validation_error")


def rejected_rows(labelled: DataFrame) -> DataFrame:
    """Rows that fail a rule, with their label."""
    return labelled.filter(F.col("validation_error").isNotNull())


def split_valid(df: DataFrame, rules=ERROR_RULES) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) from one labelling pass."""
    labelled = label_errors(df, rules)
    return valid_rows(labelled), rejected_rows(labelled)


def outcome_counts(labelled: DataFrame) -> DataFrame:
    """Rows per validation outcome; NULL is the valid outcome."""
    return labelled.groupBy("validation_error").agg(F.count(F.lit(1)).alias("n"))


# Columns that identify a stored quarantine row; processed_time is excluded so
# a rerun at another time still recognises its earlier rows.
QUARANTINE_IDENTITY = tuple(c for c in QUARANTINE_SCHEMA.fieldNames() if c != "processed_time")


def unseen_rejections(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New rejected rows that no stored row equals, NULLs counting as equal.

    The stored table only grows, while one run rejects comparatively few
    videos; so the stored rows are first narrowed to the videos being
    rejected now (a semi join against their ids, broadcast once their count
    is checked, so the stored table is filtered where it lies instead of
    shuffled), reduced to distinct identities (earlier reruns left repeats),
    and only then anti-joined null-safely with the new rows.
    """
    ids = list(QUARANTINE_IDENTITY)
    new_ids = broadcast_if_small(new_rows.select(F.col("video_id").alias("_vid")).distinct())
    relevant = stored.join(new_ids, stored["video_id"].eqNullSafe(new_ids["_vid"]), "left_semi")
    known = relevant.select(*ids).distinct()
    cond = None
    for c in ids:
        term = new_rows[c].eqNullSafe(known[c])
        cond = term if cond is None else cond & term
    return new_rows.join(known, cond, "left_anti").select(*QUARANTINE_SCHEMA.fieldNames())


def conform(df: DataFrame, schema=QUARANTINE_SCHEMA) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
