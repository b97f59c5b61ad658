"""Trend metric columns.

Every division is a ``try_divide`` so a zero denominator gives NULL under
ANSI mode instead of failing the job; NULL then propagates into the score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipstream.functions.times import epoch_seconds

# Age bucket upper bounds in hours, inclusive, and their labels; the first
# matching bucket wins and anything beyond the last bound is "older".
TIME_BUCKETS = ((1, "last_1h"), (6, "last_6h"), (24, "last_24h"))
OLDER_BUCKET = "older"

# Weights of view velocity, engagement rate and log views in the stored score.
TREND_WEIGHTS = (0.5, 0.3, 0.2)
# Weights of the alternative two-term score (velocity, engagement).
TWO_TERM_WEIGHTS = (0.6, 0.4)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def engagement_rate(likes: Column | str = "likes", views: Column | str = "views") -> Column:
    """Likes per view, not capped at 1; NULL when views is 0."""
    return F.try_divide(_c(likes).cast("double"), _c(views).cast("double"))


def hours_since(published_at: Column | str, as_of: str | dt.datetime) -> Column:
    """Hours from publication to ``as_of`` from whole epoch seconds; negative if later."""
    return (F.lit(epoch_seconds(as_of)) - F.unix_timestamp(_c(published_at))) / F.lit(3600.0)


def view_velocity(views: Column | str, hours: Column | str) -> Column:
    """Lifetime views per hour; NULL when the age is 0."""
    return F.try_divide(_c(views).cast("double"), _c(hours))


def log_views(views: Column | str = "views") -> Column:
    """ln(views + 1)."""
    return F.ln(_c(views).cast("double") + F.lit(1.0))


def time_bucket(hours: Column | str, buckets=TIME_BUCKETS, older: str = OLDER_BUCKET) -> Column:
    """Age label: the first bucket whose bound is at least ``hours``."""
    h = _c(hours)
    expr = None
    for bound, label in buckets:
        expr = (F.when if expr is None else expr.when)(h <= F.lit(float(bound)), F.lit(label))
    return expr.otherwise(F.lit(older))


def weighted_score(terms: list[Column], weights) -> Column:
    """Sum of ``term * weight``, left to right; NULL if any term is NULL."""
    total = None
    for term, weight in zip(terms, weights):
        part = term * F.lit(float(weight))
        total = part if total is None else total + part
    return total
