"""How many views a video will have: growth learnt from earlier snapshots.

The model corrects constant pace (views grow as the video's age does) by how
fast the video grew lately, how old it is and how many views it has.  It learns
from pairs of days of the same video, up to a week apart.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.functions.times import utc_date

HORIZON_DAYS = 7
FEATURES = ("pace", "recent", "recent_pace", "size", "age")


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def daily_states(snapshots: DataFrame) -> DataFrame:
    """Each video's last snapshot of every UTC day, and its growth since the day before it.

    Ties go to the most views.  ``growth`` is the views gained per hour; NULL on
    a video's first day.
    """
    last = F.max(F.struct("ingestion_time", "views", "published_at")).alias("s")
    days = snapshots.filter("ingestion_time IS NOT NULL").groupBy("video_id", utc_date("ingestion_time").alias("day")).agg(last)
    before = Window.partitionBy("video_id").orderBy("day")
    past = F.lag("s").over(before)
    growth = (F.col("s.views") - past["views"]) / _hours(F.col("s.ingestion_time"), past["ingestion_time"])
    return days.withColumn("growth", growth).select(
        "video_id", F.col("s.ingestion_time").alias("at"), "s.views", "s.published_at", "growth"
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    """What is known at ``at`` about the views at ``target_at``; never NULL."""
    age = _hours(F.col("at"), F.col("published_at"))
    ahead = _hours(F.col("target_at"), F.col("at"))
    aged = F.when((age > 0) & (ahead >= 0), F.ln((age + ahead) / age))
    grown = F.ln(1 + F.greatest(F.col("growth"), F.lit(0.0)) * ahead / (F.col("views") + 1))
    pace = F.coalesce(aged, F.lit(0.0))
    recent = F.coalesce(grown, pace)
    return pairs.withColumns({
        "pace": pace,
        "recent": recent,
        "recent_pace": F.sqrt(F.greatest(pace * recent, F.lit(0.0))),
        "size": pace * F.ln(F.col("views") + 1.0),
        "age": pace * F.coalesce(F.ln(F.when(age > 0, age + 1)), F.lit(0.0)),
    })


def train_forecast(states: DataFrame) -> PipelineModel | None:
    """Learns growth from ``daily_states``; None if no video was seen on two days."""
    after = Window.partitionBy("video_id").orderBy("at")
    target = F.struct(F.col("at").alias("target_at"), F.col("views").alias("target"))
    later = F.array(*[F.lead(target, i).over(after) for i in range(1, HORIZON_DAYS + 1)])
    pairs = states.withColumn("later", later).select("*", F.inline("later")).filter("target_at IS NOT NULL")
    growth = F.ln((F.col("target") + 1) / (F.col("views") + 1))
    rows = _with_features(pairs).withColumn("label", growth)
    if not rows.limit(1).count():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Nothing grows in no time, so there is no intercept.  The loss keeps a few odd
    # histories from bending the line.
    line = LinearRegression(fitIntercept=False, regParam=1e-4, loss="huber")
    return PipelineModel([assembler, line.fit(assembler.transform(rows))])


def forecast_views(known: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``known`` with ``forecast_views`` for the time ``target_at``.

    ``known`` has the columns of ``daily_states``.  Without a model videos keep
    their pace.  Views never fall.
    """
    rows = _with_features(known)
    growth = F.col("pace")
    if model is not None:
        rows, growth = model.transform(rows), F.col("prediction")
    views = (F.col("views") + 1) * F.exp(F.greatest(growth, F.lit(0.0))) - 1
    return rows.select(*known.columns, views.alias("forecast_views"))
