"""Validation job: expectation report, valid table and quarantine append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.config import Layout
from clipstream.functions.times import instant
from clipstream.operators import clean, quality
from clipstream.plans.store import overwrite_and_read, read_stored
from clipstream.schemas import QUARANTINE_SCHEMA, SILVER_COLUMNS
from clipstream.sources.small import broadcast_if_small
from clipstream.sources.tables import append_rows, ensure_database, register_table, table_or_empty

VALID = "valid_silver_videos"
QUARANTINE = "quarantine_videos"
EXPECTATIONS = "silver_expectations"
RECOVERY = "quarantine_recovery"


def append_quarantine(
    spark: SparkSession,
    rejected: DataFrame,
    layout: Layout,
    as_of: str | dt.datetime | None = None,
) -> DataFrame:
    """Append rejected rows not already stored; returns the quarantine table.

    Stored rows are never changed.  A row counts as stored when a stored row
    equals it in every column but ``processed_time`` (NULLs equal), so a
    rerun appends nothing.  ``as_of``, when given, becomes the new rows'
    ``processed_time``.
    """
    path = layout.path(QUARANTINE)
    if layout.database:
        ensure_database(spark, layout.database, layout.database_location)
        register_table(spark, layout.name(QUARANTINE), path, QUARANTINE_SCHEMA, layout.fmt)
    rows = rejected if as_of is None else rejected.withColumn("processed_time", instant(as_of))
    rows = quality.conform(rows, QUARANTINE_SCHEMA)
    stored = table_or_empty(spark, path, QUARANTINE_SCHEMA, layout.fmt)
    append_rows(quality.unseen_rejections(rows, stored), path, layout.fmt)
    if layout.database:
        spark.catalog.refreshTable(layout.name(QUARANTINE))
    return table_or_empty(spark, path, QUARANTINE_SCHEMA, layout.fmt)


def validate_silver_rows(
    spark: SparkSession,
    silver: DataFrame,
    layout: Layout,
    as_of: str | dt.datetime | None = None,
    snapshots: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Label silver rows, append new rejections, overwrite the valid table.

    Returns ``labelled`` (silver plus ``validation_error``), ``report`` (the
    stored five expectations; a failed one does not stop the job), ``valid`` (the
    stored valid table) and ``quarantine`` (the stored quarantine table).

    Silver keeps a video's first snapshot only, so one faulty snapshot would
    keep the video out of the valid table for good.  With ``snapshots``, all
    cleaned snapshots, quarantined videos enter with their first passing one.
    """
    silver = silver.select(*SILVER_COLUMNS)
    labelled = quality.label_errors(silver)
    if layout.database:
        ensure_database(spark, layout.database, layout.database_location)
    # The report is five rows; storing it keeps each run's results queryable.
    report = overwrite_and_read(spark, quality.expectation_report(silver), layout, EXPECTATIONS)
    quarantine = append_quarantine(spark, quality.rejected_rows(labelled), layout, as_of)
    valid = quality.valid_rows(labelled)
    if snapshots is not None:
        replacements = passing_snapshots(snapshots, quarantine)
        valid = valid.unionByName(replacements.join(valid.select("video_id"), "video_id", "left_anti"))
    valid = overwrite_and_read(spark, valid, layout, VALID)
    return {"labelled": labelled, "report": report, "valid": valid, "quarantine": quarantine}


def passing_snapshots(snapshots: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The first snapshot of each quarantined video that breaks no rule, if any.

    ``processed_time`` is when the video first entered quarantine, so that
    later runs give the same row.  Snapshots of other videos are dropped before
    any rows are compared.
    """
    entered = quarantine.filter("video_id IS NOT NULL").groupBy("video_id").agg(
        F.min("processed_time").alias("processed_time")
    )
    wanted = snapshots.drop("processed_time").join(broadcast_if_small(entered), "video_id")
    passing = quality.valid_rows(quality.label_errors(wanted.select(*SILVER_COLUMNS)))
    return clean.first_per_key(passing, "video_id", clean.silver_order())


def recover_quarantined(spark: SparkSession, snapshots: DataFrame, layout: Layout) -> DataFrame:
    """Win back quarantined videos that have a snapshot which passes every rule.

    ``snapshots`` are all cleaned snapshots.  Returns one row per quarantined
    video: its ``outcome`` and its first passing snapshot.  ``valid`` videos are
    in the valid table already, ``recovered`` ones are appended to it now, and
    ``waiting`` ones have no passing snapshot.  Quarantine is not changed; a
    rerun appends nothing.
    """
    quarantine = table_or_empty(spark, layout.path(QUARANTINE), QUARANTINE_SCHEMA, layout.fmt)
    ids = quarantine.filter("video_id IS NOT NULL").select("video_id").distinct()
    first = passing_snapshots(snapshots, quarantine)
    valid = read_stored(spark, layout, VALID).select(*SILVER_COLUMNS)
    known = valid.select("video_id", F.lit(True).alias("_known"))
    outcome = (
        F.when(F.col("_known"), "valid")
        .when(F.col("processed_time").isNotNull(), "recovered")
        .otherwise("waiting")
    )
    checked = ids.join(first, "video_id", "left").join(known, "video_id", "left")
    checked = checked.withColumn("outcome", outcome).drop("_known")
    # Stored first: the outcomes depend on the valid table, which grows next.
    checked = overwrite_and_read(spark, checked, layout, RECOVERY)
    recovered = checked.filter("outcome = 'recovered'").select(*SILVER_COLUMNS)
    if layout.database:
        overwrite_and_read(spark, valid.unionByName(recovered), layout, VALID)
    else:
        append_rows(recovered, layout.path(VALID), layout.fmt)
    return checked
