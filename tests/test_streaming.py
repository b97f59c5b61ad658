import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from clipstream.schemas import MESSAGE_SCHEMA


def _event(vid, hhmm):
    published = None if hhmm is None else f"2024-01-01T{hhmm}Z"
    return (vid, "t", "c", published, 1, 1, "n", "2024-01-01 00:00:00")


RUNS = [
    [("a", "12:00:00"), ("b", "08:00:00")],
    [("a", "12:00:00"), ("c", "10:00:00"), ("d", "11:00:00"), ("e", "11:00:01"), ("f", None), ("g", "20:00:00")],
    [("a", "21:00:00")],
]


def _messages(spark, start, stop, partition):
    rows = []
    for off in range(start, stop):
        value = json.dumps({"video_id": f"v{off % 7}", "title": f"t{off}", "views": off, "likes": 1})
        rows.append((f"v{off % 7}".encode(), value.encode(), "topic", partition, off,
                     dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _body(items):
    return json.dumps({"items": items})


def test_late_row_report_lets_null_event_times_pass(spark):
    from pyspark.sql import functions as F

    from clipstream.operators.lateness import late_row_report

    rows = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 1, 12)), (2, "b", None), (2, "c", dt.datetime(2024, 1, 1, 9)),
         (2, "a", dt.datetime(2024, 1, 1, 8))],
        "run int, video_id string, published_at timestamp",
    )
    got = {r.run: r for r in late_row_report(rows.withColumn("run", F.col("run"))).collect()}
    assert (got[2].late_rows, got[2].late_new_keys, got[2].new_keys, got[2].keys_in_state) == (2, 1, 1, 2)
