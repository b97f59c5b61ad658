import datetime as dt

import pytest

from clipstream.operators import scoring
from clipstream.schemas import SILVER_SCHEMA

AS_OF = dt.datetime(2024, 1, 31)

# views, likes, age, engagement, velocity, log views, bucket, score
CASES = [
    (1000, 100, dt.timedelta(hours=1), 0.1, 1000, 6.908755, "last_1h", 501.411751),
    (6000, 300, dt.timedelta(hours=6), 0.05, 1000, 8.699681, "last_6h", 501.754936),
    (24000, 0, dt.timedelta(hours=24), 0.0, 1000, 10.085851, "last_24h", 502.017170),
    (24000, 240, dt.timedelta(hours=24, seconds=1), 0.01, 999.988426, 10.085851, "older", 502.014383),
    (1000, 10, dt.timedelta(hours=-2), 0.01, -500, 6.908755, "last_1h", -248.615249),
    (100, 200, dt.timedelta(hours=2), 2.0, 50, 4.615121, "last_6h", 26.523024),
    (3_000_000_000, 30_000_000, dt.timedelta(hours=1000), 0.01, 3_000_000, 21.821878, "older", 1500004.367376),
    (0, 0, dt.timedelta(hours=2), None, 0, 0.0, "last_6h", None),
    (1000, 10, dt.timedelta(0), 0.01, None, 6.908755, "last_1h", None),
]


def _close(a, b):
    if b is None:
        return a is None
    return a == pytest.approx(b, abs=1e-6)


def test_metric_table(spark):
    rows = [
        (f"v{i}", "t", "c", AS_OF - age, v, l, "n", AS_OF, AS_OF)
        for i, (v, l, age, *_rest) in enumerate(CASES)
    ]
    out = {r.video_id: r for r in scoring.score_trends(spark.createDataFrame(rows, SILVER_SCHEMA), AS_OF).collect()}
    for i, (_v, _l, _age, eng, vel, logv, bucket, score) in enumerate(CASES):
        r = out[f"v{i}"]
        assert _close(r.engagement_rate, eng), (i, r)
        assert _close(r.view_velocity, vel), (i, r)
        assert _close(r.log_views, logv), (i, r)
        assert r.time_bucket == bucket, (i, r)
        assert _close(r.trend_score, score), (i, r)


def test_two_term_score(spark):
    rows = [("v", "t", "c", AS_OF - dt.timedelta(hours=1), 1000, 100, "n", AS_OF, AS_OF)]
    r = scoring.two_term_scores(spark.createDataFrame(rows, SILVER_SCHEMA), AS_OF).collect()[0]
    assert r.trend_score == pytest.approx(0.6 * 1000 + 0.4 * 0.1)


def test_row_ids_are_unique(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("cast(id as string) as video_id")
    ids = [r.id for r in scoring.with_row_id(df).collect()]
    assert len(set(ids)) == 5000 and all(i is not None for i in ids)
