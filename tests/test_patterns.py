"""Sketches, surges and phrases on rows made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clipstream.operators import phrases, sketches, surges

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_frequent_words_come_from_daily_sketches(spark):
    rng = random.Random(1)
    # Frequent words over several days, among more rare ones than a sketch follows.
    rows = [(f"top{i}", i % 5) for i in range(20) for _ in range(900 + 10 * i)]
    rows += [(f"rare{rng.randrange(60000)}", rng.randrange(5)) for _ in range(60000)]
    rows += [(None, 0), ("", 1), ("the top1 top1", 2)]
    videos = spark.createDataFrame([(w, DAY + dt.timedelta(days=d)) for w, d in rows], "title string, published_at timestamp")
    stops = spark.createDataFrame([("the",)], "word string")
    days = sketches.word_sketches(videos, stops)
    assert days.count() == 5
    got = [tuple(r) for r in sketches.frequent_words(days, F.trunc("day", "month").alias("month")).orderBy("rank").collect()]
    exact = Counter({f"top{i}": 900 + 10 * i + (i == 1) for i in range(20)})
    assert [r[1] for r in got] == list(range(1, 21))
    assert {r[2] for r in got} == set(exact)
    assert all(abs(r[3] - exact[r[2]]) <= len(rows) / 4000 for r in got)


def test_drift_notices_a_shift(spark):
    rng = random.Random(2)
    daily = [[int(rng.lognormvariate(8, 2)) for _ in range(4000)] for _ in range(4)]
    daily[2] = [3 * v + 50 for v in daily[2]]
    daily.append([0] * 3000 + [7] * 1000)
    rows = [(v, 0, DAY + dt.timedelta(days=2 * d)) for d, values in enumerate(daily) for v in values] + [(1, 1, None)]
    snapshots = spark.createDataFrame(rows, "views long, likes long, ingestion_time timestamp")
    got = sketches.drift(sketches.counter_sketches(snapshots)).collect()
    views = sorted((r for r in got if r.counter == "views"), key=lambda r: r.day)
    assert views[0].distance is None and views[0].previous_day is None
    for before, now, row in zip(daily, daily[1:], views[1:], strict=False):
        exact = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in set(now[::7] + before[::7] + [0, 7]))
        assert row.distance == pytest.approx(exact, abs=0.02)
        assert row.snapshots == len(now) and (row.day - row.previous_day).days == 2
        assert sum(v <= row.median for v in now) >= 0.49 * len(now) <= sum(v >= row.median for v in now) + 1
    assert views[1].distance < 0.06 < 0.2 < views[2].distance
    assert all(r.distance in (None, 0.0) for r in got if r.counter == "likes")


def surge_by_hand(history):
    """The best span of a history of (seconds, views), by comparing all of them."""
    times = {}
    for at, views in history:
        times[at] = max(views, times.get(at, views))
    points = sorted(times.items())
    (t0, v0), (t1, v1) = points[0], points[-1]
    spans = []
    for i, (start, low) in enumerate(points):
        for end, high in points[i + 1 :]:
            excess = high - low - Fraction((v1 - v0) * (end - start), t1 - t0)
            spans.append((-excess, start, end, high - low))
    best = min(spans, default=(0,))
    return best if best[0] < 0 else None


def test_surges_equal_all_spans(spark):
    rng = random.Random(3)
    videos = {
        "steady": [(i * 3600, 100 * i) for i in range(5)],
        "burst": [(0, 0), (3600, 10), (7200, 5000), (10800, 5010)],
        "tie": [(0, 0), (1, 5), (2, 5), (3, 10), (4, 10)],
        "falling": [(0, 90), (10, 20), (20, 80), (30, 0)],
        "single": [(5, 5)],
        "twice": [(0, 1), (0, 4), (9, 9)],
        "huge": [(0, 0), (1, 2**62), (10**8, 2**62 + 5)],
    }
    videos |= {f"r{i}": [(rng.randrange(40), rng.randrange(60)) for _ in range(12)] for i in range(60)}
    rows = [(v, n, DAY + dt.timedelta(seconds=t)) for v, history in videos.items() for t, n in history * 2]
    rows += [("steady", 10**9, None), (None, 1, DAY), (None, 5, DAY + dt.timedelta(days=1))]
    got = {r.video_id: r for r in surges.view_surges(
        spark.createDataFrame(rows, "video_id string, views long, ingestion_time timestamp")).collect()}
    expected = {v: s for v, history in videos.items() if (s := surge_by_hand(history))}
    assert set(got) == set(expected) and "steady" not in got and "burst" in got
    for video, (excess, start, end, gained) in expected.items():
        row = got[video]
        span = [int(t.timestamp()) - int(DAY.timestamp()) for t in (row.surge_start, row.surge_end)]
        assert (span, row.views_gained) == ([start, end], gained), video
        assert row.excess_views == math.floor(-excess + Fraction(1, 2))


def test_phrases_by_surprise(spark):
    titles = ["hot take now", "my hot take", "hot  take hot take", "hot soup", "cold take", "a hot, take", "the end", "the end", None, ""]
    titles += [f"filler{i} words{i}" for i in range(20)]
    rows = [(t, 100 * i, None if i == 1 else i / 10) for i, t in enumerate(titles)]
    trending = spark.createDataFrame(rows, "title string, views long, engagement_rate double")
    got = phrases.title_phrases(trending, spark.createDataFrame([("the",), (None,)], "word string")).collect()
    assert [r.phrase for r in got] == ["hot take"]
    # Pairs: hot take 3, take now, my hot, take hot, hot soup, cold take, the end 2, filler 20.
    n, both, first, second = 30, 3, 4, 4
    cells = [(both, first * second), (first - both, first * (n - second)), (second - both, (n - first) * second),
             (n - first - second + both, (n - first) * (n - second))]
    score = 2 * sum(o * math.log(o * n / e) for o, e in cells)
    assert got[0].videos == 3 and got[0].score == pytest.approx(score, abs=1e-4)
    assert got[0].avg_views == 100 and got[0].avg_engagement == pytest.approx(0.1)
