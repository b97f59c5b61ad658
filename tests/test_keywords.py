import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
import regex

from clipstream.operators import keywords as K
from clipstream.operators import scoring
from clipstream.schemas import SILVER_SCHEMA

T0 = dt.datetime(2024, 1, 1)
WORD = regex.compile(r"[\p{L}\p{N}_]{2,}")


def _videos(spark, titles):
    rows = [(f"v{i}", t, "c", T0, 100, 10, "n", T0, T0) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def _stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_candidate_words(spark):
    videos = _videos(spark, ["c++ été don't 4k a 日本語 #tag my_var", "", "a the", "pasta pasta pasta"])
    got = sorted(tuple(r) for r in K.keyword_candidates(videos, _stops(spark, ["the"])).collect())
    assert got == sorted(
        [("v0", w) for w in ["été", "don", "4k", "日本語", "tag", "my_var"]] + [("v3", "pasta")]
    )


def _brute_tfidf(titles, stops, top_n=3):
    words = {f"v{i}": [w for w in WORD.findall(t) if w not in stops] for i, t in enumerate(titles)}
    n = len(titles)
    df = Counter(w for ws in words.values() for w in set(ws))
    out = set()
    for vid, ws in words.items():
        tf = Counter(ws)
        scored = {w: round(c * (math.log((1 + n) / (1 + df[w])) + 1), 4) for w, c in tf.items()}
        ranked = sorted(scored.items(), key=lambda kv: (-kv[1], kv[0]))[:top_n]
        out |= {(vid, w, i + 1, s) for i, (w, s) in enumerate(ranked)}
    return out


def test_tfidf_matches_brute_force(spark):
    titles = [
        "pasta pasta recipe quick",
        "quick recipe for pasta",
        "",
        "the the the",
        "日本語 recipe 日本語 #tag",
        "a b c dd ee ff gg",
        "tie tie zz yy xx",
    ]
    stops = {"the", "for"}
    got = {tuple(r) for r in K.tfidf_keywords(_videos(spark, titles).repartition(4), _stops(spark, stops)).collect()}
    assert got == _brute_tfidf(titles, stops)


def test_keyword_metrics_mean_of_ratios(spark):
    rows = [
        ("a", "pasta", "c", T0, 100, 10, "n", T0, T0),
        ("b", "pasta", "c", T0, 300, 90, "n", T0, T0),
        ("c", "soup", "c", T0, 0, 0, "n", T0, T0),
        ("d", "soup", "c", T0, 100, 10, "n", T0, T0),
        ("e", "", "c", T0, 100, 10, "n", T0, T0),
    ]
    videos = spark.createDataFrame(rows, SILVER_SCHEMA)
    trending = scoring.score_trends(videos, T0)
    metrics = {r.keyword: r for r in K.keyword_metrics(K.tfidf_keywords(videos, None), trending).collect()}
    assert metrics["pasta"].avg_views == 200.0
    assert metrics["pasta"].avg_engagement == pytest.approx(0.2)
    assert metrics["soup"].avg_views == 50.0
    assert metrics["soup"].avg_engagement == pytest.approx(0.1)
    tags = {r.keyword: r.hashtag for r in scoring.with_hashtags(K.keyword_metrics(K.tfidf_keywords(videos, None), trending)).collect()}
    assert tags == {"pasta": "#pasta", "soup": "#soup"}


def test_empty_input_gives_empty_tables(spark):
    videos = _videos(spark, [])
    top = K.tfidf_keywords(videos, _stops(spark, ["a"]))
    assert top.count() == 0
    metrics = K.keyword_metrics(top, scoring.score_trends(videos, T0))
    assert metrics.columns == ["keyword", "avg_views", "avg_engagement"]
    assert metrics.count() == 0


def test_rank_keywords_numbers_without_gaps(spark):
    rows = [(f"k{i:04d}", float(i % 37), 0.1) for i in range(2000)]
    metrics = spark.createDataFrame(rows, "keyword string, avg_views double, avg_engagement double").repartition(5)
    got = [(r.rank, r.keyword) for r in K.rank_keywords(metrics).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_gold_refresh_on_empty_input_writes_empty_tables(spark, tmp_path):
    from clipstream.config import Layout
    from clipstream.plans.gold import refresh_gold
    from clipstream.schemas import HASHTAG_SCHEMA, KEYWORD_METRICS_SCHEMA, TRENDING_SCHEMA

    layout = Layout(str(tmp_path / "lake"), database=None)
    tables = refresh_gold(spark, _videos(spark, []), _stops(spark, ["a"]), layout, T0)
    for name, schema in [("gold_trending_videos", TRENDING_SCHEMA), ("gold_keywords", KEYWORD_METRICS_SCHEMA), ("gold_hashtags", HASHTAG_SCHEMA)]:
        stored = spark.read.parquet(layout.path(name))
        assert stored.count() == 0
        assert stored.columns == schema.fieldNames()
