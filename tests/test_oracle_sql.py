"""Each deterministic job against its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from clipstream.plans import  oracle, silver
from tests.helpers import duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    exact = duck(data_dir).execute(
        "SELECT niche, CAST(ingestion_time AS DATE) AS day, count(DISTINCT video_id) FROM ("
        + oracle.query_sql("clean_snapshots")
        + ") GROUP BY ALL"
    ).fetchall()
    exact = {(n, d): c for n, d, c in exact}
    got = {(r.niche, r.day): r.approx_videos for r in silver.approx_distinct_videos(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, count in exact.items():
        assert abs(got[key] - count) <= 0.05 * count, (key, got[key], count)
