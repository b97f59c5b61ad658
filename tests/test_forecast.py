"""The view forecast on histories made up for the tests."""

import datetime as dt
import math
import random

from clipstream.operators import forecast

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "video_id string, views long, published_at timestamp, ingestion_time timestamp"


def history(video, days, published=DAY):
    """Views that grow with the square root of age, far slower than constant pace."""
    scale = random.Random(video).randrange(50, 5000)
    return [(video, int(scale * math.sqrt(d + 1)), published, DAY + dt.timedelta(days=d, hours=1)) for d in days]


def test_forecast_learns_how_growth_slows(spark):
    rows = [row for i in range(80) for row in history(f"v{i}", range(10))]
    rows += [("odd", 7, None, DAY), ("odd", 3, None, DAY + dt.timedelta(days=2)), ("never", 5, DAY, None)]
    states = forecast.daily_states(spark.createDataFrame(rows * 2, SCHEMA))
    assert states.count() == 802
    model = forecast.train_forecast(states)
    week = DAY + dt.timedelta(days=16, hours=1)
    known = [(v, DAY + dt.timedelta(days=9, hours=1), n, DAY, None, week) for v, n in (("new", 1000), ("none", 0))]
    known += [("undated", week, 50, None, None, week), ("future", DAY, 50, week, None, week)]
    table = spark.createDataFrame(known, "video_id string, at timestamp, views long, published_at timestamp, growth double, target_at timestamp")
    found = {r.video_id: r.forecast_views for r in forecast.forecast_views(table, model).collect()}
    true = 1000 * math.sqrt(17 / 10)
    constant = 1000 * (16 + 1 / 24) / (9 + 1 / 24)
    assert abs(math.log(found["new"] / true)) < abs(math.log(constant / true)) / 2
    assert found["undated"] == found["future"] == 50 and 0 <= found["none"] < 2
    # Without a model videos keep their pace.
    kept = {r.video_id: r.forecast_views for r in forecast.forecast_views(table, None).collect()}
    assert abs(kept["new"] - constant) < 2
    assert forecast.train_forecast(states.limit(0)) is None
