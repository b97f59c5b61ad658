"""Property tests: operators against plain-Python statements of the same rules."""

import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipstream.functions.text import title_words
from clipstream.functions.times import parse_utc_timestamp
from clipstream.operators.clean import first_per_key

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _python_parse(text):
    if text is None or not ISO.match(text):
        return None
    value = text.replace(" ", "T", 1)
    if value.endswith("Z"):
        value = value[:-1] + "+00:00"
    if not re.search(r"[+-]\d{2}:\d{2}$", value):
        value += "+00:00"
    main, _, rest = value.partition(".")
    if rest:
        frac, zone = rest[:-6], rest[-6:]
        value = f"{main}.{(frac + '000000')[:6]}{zone}"
    try:
        parsed = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


timestamps = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.builds(
        lambda d, sep, frac, zone: d.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + frac + zone,
        st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)),
        st.sampled_from(["T", " "]),
        st.sampled_from(["", ".000", ".5", ".123456"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00"]),
    ),
)


@SETTINGS
@given(st.lists(timestamps, max_size=20))
def test_timestamp_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(parse_utc_timestamp("s").alias("p")).collect()]
    assert got == [_python_parse(t) for t in texts]


WORD = regex.compile(r"[\p{L}\p{N}_]{2,}")

# Letters, digits and separators from several scripts, combining marks and
# emoji; all assigned in every Unicode version the JVM and Python may ship.
TITLE_CHARS = "aZé ß_09٣²½'#+-.\t\nΣσς日本語한국어кирилл\u0301\u0308🔥😀 İıÅ"


@SETTINGS
@given(st.lists(st.text(alphabet=TITLE_CHARS, max_size=40), max_size=15))
def test_title_words_match_unicode_regex(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [list(r.w) for r in df.select(title_words("t").alias("w")).collect()]
    assert got == [WORD.findall(t) for t in titles]


rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 5)),
        st.integers(0, 3),
        st.sampled_from(["x", "y", None]),
    ),
    max_size=40,
)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_first_per_key_matches_sorting(spark, data, parts):
    df = spark.createDataFrame(data, "k string, t int, v int, s string").repartition(parts)
    order = [F.col("t").isNull(), "t", -F.col("v"), F.col("s").isNull(), F.col("s")]
    got = sorted(first_per_key(df, "k", order).collect(), key=repr)
    expected = {}
    for row in data:
        sort_key = (row[1] is None, row[1] or 0, -row[2], row[3] is None, row[3] or "")
        if row[0] not in expected or sort_key < expected[row[0]][0]:
            expected[row[0]] = (sort_key, row)
    assert [tuple(r) for r in got] == sorted((v[1] for v in expected.values()), key=repr)


def _python_counter(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return 0
    value = int(text.strip())
    return value if -(2**63) <= value < 2**63 else 0


counters = st.one_of(
    st.none(),
    st.integers(-(10**20), 10**20).map(str),
    st.sampled_from(["", "1.5", "abc", " 12 ", "+7", "-0", "1e3", "0012"]),
)


@SETTINGS
@given(st.lists(counters, max_size=20))
def test_counter_strings_match_python(spark, texts):
    from clipstream.operators.feed import counter

    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.v for r in df.select(counter(F.col("c")).alias("v")).collect()]
    assert got == [_python_counter(t) for t in texts]


event_text = st.one_of(st.none(), st.text(alphabet=TITLE_CHARS + '"\\\\/\\r\\x00\\x1f', max_size=30))


@SETTINGS
@given(st.lists(st.tuples(event_text, event_text, st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))), max_size=15))
def test_encode_then_parse_round_trips(spark, data):
    from clipstream.operators.clean import parse_messages
    from clipstream.operators.feed import encode_messages

    rows = [(f"v{i}", t, c, None, n, 0, None, None) for i, (t, c, n) in enumerate(data)]
    schema = ("video_id string, title string, channel string, published_at string, views bigint, "
              "likes bigint, niche string, ingestion_time string")
    events = spark.createDataFrame(rows, schema)
    back = sorted(tuple(r) for r in parse_messages(encode_messages(events)).collect())
    assert back == sorted(rows)
