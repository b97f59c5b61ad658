"""Boilerplate lines: lines that a large share of a site's pages carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import join_groups, stored
from clipstream.llm.url_filter import url_parts

# A line on more than this share of its host's pages is boilerplate.
MAX_SHARE = 0.1
# ... if it repeats at all: the lines of a single text are its own.
MIN_REPEATS = 2

_HIDDEN = r"(?is)<(?:script\b.*?</script\s*|style\b.*?</style\s*|!--.*?--)>"
_BLOCKS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|title|nav|footer|header|article|section)\b[^>]*>"
_ENTITIES = {"&nbsp;": " ", "&copy;": "©", "&middot;": "·", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}


def html_lines(html: Column) -> Column:
    """The visible lines of a page: block elements and line feeds end a line.

    Scripts, styles, comments and inline tags go; lines are trimmed and empty
    ones left out.  NULL gives NULL.
    """
    text = F.regexp_replace(html, _HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCKS, "\n"), "<[^>]*>", "")
    for entity, char in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(
        F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != ""
    )


def _buckets(column: str) -> Column:
    """Numbers dealt out by remainder, so that a lookup reads one short list.

    There are as many lists as each is long, about; one empty list for NULL.
    """
    numbers = F.coalesce(column, F.array().cast("array<bigint>"))
    count = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(numbers))).cast("int"))
    return F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.filter(numbers, lambda n: F.pmod(n, count) == i)
    )


def drop_site_boilerplate(
    pages: DataFrame,
    max_share: float = MAX_SHARE,
    lines: Column | None = None,
) -> DataFrame:
    """Removes lines that two or more and over ``max_share`` of a host's texts carry.

    ``pages`` has page_id, ``host`` and ``lines``, or what the expression
    ``lines`` needs.  Returns page_id, host, ``text`` (the remaining lines),
    ``n_lines`` and ``n_dropped``.  A text that a host serves as several pages
    counts once, so copies don't make its lines boilerplate; a text counts a
    line once.  NULL lines give an empty text; a host's only text keeps every
    line.  Pages with the same id are treated one by one.

    Lines are compared by a 64-bit hash, so no line text is shuffled.  A host's
    boilerplate is bounded by its lines per text over ``max_share`` and joins
    the pages as one value; pages of a host with many pages stay where they are.
    """
    lines = F.col("lines") if lines is None else lines
    hashed = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))
    hashed = F.coalesce(hashed, F.array().cast("array<bigint>"))
    host = F.coalesce("host", F.lit(""))
    pages = pages.withColumn("host", host)
    texts = pages.select("host", hashed.alias("hashed")).withColumn("text", F.xxhash64("hashed"))
    texts = texts.dropDuplicates(["host", "text"])
    # The NULL line stands for the text itself and counts the host's texts.
    nothing = F.array(F.lit(None).cast("bigint"))
    counts = stored(
        texts.select("host", F.explode(F.concat("hashed", nothing)).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") >= MIN_REPEATS) | F.col("line").isNull())
    )
    totals = counts.filter("line IS NULL").select("host", F.col("n").alias("texts"))
    common = (
        counts.filter("line IS NOT NULL")
        .join(totals, "host")
        .filter(F.col("n") > max_share * F.col("texts"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = stored(sizes.join(common, "host", "left").select("host", "pages", _buckets("boilerplate").alias("buckets")))
    joined = join_groups(pages, common, "host", "pages").withColumn("lines", lines)

    def is_boilerplate(line: Column) -> Column:
        number = F.xxhash64(line)
        return F.array_contains(F.get("buckets", F.pmod(number, F.size("buckets")).cast("int")), number)

    kept = F.filter("lines", lambda line: ~is_boilerplate(line))
    return joined.withColumn("kept", kept).select(
        "page_id",
        "host",
        F.coalesce(F.array_join("kept", "\n"), F.lit("")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_dropped"),
    )


def clean_pages(pages: DataFrame) -> DataFrame:
    """Visible text of raw web pages without their site's boilerplate."""
    hosts = url_parts(pages).select("page_id", "host", "html")
    return drop_site_boilerplate(hosts, lines=html_lines(F.col("html")))
