"""URL filtering: explicit rules first, then gradient-boosted trees.

The trees see lexical features only (lengths, depth, digits, entropy,
parameters) and how often labelled URLs under the same host suffix are bad, so
they judge URLs that no rule names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import join_groups, stored

TRAIN_ROWS = 20_000
SUFFIX_LABELS = (1, 2, 3)
# Labelled URLs that a suffix's bad rate is shrunk towards the overall rate by.
PRIOR_URLS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and a path prefix, such as ``example.net/en/``."""

    place: str
    verdict: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host) :]

    def fits(self) -> Column:
        """On columns ``host`` and ``path``: the rule's host or a subdomain of it."""
        at_host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return at_host & F.startswith("path", F.lit(self.path))


def url_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path`` of ``url``.

    Both are empty for NULL and for text without ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, _PARTS, 2)})


def apply_rules(parts: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``parts`` with ``rule``, the longest that fits, and ``ruled``, its verdict."""
    fitting = F.lit(None).cast("struct<rule: string, ruled: string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        found = F.struct(F.lit(rule.place).alias("rule"), F.lit(rule.verdict).alias("ruled"))
        fitting = F.when(rule.fits(), found).otherwise(fitting)
    return parts.withColumn("_fit", fitting).select("*", "_fit.rule", "_fit.ruled").drop("_fit")


def _entropy(text: Column) -> Column:
    """Bits per character by the character frequencies of the text."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(char: Column) -> Column:
        return (size - F.length(F.replace(text, char, F.lit("")))) / size

    chars = F.array_distinct(F.split(text, ""))
    chars = F.filter(chars, lambda c: c != "")
    return F.aggregate(chars, F.lit(0.0), lambda bits, c: bits - share(c) * F.log2(share(c)))


def _lexical() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        "path_depth": F.size(F.split("path", "/")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&]*=")),
        "entropy": _entropy(F.col("host")),
    }


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


@dataclass
class UrlModel:
    """``suffixes`` has the bad rate of each host suffix of all labelled URLs.

    Its ``hosts`` counts the labelled hosts under the suffix.
    """

    suffixes: DataFrame
    base_rate: float
    trees: PipelineModel | None = None

    def features(self, parts: DataFrame) -> DataFrame:
        """The lexical features and suffix statistics of every URL.

        The statistics are looked up once for each host.  URLs of hosts with
        many URLs then stay where they are; all others are shuffled by host.
        ``parts`` is read three times.
        """
        hosts = parts.groupBy("host").agg(F.count(F.lit(1)).alias("urls"))
        ends = F.posexplode(F.array(*map(_suffix, SUFFIX_LABELS))).alias("at", "suffix")
        known = join_groups(stored(hosts.select("host", "urls", ends)), self.suffixes, "suffix", "hosts")
        rates = {
            f"bad_rate{n}": F.coalesce(F.max(F.when(F.col("at") == at, F.col("bad_rate"))), F.lit(self.base_rate))
            for at, n in enumerate(SUFFIX_LABELS)
        }
        rated = known.groupBy("host", "urls").agg(*(rate.alias(name) for name, rate in rates.items()))
        return join_groups(parts, stored(rated), "host", "urls").withColumns(_lexical())


def train_url_model(labelled: DataFrame, rows: int = TRAIN_ROWS) -> UrlModel:
    """Suffix statistics of all labelled URLs, and trees fitted on at most ``rows``.

    ``labelled`` has ``url`` and ``bad`` (0 or 1; NULL rows are left out).  The
    sample is chosen by a hash of the URL.  Labels of one kind need no trees:
    the model then gives that label to every URL, and allows all without any.
    """
    labelled = labelled.filter("url IS NOT NULL AND bad IS NOT NULL").select("url", "bad")
    hosts = stored(
        url_parts(labelled).groupBy("host").agg(F.sum("bad").alias("bad"), F.count("bad").alias("urls"))
    )
    rate = hosts.agg(F.sum("bad") / F.sum("urls")).first()[0] or 0.0
    suffixes = (
        hosts.select("bad", "urls", F.explode(F.array_distinct(F.array(*map(_suffix, SUFFIX_LABELS)))).alias("suffix"))
        .groupBy("suffix")
        .agg(
            ((F.sum("bad") + PRIOR_URLS * rate) / (F.sum("urls") + PRIOR_URLS)).alias("bad_rate"),
            F.count(F.lit(1)).alias("hosts"),
        )
    )
    model = UrlModel(stored(suffixes), rate)
    if 0 < rate < 1:
        sample = stored(url_parts(labelled.orderBy(F.xxhash64("url"), "url", "bad").limit(rows)))
        names = [*_lexical(), *(f"bad_rate{n}" for n in SUFFIX_LABELS)]
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        data = assembler.transform(model.features(sample)).select("features", "bad")
        trees = GBTClassifier(labelCol="bad", maxIter=10, maxDepth=3, seed=1).fit(stored(data))
        model.trees = PipelineModel([assembler, trees])
    return model


def judge_urls(urls: DataFrame, rules: list[UrlRule], model: UrlModel) -> DataFrame:
    """``urls`` with host, path, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides; other URLs go by the model.  NULL and
    malformed URLs are judged by their empty parts.  Columns of ``urls`` with a
    result's name are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    given = [F.col(f"given.{c}") for c in urls.columns if c not in results]
    parts = url_parts(urls.select("url", F.struct("*").alias("given")))
    if model.trees:
        scored = apply_rules(model.trees.transform(model.features(parts)), rules)
        bad = F.col("prediction") > 0.5
    else:
        scored, bad = apply_rules(parts, rules), F.lit(model.base_rate > 0.5)
    verdict = F.coalesce("ruled", F.when(bad, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).select(*given, *results)
