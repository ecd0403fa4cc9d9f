"""Judging crawled URLs by rules and by boosted trees on their spelling.

Editors allow or block hosts and paths by rules. All other URLs are judged by
gradient-boosted trees, which learn from URLs that reviewers have labelled. Their
features are lexical: lengths, depths, digits, entropy, parameters, and how often
labelled URLs with the same words, site and name endings were blocked.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Applies to a host with all its subdomains where the path begins so."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
FEATURES = ("url_length", "host_length", "path_depth", "host_depth", "digit_ratio", "entropy", "n_parameters",
            "n_hyphens", "has_fragment")
PART_FEATURES = ("site_odds", "highest_odds", "lowest_odds", "summed_odds", "known_parts")
# Parts of a URL that fewer labelled URLs have say nothing, unless they name its site.
MIN_LABELS = 4
MAX_LABELS = 200_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def deciding_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null without one."""
    longest_first = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
            for r in longest_first]
    return tuple(F.coalesce(F.lit(None).cast("string"), *(F.when(f, F.lit(value(r)))
                                                          for f, r in zip(fits, longest_first, strict=True)))
                 for value in (str, lambda r: r.verdict))


def _occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Features of each URL's spelling, beside columns url, host and path."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    counts = [_occurrences(F.lower(url), c) / length for c in LOWER + "0123456789-._/?=&#:%"]
    entropy = reduce(lambda a, b: a + b, [F.when(c > 0, -c * F.log2(c)).otherwise(0.0) for c in counts])
    digits = reduce(lambda a, b: a + b, [_occurrences(url, d) for d in "0123456789"])
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return pages.select(
        "*", F.length(url).alias("url_length"), F.length("host").alias("host_length"),
        _occurrences(F.col("path"), "/").alias("path_depth"), _occurrences(F.col("host"), ".").alias("host_depth"),
        (digits / length).alias("digit_ratio"), entropy.alias("entropy"),
        F.when(query == "", 0).otherwise(_occurrences(query, "&") + 1).alias("n_parameters"),
        _occurrences(url, "-").alias("n_hyphens"), url.contains("#").cast("int").alias("has_fragment"))


def url_parts(url: str | None) -> list[str]:
    """The site, its name's endings of three to seven letters, and all words of a URL."""
    address = (url or "").strip().lower().partition("://")[2] or (url or "").strip().lower()
    host = re.split("[/?#:]", address, maxsplit=1)[0]
    labels = host.split(".")
    name = labels[-3] if len(labels) > 2 else labels[0]
    endings = {f"-{name[-n:]}" for n in range(3, 8) if len(name) > n}
    return ["." + ".".join(labels[-3:]), *sorted(endings | set(re.findall("[a-z]{3,}", address)))]


def part_odds(labelled: pd.DataFrame) -> dict[str, float]:
    """For each part, the log odds of being blocked against those of all labelled URLs."""
    seen, blocked = Counter(), Counter()
    for url, label in zip(labelled["url"], labelled["label"], strict=True):
        parts = set(url_parts(url))
        seen.update(parts)
        if label:
            blocked.update(parts)
    share = (sum(labelled["label"]) + 1) / (len(labelled) + 2)
    usual = math.log(share / (1 - share))
    return {part: math.log((blocked[part] + share) / (n - blocked[part] + 1 - share)) - usual
            for part, n in seen.items() if n >= MIN_LABELS or part.startswith(".")}


def _with_part_features(urls: DataFrame, odds: dict[str, float]) -> DataFrame:
    @F.pandas_udf(", ".join(f"{name} double" for name in PART_FEATURES))
    def described(url: pd.Series) -> pd.DataFrame:
        rows = []
        for parts in map(url_parts, url):
            known = [odds[p] for p in parts[1:] if p in odds] or [0.0]
            rows.append((odds.get(parts[0], 0.0), max(known), min(known), sum(known), float(len(known))))
        return pd.DataFrame(rows, columns=list(PART_FEATURES))

    columns = [c for c in urls.columns if c != "url"]
    return (urls.withColumn("parts", described("url"))
            .select("url", *columns, *(F.col(f"parts.{name}").alias(name) for name in PART_FEATURES)))


class UrlClassifier:
    """Boosted trees over lexical features, and the odds of the parts they know."""

    def __init__(self, labelled: DataFrame, trees: int = 20, depth: int = 4, max_labels: int = MAX_LABELS):
        """Learn from ``labelled``, with columns url and label (``allow`` or ``block``).

        At most about ``max_labels`` rows are used, picked by a hash of the URL;
        others and rows without a label are passed over. The odds of parts come
        from half of the URLs of two thirds of the sites, and the trees from the
        rest, so that they see known sites as well as new ones. Without both
        labels, the only one holds for all URLs, and ``allow`` without any.
        """
        rows = labelled.where("url is not null").select("url", F.when(F.col("label") == "block", 1.0).when(
            F.col("label") == "allow", 0.0).alias("label")).where("label is not null")
        share = min(1.0, max_labels / max(1, rows.count()))
        rows = rows.where(F.pmod(F.xxhash64("url"), F.lit(2**30)) < share * 2**30).toPandas()
        self.usual = float(rows["label"].mean()) if len(rows) else 0.0
        self.odds: dict[str, float] = {}
        self.model = None
        checksum = lambda text: zlib.crc32(text.encode())
        first = rows["url"].map(lambda url: checksum(url_parts(url)[0]) % 3 > 0 and checksum(url) % 2 == 0).astype(bool)
        if all(rows["label"][part].nunique() == 2 for part in (first, ~first)):
            self.odds = part_odds(rows[first])
            examples = labelled.sparkSession.createDataFrame(rows[~first])
            self.model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(
                self._described(examples).select("features", "label"))
            # What is known for certain by now may count for every URL.
            self.odds = part_odds(rows)

    def _described(self, urls: DataFrame) -> DataFrame:
        host, path = split_url(F.col("url"))
        urls = lexical_features(_with_part_features(urls.withColumns({"host": host, "path": path}), self.odds))
        return VectorAssembler(inputCols=[*FEATURES, *PART_FEATURES], outputCol="features").transform(urls)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add host, path and ``block_score``, the chance that a reviewer would block the URL."""
        described = self._described(urls)
        if self.model is None:
            scored = described.withColumn("block_score", F.lit(self.usual))
        else:
            scored = self.model.transform(described).withColumn("block_score", vector_to_array("probability")[1])
        return scored.select(*urls.columns, "host", "path", "block_score")


def learnt_verdict() -> Column:
    return F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")


def judge_urls(pages: DataFrame, classifier: UrlClassifier, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every page: page_id, url, host, path, rule, verdict, and the score of blocking.

    The rule's verdict holds where one applies; the classifier judges the others,
    blocking from a chance of one half. Null URLs have an empty host and path and
    are judged like others.
    """
    rule, verdict = deciding_rule(rules)
    return (classifier.score(pages.select("page_id", "url")).withColumns({"rule": rule, "rule_verdict": verdict})
            .select("page_id", "url", "host", "path", "rule",
                    F.coalesce("rule_verdict", learnt_verdict()).alias("verdict"), "block_score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL in ``pages``, learnt from all reviewed URLs."""
    return judge_urls(read_table(spark, data_dir, "pages"), UrlClassifier(read_table(spark, data_dir, "url_labels")))


def reviewed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the classifier, without rules, judges URLs that reviewers labelled.

    ``held_out`` marks what it has not learnt from, and where its verdicts can be
    compared with the reviewers': a tenth of the sites (``site``), and a tenth of the
    other sites' URLs (``url``).
    """
    reviewed = read_table(spark, data_dir, "url_labels").select("url_id", "url", "label")
    host = F.regexp_extract(F.lower("url"), r"^(?:[a-z]+://)?([^/?#:\s]*)", 1)
    site = F.substring_index(host, ".", -3)
    reviewed = reviewed.withColumn("held_out", F.when(F.crc32(site.cast("binary")) % 10 == 0, "site").when(
        F.crc32(F.trim("url").cast("binary")) % 10 == 0, "url"))
    judged = UrlClassifier(reviewed.where("held_out is null")).score(reviewed)
    return judged.select("url_id", "url", "label", "held_out", "block_score", learnt_verdict().alias("verdict"))
