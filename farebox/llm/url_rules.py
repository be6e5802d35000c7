"""URL filtering by listed rules and by association rules mined from labelled pages.

URLs become sets of tokens (domain suffixes, path words, query names). FP-growth finds token
combinations that occur with a label often enough; combinations that are confident, more so than
any part of them, and by counts that chance does not explain, become rules. An inverted index from token to rule matches them: a rule
fires when as many of its tokens meet the URL as it has.

Defined cases: a null URL or one without ``://`` has an empty host and path; listed rules win over
mined ones, the longest first; without labels or rules that qualify every URL is allowed.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import saved
from farebox.sources.tables import read_table

LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "label=block"


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule (host/path) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: domain suffixes, path words without their digits, query names."""
    labels = F.split(host_of(url), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(path_of(url), F.lit(r"[\p{L}-]+"), F.lit(0)), lambda w: F.concat(F.lit("path="), w))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda w: F.concat(F.lit("query="), w))
    return F.array_distinct(F.concat(suffixes, words, names))


def document_number(url: Column) -> Column:
    """The number that ends a URL's path, as in /en/7817 or /en/7817.html, or null."""
    return F.regexp_extract(path_of(url), r"/([0-9]+)(?:/|\.[A-Za-z]+)?$", 1).try_cast("long")


def mine(labelled: DataFrame, support: float = 0.002, confidence: float = 0.6, longest: int = 3, doubt: float = 0.05) -> DataFrame:
    """Rules (rule, tokens, confidence) that block, from columns ``url`` and ``bad`` (boolean).

    Every URL counts once per label. The lower confidence bound of a rule's block rate (Chernoff's, from
    its counts) must exceed the rate of all URLs; it is so strict that with unrelated labels any rule at
    all is made with a probability of at most ``doubt``, however many combinations are tried.
    """
    baskets = saved(labelled.where("url is not null and bad is not null").select("url", "bad").distinct().select(
        F.concat(tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")), "url-rules")
    base = baskets.agg(F.avg(F.array_contains("items", BAD).cast("double"))).first()[0] or 0.0
    sets = saved(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.select(
        F.array_sort(F.array_remove("items", BAD)).alias("tokens"), F.array_contains("items", BAD).alias("bad"), "freq").where(
        F.size("tokens").between(1, longest)), "url-rules")
    tried = sets.where("not bad")
    rate, n = F.col("hits") / F.col("freq"), F.col("freq")
    surprise = n * (rate * F.log(rate / base) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base))).otherwise(0.0))
    kept = saved(tried.join(sets.where("bad").select("tokens", F.col("freq").alias("hits")), "tokens").where(
        (rate >= confidence) & (rate > base) & (surprise > math.log(max(tried.count(), 1) / doubt))).select(
        F.array_join("tokens", " ").alias("rule"), "tokens", rate.alias("confidence")), "url-rules")
    part = kept.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"), F.explode("tokens").alias("token"))
    wide = kept.select("rule", "tokens", "confidence", F.explode("tokens").alias("token"))
    needless = wide.join(part, "token").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("part_confidence") >= F.col("confidence")))
    return kept.join(needless.select("rule").distinct(), "rule", "left_anti")


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that some rule matches, by an inverted index over tokens."""
    index = rules.select("rule", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    met = urls.select("url").distinct().select("url", F.explode(tokens(F.col("url"))).alias("token")).join(index, "token")
    return met.groupBy("url", "rule", "needed").count().where("count = needed").select("url").distinct()


def judge(pages: DataFrame, labelled: DataFrame, listed: dict[str, str], key: str = "page_id") -> DataFrame:
    """key, host, path, rule (the listed one, or null) and verdict for every row of ``pages``."""
    hit = matches(pages, saved(mine(labelled), "url-rules")).select("url", F.lit("block").alias("mined"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select(key, "url").join(hit, "url", "left").select(key, host.alias("host"), path.alias("path"), "mined")
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in listed.items()], F.col("mined"), F.lit("allow"))
    return rows.withColumn("rule", rule).select(key, "host", "path", "rule", verdicts.alias("verdict"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``bad`` of the pages whose document, the one that the URL's number names, is labelled."""
    return pages.select("url", document_number(F.col("url")).alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL. Pages of documents labelled poor or toxic teach the mined rules."""
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return judge(pages, labelled_urls(pages, read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])), LISTED)
