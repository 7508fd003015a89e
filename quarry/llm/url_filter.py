"""Allow or block web pages by rules and by the reputation of their host.

Labelled pages give each host a share of bad pages. Hosts with few labels borrow
from their registered domain, domains from their suffix, and suffixes from all
pages: at each level a beta prior, centred on the level above and as strong as
the data make it, is updated with the level's own counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import materialize
from quarry.sources.tables import read_table

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Suffixes of two labels, like co.uk, have one of these before a country code.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Host of ``url`` with ASCII letters in lower case; empty without a ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest_first]
    return F.coalesce(*fits, F.lit(None))


def _strength(level: DataFrame) -> float:
    """How many pages the prior of ``level(pages, bad, prior)`` is worth.

    The spread of the counts beyond binomial noise gives the correlation within
    a group, and that the size of the beta prior. One row reaches the driver.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    row = level.where("pages > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * noise).alias("extra"),
        F.sum(F.col("pages") * (F.col("pages") - 1) * noise).alias("scale")).first()
    correlation = row["extra"] / row["scale"] if row["scale"] else 0.0
    return 1 / min(max(correlation, 0.001), 0.9) - 1


def host_reputation(hosts: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages for ``hosts(host, pages, bad)``, one row per host.

    Returns host, bad_share and bad_share_low, its one-sided lower bound. Hosts
    without labelled pages have the posterior that their domain lends them.
    """
    suffix = rf"((?:\.(?:{SECOND_LEVEL}))?\.[a-z]{{2}}|\.[^.]*)$"
    ip = F.col("host").rlike(r"^[\d.:\[\]]*$")
    hosts = materialize(hosts
                        .withColumn("suffix", F.when(ip, "").otherwise(F.regexp_extract("host", suffix, 1)))
                        .withColumn("domain", F.when(ip, F.col("host")).otherwise(
                            F.regexp_extract("host", rf"([^.]*){suffix}", 0))))
    total = hosts.agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")).first()
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = list(dict.fromkeys([level, *([parent] if parent else [])]))
        counts = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if parent is None:
            counts = counts.withColumn("prior", F.lit(((total["bad"] or 0) + 1) / ((total["pages"] or 0) + 2)))
        else:
            counts = counts.join(above.select(parent, F.col("bad_share").alias("prior")), parent)
        strength = _strength(counts)
        above = counts.withColumn("size", F.col("pages") + strength).withColumn(
            "bad_share", (F.col("bad") + F.col("prior") * strength) / F.col("size"))
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("size") + 1))
    return above.select("host", "bad_share", (F.col("bad_share") - z * spread).alias("bad_share_low"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[UrlRule, ...] = RULES,
                most_bad: float = 0.3) -> DataFrame:
    """Judge each row of ``pages(page_id, url)``: page_id, host, path, rule, verdict.

    The longest rule that fits decides. Other pages are blocked if, going by
    ``labelled(host, bad)``, their host surely has more than ``most_bad`` bad
    pages. Urls without a host share the empty host.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    outcomes = labelled.groupBy("host").agg(F.count("bad").alias("pages"), F.sum(F.col("bad").cast("int")).alias("bad"))
    hosts = (judged.select("host").distinct().join(outcomes, "host", "left")
             .select("host", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("bad", F.lit(0)).alias("bad")))
    by_host = host_reputation(hosts).select(
        "host", F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow").alias("by_reputation"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(by_host, "host").withColumn("found", found)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "by_reputation").alias("verdict")))


def filtered_urls(spark: SparkSession, base: str) -> DataFrame:
    """Judge every url of ``pages``.

    A page's path ends in the number of the document it shows, with or without a
    final slash, which leads to the labels; a page is bad if its document is toxic
    or of low quality.
    """
    pages = read_table(spark, base, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), r"(\d+)[^/\d]*/?$", 1)
    labels = read_table(spark, base, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    labelled = pages.select(url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    return filter_urls(pages, labelled.join(labels, "doc_id"))
