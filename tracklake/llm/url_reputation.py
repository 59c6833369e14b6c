"""URL filtering by rules and by the reputation of hosts.

Rules decide the pages that they fit. All others go by their host, which is judged by
how many of its pages are bad: those that a rule blocks and, where no rule fits, those
whose HTML names an unwanted trade. The share of bad pages of a host is estimated with a
beta prior around its registered domain's share, that one with a prior around its
public suffix's, and that one around the share of all pages. How strong each prior is
follows from how much the shares differ (empirical Bayes). Everything is built-in
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.sources.workspace import shared_dir

ALLOW, BLOCK = "allow", "block"
#: (verdict, host and path) of pages known to be wanted or not.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
#: Words of trades that no training text is wanted from: gambling, pornography and pill sellers.
UNWANTED = ("adult", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "viagra", "xxx")
#: Second-level names under which domains are registered in country domains.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$"
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty if it is NULL or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with its path."""
    found = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        at = rule.index("/")
        of, under = rule[:at], rule[at:]
        found.append(F.when(((host == of) | host.endswith("." + of)) & path.startswith(under), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def names_unwanted(html: Column, unwanted: Sequence[str] = UNWANTED) -> Column:
    """Whether a page's HTML holds one of the words, in any case; NULL if there is no HTML."""
    return html.rlike(rf"(?i)\b(?:{'|'.join(unwanted)})\b")


def reputation(outcomes: DataFrame) -> DataFrame:
    """(host, rate, spread) from rows of (host, bad): 1, 0, or NULL if not known.

    ``rate`` is the posterior mean share of bad pages of a host and ``spread`` its
    standard deviation. Every host of the input gets a row.
    """
    host = F.col("host")
    groups = (
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.regexp_extract(host, r"(?:[^.]+\.)?" + _SUFFIX, 0))
        .withColumn("suffix", F.regexp_extract(host, _SUFFIX, 0))
    )
    shared_dir(outcomes.sparkSession)
    groups = groups.checkpoint()
    n, bad = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior = None
    for level, above in zip(LEVELS, (None, *LEVELS), strict=False):
        keys = list(LEVELS[: LEVELS.index(level) + 1])
        own = groups.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if prior is None:
            own = own.withColumns({"mean": F.lit((bad + 1) / (n + 2)), "above": F.lit(0.0)})
        else:
            own = own.join(prior.select(*keys[:-1], F.col("rate").alias("mean"), F.col("spread").alias("above")), keys[:-1])
        strength = prior_strength(own)
        good_and_bad = F.col("n") + strength
        own = own.withColumn("rate", (F.col("bad") + strength * F.col("mean")) / good_and_bad)
        variance = F.col("rate") * (1 - F.col("rate")) / (good_and_bad + 1)
        inherited = F.pow(strength / good_and_bad * F.col("above"), 2)  # the prior's mean is an estimate too
        prior = own.withColumn("spread", F.sqrt(variance + inherited))
    return prior.select("host", "rate", "spread")


def prior_strength(groups: DataFrame) -> float:
    """Pages that the prior weighs as much as, from rows of (n, bad, mean) by the method of moments."""
    mean, n = F.col("mean"), F.col("n")
    noise = mean * (1 - mean)
    differ, expected, room = (
        groups.filter(n > 0)
        .agg(F.sum(F.pow(F.col("bad") / n - mean, 2) * n), F.sum(noise), F.sum(noise * (n - 1)))
        .first()
    )
    if not room:
        return 2.0
    alike = min(max((differ - expected) / room, 0.001), 0.5)
    return 1 / alike - 1


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    limit: float = 0.5,
    bound: float = 1.96,
    bad_page: Column | None = None,
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each row of (page_id, url).

    A page that no rule fits is blocked if the share of bad pages of its host is over
    ``limit`` even ``bound`` standard deviations below its estimate. ``bad_page`` tells
    whether a page that no rule fits is bad; without it, or where it is NULL, such a page
    is no evidence against its host. A page without a host is allowed. Repeated rows stay;
    columns that ``bad_page`` doesn't name are neither read nor returned.
    """
    host, path = host_and_path(F.col("url"))
    seen = F.lit(False) if bad_page is None else F.coalesce(bad_page, F.lit(False))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin([rule for verdict, rule in rules if verdict == BLOCK]))
    rated = pages.select(host.alias("host"), matching_rule(host, path, rules).alias("rule"), seen.alias("seen"))
    hosts = reputation(rated.where("host != ''").select("host", F.coalesce(blocked, F.col("seen")).cast("int").alias("bad")))
    bad_hosts = hosts.where(F.col("rate") - bound * F.col("spread") > limit).select("host", F.lit(True).alias("bad_host"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    block = F.coalesce(blocked, F.col("bad_host"))
    return urls.join(bad_hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.when(block, F.lit(BLOCK)).otherwise(F.lit(ALLOW)).alias("verdict")
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL and by what its host's pages are about."""
    return filter_urls(tables.read(spark, root, "pages"), bad_page=names_unwanted(F.col("html")))
