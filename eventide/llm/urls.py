"""URL filtering by hand-kept rules and by the reputation of hosts.

A host's share of good pages is estimated with beta-binomial shrinkage down a tree:
all pages, then the public suffix, then the registered domain, then the host. Each
level's posterior mean is the prior mean of the level below, and how strongly a child is
pulled towards its parent is itself learnt from how much the children differ (empirical
Bayes). A host with few labelled pages therefore follows its domain, and one with many
speaks for itself. A host is blocked only when even the upper bound of its posterior
stays below the wanted share.

Everything is plain DataFrame work. Counts are aggregated per host before any join, so a
host that holds a third of all pages costs one row.

Null or relative URLs have an empty host and path and are judged as one host, ``''``.
Without any labelled page all hosts are allowed. Extra columns of the input are kept
except those that the result defines.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Second-level labels that belong to the suffix under a two-letter country code (co.uk).
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")


class Rule(NamedTuple):
    """A hand-kept verdict for a host, its subdomains, and the paths under a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host with any port, A-Z lower-cased; empty without a ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.lit(getattr(r, field))).otherwise(out)
    return out


def public_suffix(host: Column) -> Column:
    """Last label, or the last two where a country registers below a second level."""
    name = F.regexp_replace(host, r":\d*$", "")
    return F.when(name.rlike(r"^[\d.]+$|^\["), name).otherwise(
        F.regexp_extract(name, rf"((?<![^.])(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]*)$", 1))


def registered_domain(host: Column) -> Column:
    """The suffix and the one label before it; an address is its own domain."""
    name = F.regexp_replace(host, r":\d*$", "")
    return F.when(name.rlike(r"^[\d.]+$|^\["), name).otherwise(F.regexp_extract(
        name, rf"([^.]*\.(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]*)|[^.]*)$", 1))


def _shrunk(children: DataFrame, least: float = 1e-3) -> DataFrame:
    """Add the posterior (``mean``, ``weight``) of each row of (n, good, prior).

    The concentration of the beta prior comes from the overdispersion of the children
    around their priors: one aggregate of two sums, read as a single row.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    excess, scale = children.agg(
        F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread),
        F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()
    rho = min(max((excess or 0.0) / scale if scale else 0.5, least), 1 - least)
    strength = 1 / rho - 1
    return (children.withColumn("weight", F.col("n") + F.lit(strength))
            .withColumn("mean", (F.col("good") + F.col("prior") * strength) / F.col("weight")))


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Posterior share of good pages per host.

    ``outcomes`` has a row per page: ``host`` and ``good`` (true, false, or null if the
    page is not labelled). Returns host, n, good, mean, lower and upper; the bounds lie
    ``deviations`` posterior standard deviations around the mean, within 0 and 1.
    """
    checkpoint_root(outcomes.sparkSession)
    hosts = (outcomes.groupBy("host")
             .agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", public_suffix(F.col("host"))).checkpoint())
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    n, good = suffixes.agg(F.sum("n"), F.sum("good")).first()
    level = _shrunk(suffixes.withColumn("prior", F.lit((good + 1.0) / (n + 2.0) if n else 0.5)))
    level = _shrunk(domains.join(level.select("suffix", F.col("mean").alias("prior")), "suffix"))
    level = _shrunk(hosts.join(level.select("domain", F.col("mean").alias("prior")), "domain"))
    reach = deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return level.select("host", "n", "good", "mean",
                        F.greatest(F.lit(0.0), F.col("mean") - reach).alias("lower"),
                        F.least(F.lit(1.0), F.col("mean") + reach).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), outcomes: DataFrame | None = None,
               least_good: float = 0.5, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``) and the host's reputation.

    The longest fitting rule decides; where none fits, the host's reputation does.
    ``outcomes`` (host, good) are the labelled pages. Without them the pages that a rule
    decides serve as labels, so the rules' verdicts spread to the rest of each site.
    """
    own = ("host", "path", "rule", "verdict", "good_share", "good_share_upper")
    kept = pages.select(*[c for c in pages.columns if c not in own])
    judged = (kept.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules, "text"))
              .withColumn("verdict", matching_rule(F.col("host"), F.col("path"), rules, "verdict")))
    labels = judged.select("host", (F.col("verdict") == "allow").alias("good"))
    if outcomes is not None:  # hosts without a label still need a row
        labels = labels.select("host", F.lit(None).cast("boolean").alias("good")).unionByName(
            outcomes.select("host", "good"))
    seen = host_reputation(labels).select("host", F.col("mean").alias("good_share"),
                                          F.col("upper").alias("good_share_upper"))
    by_host = F.when(F.col("good_share_upper") < least_good, "block").otherwise("allow")
    return judged.join(seen, "host").select(
        *kept.columns, "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        "good_share", "good_share_upper")
