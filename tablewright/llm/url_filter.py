"""Pages judged by their url: fixed rules first, then the reputation of the host.

Reputation comes from pages whose quality is known. A host with few such pages says little by
itself, so its share of good pages is drawn towards that of its registered domain, which is drawn
towards that of its suffix, and that towards the overall share. How strongly is estimated from how
much the members of each level differ. A host without such pages is judged by the lowest level above
it that has some. A host is blocked when even the upper bound of its share lies below a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import small_side
from tablewright.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host, start of the path)
PAGE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"),
              ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
              ("block", "net", "/fr/"))
LONG_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br")
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*LONG_SUFFIXES)
    return {"suffix": F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)),
            "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two)}


def _matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]
                   ) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        text = F.when(fits, rule_host + start).otherwise(text)
        verdict = F.when(fits, kind).otherwise(verdict)
    return text, verdict


def _known(weight):
    """See ``reputations``, for a share that is known as well as from ``weight`` pages."""
    return weight / (weight + 1)


def reputations(outcomes: DataFrame) -> tuple[dict[str, DataFrame], Column, dict[str, Column]]:
    """Reputation of every suffix, domain and host, from rows of ``host`` and ``good`` (0 or 1).

    Every level is a beta-binomial model: its members' shares vary around their parent's share with
    a strength found by the method of moments, and a member's own pages update it. Rows with a null
    are left out. Returned are, per level, its members with ``mean`` and ``known``; the same two of
    all pages as a struct; and ``known`` of a member without pages, per level. ``known`` is the part
    of the variance between good and bad pages that is left when the member's share is given.
    """
    rated = (outcomes.select("host", F.col("good").cast("double").alias("good"))
             .where("host is not null and good is not null"))
    below = (rated.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("k"))
             .withColumns(_levels(F.col("host"))))
    n, overall = below.agg(F.sum("n"), (F.sum("k") + 1) / (F.sum("n") + 2)).first()
    everything = F.struct(F.lit(overall).cast("double").alias("mean"),
                          F.lit(_known((n or 0) + 2)).alias("known"))
    parents, joined, members, unseen = None, [], {}, {}
    for level in LEVELS:
        joined.append(level)
        counts = below.groupBy(*joined).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        counts = (counts.withColumn("prior", F.lit(overall)) if parents is None
                  else counts.join(parents, joined[:-1]))
        spread = F.col("prior") * (1 - F.col("prior"))
        moments = counts.agg(
            F.sum((F.col("k") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread),
            F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()
        # The share of variance between members, kept inside (0, 1).
        between = min(max((moments[0] or 0.0) / (moments[1] or 1.0), 0.001), 0.5)
        strength = (1 - between) / between
        mean = (F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)
        parents = counts.select(*joined, mean.alias("prior"))
        members[level] = counts.select(level, F.struct(
            mean.alias("mean"), _known(F.col("n") + strength).alias("known")).alias(f"_{level}"))
        unseen[level] = F.lit(_known(strength))
    return members, everything, unseen


def with_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Add ``reputation`` and ``upper`` to rows with a ``host``.

    A host without outcomes is expected to be like its domain's, a domain without outcomes like its
    suffix's, and a suffix without outcomes like all pages; ``upper`` then also allows for how much
    the members of the levels in between differ. It is the mean plus ``deviations`` standard
    deviations. Both are null for empty hosts and if there are no outcomes at all.
    """
    members, best, unseen = reputations(outcomes)
    levels = _levels(F.col("host"))
    rated = pages.withColumns({level: levels[level] for level in LEVELS[:-1]})
    for level in LEVELS:
        rated = rated.join(small_side(members[level]), level, "left")
        best = F.coalesce(F.col(f"_{level}"), F.struct(
            best["mean"].alias("mean"), (best["known"] * unseen[level]).alias("known")))
    rated = rated.withColumn("_best", F.when(F.col("host") != "", best))
    mean, known = F.col("_best.mean"), F.col("_best.known")
    return (rated.withColumn("reputation", mean)
            .withColumn("upper", mean + deviations * F.sqrt(mean * (1 - mean) * (1 - known)))
            .drop("_best", *LEVELS[:-1], *[f"_{level}" for level in LEVELS]))


def judge_pages(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id",
                url_col: str = "url", rules: Sequence[tuple[str, str, str]] = PAGE_RULES,
                threshold: float = 0.7) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``reputation`` for every page.

    A rule fits its host and all subdomains where the path starts with the rule's; the longest
    decides. Other pages are blocked when their host's upper bound is below ``threshold``; a host
    without known outcomes is judged by its domain, else by its suffix, else by all pages. Urls
    without a host are allowed and have a null reputation.
    """
    read = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    rule, verdict = _matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("upper") < threshold, "block").otherwise("allow")
    return (with_reputation(read, outcomes)
            .select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, by_host).alias("verdict"), "reputation"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages. A page's path ends in the id of the document that it shows, whose
    quality label is the page's outcome."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.select(url_host(F.col("url")).alias("host"),
                            shown.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    return judge_pages(pages, outcomes)
