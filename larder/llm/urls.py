"""Which pages to keep by their URL: fixed rules, then trust along the host graph.

Rules name a host and the start of a path.  Hosts that no rule decides are
judged by how they are linked: trust starts at trusted hosts and follows links,
distrust starts at blocked hosts and goes against them, to whoever links there
(personalised PageRank; Gyongyi et al., "Combating Web Spam with TrustRank",
VLDB 2004).  Which hosts those are follows from the rules and from a table of known
hosts, such as a public blocklist.  All of it runs as DataFrame joins and sums over hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized


class Rule(NamedTuple):
    """``verdict`` for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
FOLLOW = 0.8  # share of trust that is passed on at each link
TOLERANCE = 1e-2  # share of trust that may still be on its way when ranks count as final
MOST_STEPS = 400  # links after which ranks that still change are an error
CHECKED_STEPS = 4  # links followed between two looks at what has changed
# A host is blocked if its distrust exceeds its trust by this factor.
MARGIN = 1.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s>]++)"""


def host(url: str) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: str) -> Column:
    """What follows the host up to a query or fragment; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_name(rule: Rule) -> str:
    return rule.host + rule.path


def matching_rule(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``, else NULL."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                   & F.col("path").startswith(r.path), F.lit(value(r)))
            for r in sorted(rules, key=lambda r: -len(rule_name(r)))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(src, dst)``: hosts that link to another, once each.

    A host and the next one above it (``m.shop.example``, ``shop.example``) count
    as linked both ways if both have pages, for they have one owner.
    """
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst")).select(
        "src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]*\.(.*\..*)$", 1).alias("dst")).join(
        hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst")
    below = above.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return linked.unionByName(above).unionByName(below).where("src != dst and src != '' and dst != ''").distinct()


def spread(seeds: DataFrame, links: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``(kind, host, rank)``: personalised PageRank of every host that links reach from a seed.

    ``seeds (kind, host, start)`` and ``links (kind, src, dst)`` hold one graph per
    ``kind``.  A walk starts at a seed and ends with chance ``1 - follow`` at each host.
    Links are followed until no new host is reached and at most ``tolerance`` of all trust is
    still on its way; if that takes over :data:`MOST_STEPS` links, an error is raised.
    """
    degrees = links.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    links = settled(links.join(degrees, ["kind", "src"]))
    start = settled(seeds.select("kind", "host", (F.col("start") * (1 - follow)).alias("rank")))
    rank, seen = start, start.agg(F.count("*"), F.sum("rank")).first()
    for _ in range(0, MOST_STEPS, CHECKED_STEPS):
        for _ in range(CHECKED_STEPS):
            passed = rank.withColumnRenamed("host", "src").join(links, ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (follow * F.col("rank") / F.col("degree")).alias("rank"))
            rank = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        rank = settled(rank)
        hosts, total = rank.agg(F.count("*"), F.sum("rank")).first()
        if hosts == seen[0] and (not hosts or total - seen[1] <= tolerance * total):
            return rank
        seen = hosts, total
    raise RuntimeError(f"trust still changes after {MOST_STEPS} links")


def distrusted_hosts(pages: DataFrame, rules: tuple[Rule, ...] = RULES, known: DataFrame | None = None,
                     margin: float = MARGIN) -> DataFrame:
    """``host`` of ``pages (host, path, html)`` that distrust reaches more strongly than trust.

    Seeds are the hosts in ``known (host, verdict)``, and others of which rules decide at
    least half the pages.  Of a host that ``known`` both allows and blocks, both count.
    """
    ruled = matching_rule(rules, lambda r: r.verdict)
    hosts = settled(pages.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(ruled == "allow").alias("allow"),
        F.count_if(ruled == "block").alias("block")))
    links = settled(host_links(pages, hosts))
    kinds = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit("distrust").alias("kind")))
    trusted = 2 * F.col("allow") >= F.greatest("pages", 2 * F.col("block"))
    seeds = hosts.select("host", trusted.alias("trust"), (~trusted & (2 * F.col("block") >= F.col("pages"))).alias("distrust"))
    if known is not None:
        listed = known.where("host is not null").groupBy(F.translate("host", _UPPER, _LOWER).alias("host")).agg(
            F.bool_or(F.col("verdict") == "allow").alias("allow"), F.bool_or(F.col("verdict") == "block").alias("block"))
        seeds = seeds.join(listed, "host", "full").select(
            "host", F.coalesce("allow", "trust").alias("trust"), F.coalesce("block", "distrust").alias("distrust"))
    seeds = seeds.select("host", F.lit(1.0).alias("start"), F.explode(F.array_compact(F.array(
        *[F.when(F.col(kind), kind) for kind in ("trust", "distrust")]))).alias("kind"))
    return spread(seeds, kinds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"),
    ).where(F.col("distrust") > margin * F.col("trust")).select("host")


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES, known: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url, html)``.

    ``rule`` is the longest rule that fits, and decides.  Other pages are blocked
    if their host is distrusted, else allowed; so are pages without a host.  ``known (host,
    verdict)`` lists hosts to ``allow`` or ``block`` from the start.  Repeated rows each get
    their row, and links on them count once.
    """
    split = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), "html")
    distrusted = sized(settled(distrusted_hosts(split, rules, known).withColumn("distrusted", F.lit(True))))
    return split.drop("html").join(distrusted, "host", "left").select(
        "page_id", "host", "path", matching_rule(rules, rule_name).alias("rule"),
        F.coalesce(matching_rule(rules, lambda r: r.verdict),
                   F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judged(read(spark, tables, "pages"))
