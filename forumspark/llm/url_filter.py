"""Judging pages by their address: allow and block rules, then trust over host edges.

A rule names a host and a path prefix and holds for all subdomains.  Where no
rule fits, the host's standing decides: personalised PageRank carries trust from
hosts with allowed pages along links, and distrust from hosts with blocked pages
against them.  Links are those in the pages, and between each host and the
domain above it, unless that is a public suffix such as "com" or "co.uk", whose
hosts have nothing in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from forumspark.sources.tables import read_table, stored

# (host, path prefix) -> verdict.
RULES = {
    ("com", "/"): "allow",
    ("example.com", "/en/"): "block",
    ("www.example.com", "/en/"): "allow",
    ("net", "/es/"): "block",
    ("net", "/fr/"): "block",
}
FOLLOW = 0.85
# Ranks are followed until no verdict can change, or this share of the whole is under way, which only a tie can need.
REST = 1e-9
# Iterations between two written tables.
STRETCH = 5
# Domains under which anyone can register a name: one label, or a general word before a country.
PUBLIC_SUFFIX = r"^(?:[^.]*|(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2})$"
# A host is blocked when its distrust is over this many times its trust and its share of all pages.
LEAST_RATIO = 1.0


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; empty without."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null."""
    found = None
    for (name, start), verdict in sorted(rules.items(), key=lambda r: (-len("".join(r[0])), r[0])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        value = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: (src, dst, weight), from pages with a ``host``.

    A link in a page counts once per page; a host and the domain above it are
    linked both ways with weight 1, unless anyone can register names under it.
    """
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""), F.lit(1)))
    links = (pages.select(F.col("host").alias("src"), F.explode(targets).alias("url"))
             .select("src", url_host(F.col("url")).alias("dst")).where("src != dst and src != '' and dst != ''")
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = (pages.where("host != ''").select("host").distinct().select(F.explode(F.arrays_zip(
        F.slice(names, 1, F.size(names) - 1).alias("low"), F.slice(names, 2, F.size(names)).alias("high"))).alias("s"))
        .select(F.col("s.low").alias("src"), F.col("s.high").alias("dst")).where(~F.col("dst").rlike(PUBLIC_SUFFIX)).distinct())
    both = steps.union(steps.select("dst", "src")).withColumn("weight", F.lit(1.0))
    return links.union(both).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def host_standing(seeds: DataFrame, edges: DataFrame, share: DataFrame, ratio: float = LEAST_RATIO, follow: float = FOLLOW) -> DataFrame:
    """Trust and distrust of every host, followed until no verdict can change: (host, trust, distrust, blocked).

    ``seeds`` has (kind, host, score) with scores that sum to 1 per kind, ``edges``
    (kind, src, dst, weight), and ``share`` (host, share) the hosts to judge.  Each
    pass follows what is under way one link further.  Scores only grow, and by
    less each time, so what the last passes added bounds all that is still to come.
    """
    total = edges.groupBy("kind", "src").agg(F.sum("weight").alias("out"))
    moves = stored(edges.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("out")).alias("part")), "host-moves")
    start = score = stored(seeds.select("kind", "host", (F.col("score") * (1 - follow)).alias("score")), "host-scores")
    margin = F.col("distrust") - ratio * (F.col("trust") + F.col("share"))
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    whole = score.agg(F.sum("score")).first()[0] or 0.0
    while True:
        for _ in range(STRETCH):
            passed = (moves.join(score.withColumnRenamed("host", "src"), ["kind", "src"])
                      .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("part") * follow).alias("score")))
            score = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = stored(score, "host-scores")
        before, whole = whole, score.agg(F.sum("score")).first()[0] or 0.0
        coming = max(whole - before, 0.0) * follow**STRETCH / (1 - follow**STRETCH)
        standing = share.join(score.groupBy("host").agg(of_kind("allow").alias("trust"), of_kind("block").alias("distrust")), "host")
        if coming <= REST or standing.where(F.abs(margin) <= coming * max(1.0, ratio)).isEmpty():
            return standing.select("host", "trust", "distrust", (margin > 0).alias("blocked"))


def judge_pages(pages: DataFrame, rules: dict[tuple[str, str], str] | None = None, ratio: float = LEAST_RATIO) -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict, trust, distrust).

    The longest rule that fits wins.  Else the page is blocked when its host's
    distrust is above ``ratio`` times the sum of its trust and its share of all
    pages, which is what chance would give it; a host that no distrust reaches
    is allowed.  A null address, or one without "://", has an empty host and path
    and is allowed.  An empty table gives no rows.  Every row is judged, repeated ones too; further columns are
    not read.
    """
    rules = RULES if rules is None else rules
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    seen = seen.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    judged = (seen.where("match is not null").groupBy(F.col("match.verdict").alias("kind"), "host")
              .agg(F.count("*").cast("double").alias("pages")))
    seeds = judged.join(judged.groupBy("kind").agg(F.sum("pages").alias("all")), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("score"))
    edges = stored(host_edges(seen), "host-edges")
    ways = (edges.select(F.lit("allow").alias("kind"), "src", "dst", "weight")
            .union(edges.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))
    share = seen.groupBy("host").agg((F.count("*") / F.lit(max(seen.count(), 1))).alias("share"))
    standing = stored(host_standing(seeds, ways, stored(share, "host-shares"), ratio), "host-standing")
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return (seen.drop("html").join(standing, "host", "left")
            .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
