"""URL verdicts from rules and, where none fits, from the links between hosts.

Rules name a host and the start of a path; the longest fitting rule decides. Trust starts
at hosts with allowed pages and follows links (personalised PageRank); distrust starts at
hosts with blocked pages and follows links backwards, to the hosts that point there. Both
go on until they reach no further host and their scores have settled. A host with more
distrust than trust is blocked.

Odd rows: a null url, or one without ://, has an empty host and path and fits no rule;
hosts that neither walk reaches are allowed. Repeated rows get a verdict each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekmart.llm.storage import stored

DAMPING = 0.85
STORED_EVERY = 4
# The walks end when a round of steps moves less than this share of their weight.
TOLERANCE = 1e-6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct (host, path) that has one.

    `rules` holds rule (host and start of the path, such as example.org/news/) and verdict.
    """
    parts = F.split("host", r"\.")
    count = F.size(parts)
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(parts, i, count), "."))
    named = rules.select(F.substring_index("rule", "/", 1).alias("domain"), F.expr("substring(rule, instr(rule, '/'))").alias("start"), "rule", "verdict")
    return (places.where("host <> ''").select("host", "path", F.explode(domains).alias("domain")).join(named, "domain").where(F.startswith("path", "start"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: (source, target), each once.

    A host and its parent domain, where both have pages, count as linked both ways.
    """
    hosts = pages.select("host").where("host <> ''").distinct()
    written = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")).withColumn("target", F.translate("target", UPPER, LOWER))
    parents = hosts.select(F.col("host").alias("source"), F.expr("substring(host, instr(host, '.') + 1)").alias("host")).join(hosts, "host").withColumnRenamed("host", "target")
    both = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return written.unionByName(both).where("source <> '' and source <> target").distinct()


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host: columns host, trust and distrust.

    `seeds` holds host, trust and distrust: the weights from which the walks start.
    """
    ways = links.select(F.lit("trust").alias("walk"), "source", "target").unionByName(links.select(F.lit("distrust").alias("walk"), F.col("target").alias("source"), F.col("source").alias("target")))
    degree = ways.groupBy("walk", "source").agg((1 / F.count("*")).alias("share"))
    ways = stored(ways.join(degree, ["walk", "source"]), "host-links")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))).alias("walk", "weight")).where("weight > 0")
    total = start.groupBy("walk").agg(F.sum("weight").alias("total"))
    start = stored(start.join(total, "walk").select("walk", "host", (F.col("weight") / F.col("total")).alias("score")), "host-seeds")
    again = start.withColumn("score", (1 - DAMPING) * F.col("score"))
    scores, settled = start, False
    while not settled:
        before = scores.withColumn("score", -F.col("score"))
        for _ in range(STORED_EVERY):
            moved = scores.withColumnRenamed("host", "source").join(ways, ["walk", "source"]).select("walk", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
            scores = moved.unionByName(again).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        # Hosts once reached stay, so one that is there a single time is new.
        change = scores.unionByName(before).groupBy("walk", "host").agg(F.abs(F.sum("score")).alias("moved"), F.count("*").alias("times"))
        settled = change.agg((F.coalesce(F.sum("moved"), F.lit(0.0)) < TOLERANCE) & (F.count_if(F.col("times") == 1) == 0)).first()[0]
    return scores.groupBy("host").pivot("walk", ["trust", "distrust"]).agg(F.sum("score")).na.fill(0.0, ["trust", "distrust"])


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict on each page's url: page_id, host, path, rule (or null) and verdict.

    `pages` has page_id, url and html; `rules` has rule and verdict (allow or block).
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = stored(fitting_rules(parsed.select("host", "path").distinct(), rules), "url-rules")
    placed = parsed.select("page_id", "host", "path").join(ruled, ["host", "path"], "left")
    seeds = placed.groupBy("host").agg(F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust"))
    scores = host_scores(host_links(parsed), seeds)
    by_links = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return placed.join(scores, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", by_links).alias("verdict"))
