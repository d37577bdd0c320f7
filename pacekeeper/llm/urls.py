"""Judge page addresses by allow and block rules, and by the company their hosts keep.

Addresses that no rule fits are judged through the link graph between hosts. Trust starts
at hosts whose pages the rules allow and follows links; distrust starts at hosts whose
pages the rules block and follows links backwards, since linking to bad hosts is a sign of
one. Both are personalised PageRank.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import ascii_lower, checkpointed, read_text_table

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SERVING_PREFIX = r"^(www|m|blog)\."
LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING, STEPS = 0.85, 6
TOLERANCE = 1e-5   # of scores, at which propagation ends
DISTRUST_THRESHOLD = 0.5


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.when(F.contains(url, F.lit("://")),
                  F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(after_scheme(url), F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each distinct ``host`` by itself or by a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(above).alias("rule_host")).join(rules, "rule_host")
    return fitting.groupBy("host").agg(F.collect_list(F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"),
        F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "action")).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts, each with its share of the source's links.

    Hosts that differ only in a serving prefix (www., m., blog.) belong to one site; each
    is linked with the bare name both ways.
    """
    written = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce(F.col("html"), F.lit("")), F.lit(LINK), 1))).alias("to")).select("host", ascii_lower(F.col("to")).alias("to"))
    bare = pages.select("host").distinct().select("host", F.regexp_replace("host", SERVING_PREFIX, "").alias("to"))
    site = bare.union(bare.select(F.col("to").alias("host"), F.col("host").alias("to")))
    return written.union(site).where("host != to AND host != '' AND to != ''").distinct()


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of two kinds in one pass over the links.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` in [0, 1]. A host's trust is split
    over the hosts that it links to, its distrust over the hosts that link to it. Each round
    carries what the scores still lack ``STEPS`` links on, keeping every step, and adds the
    mix of steps that leaves the least lacking (restarted GMRES). That takes far fewer
    rounds than adding each step as it is. Rounds end when the norm of what is lacking is
    below ``TOLERANCE``; only sums over all hosts reach the driver.
    """
    moves = links.select(F.lit("trust").alias("kind"), F.col("host").alias("src"), F.col("to").alias("dst")).union(
        links.select(F.lit("distrust"), "to", "host"))
    degree = moves.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "s0")).where("s0 > 0")
    # every host also moves to itself, which carries its earlier steps along
    stays = moves.select("kind", F.col("dst").alias("src")).union(moves.select("kind", "src")).union(
        start.select("kind", "host")).distinct()
    moves = checkpointed(
        moves.join(degree, ["kind", "src"]).select("kind", "src", "dst", (DAMPING / F.col("degree")).alias("share"))
        .union(stays.select("kind", "src", "src", F.lit(None).cast("double"))))
    state = start.select("kind", "host", F.lit(0.0).alias("score"), "s0")
    steps = [f"s{k}" for k in range(STEPS + 1)]
    pairs = [(a, b) for a in range(STEPS + 1) for b in range(a, STEPS + 1)]
    lacking = True
    while lacking:
        for k in range(STEPS):
            kept = [F.when(F.col("share").isNull(), F.col(c)).otherwise(0.0).alias(c) for c in ["score", *steps[:k + 1]]]
            moved = moves.join(state.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), *kept,
                F.coalesce(F.col(steps[k]) * F.col("share"), F.lit(0.0)).alias(steps[k + 1]))
            state = moved.groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ["score", *steps[:k + 2]]])
        state = checkpointed(state)
        products = state.groupBy("kind").agg(*[F.sum(F.col(steps[a]) * F.col(steps[b])) for a, b in pairs]).collect()
        lacking, score, rest = False, F.col("score"), F.col("s0")
        for kind, *sums in products:
            weights, left = best_mix(dict(zip(pairs, sums)))
            lacking |= left > TOLERANCE * (1 - DAMPING)
            of_kind = lambda value: F.when(F.col("kind") == kind, value).otherwise(0.0)
            score += of_kind(sum(w * F.col(steps[k]) for k, w in enumerate(weights)))
            rest -= of_kind(sum(w * (F.col(steps[k]) - F.col(steps[k + 1])) for k, w in enumerate(weights)))
        state = state.select("kind", "host", score.alias("score"), rest.alias("s0"))
    kind = lambda name: F.greatest(F.sum(F.when(F.col("kind") == name, F.col("score")).otherwise(0.0)), F.lit(0.0))
    return state.groupBy("host").agg(kind("trust").alias("trust"), kind("distrust").alias("distrust"))


def best_mix(products: dict[tuple[int, int], float]) -> tuple[list[float], float]:
    """Weights of the steps that leave the least lacking, and the norm of that.

    ``products`` holds the scalar product of each two steps. Adding a step to the scores
    takes it from what they lack, and adds the next step to it.
    """
    gram = np.zeros((STEPS + 1, STEPS + 1))
    for (a, b), value in products.items():
        gram[a, b] = gram[b, a] = value
    taken = np.eye(STEPS + 1)[:, :-1] - np.eye(STEPS + 1, k=-1)[:, :-1]
    weights = np.linalg.lstsq(taken.T @ gram @ taken, taken.T @ gram[:, 0], rcond=1e-13)[0]
    left = np.eye(STEPS + 1)[0] - taken @ weights
    return weights.tolist(), float(np.sqrt(max(left @ gram @ left, 0.0)))


def judge_urls(pages: DataFrame, rules: DataFrame, threshold: float = DISTRUST_THRESHOLD) -> DataFrame:
    """Verdict on every page by its longest fitting rule, else by its host's reputation.

    ``rules`` has ``rule_host``, ``rule_path`` and ``action`` (allow or block). A rule fits
    its host and all subdomains if the address's path starts with the rule's; of equally
    long rules the last by text wins. Otherwise a host is blocked if its distrust exceeds
    both its trust and ``threshold`` (1: as if all its own pages were blocked). Null
    addresses and those without ``://`` have an empty host, which no rule fits and which is
    allowed. Returns ``page_id, host, path, rule, verdict, trust, distrust``, one row for
    each row of ``pages``.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    hosts = split.select("host").distinct()
    fitting = rules_by_host(hosts, rules)
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    ruled = split.drop("html").join(fitting, "host", "left").select("page_id", "host", "path", best.alias("best"))
    share = lambda action: F.avg(F.when(F.col("best.action") == action, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"))
    reputation = propagate(host_links(split), seeds)
    judged = ruled.join(reputation, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") > F.greatest(F.col("trust"), F.lit(threshold)), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce(F.col("best.action"), by_graph).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages under the standard rules."""
    rules = spark.createDataFrame(list(RULES), "rule_host string, rule_path string, action string")
    return judge_urls(read_text_table(spark, tables_dir, "pages"), rules)
