"""URL filter from a tree of path templates per host.

Rules judge the urls they fit. All others are judged by the company they keep:
each host's paths form a tree of segments in which rare values become a
wildcard and branches with like shares of blocked urls are merged. A template
is rejected where enough of its urls that a rule judged are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.runtime import cut_lineage

OUTPUT = ("host", "path", "rule", "verdict", "template", "purity")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # with all its subdomains
    path: str  # prefix of the path, from its slash on


def parse_rule(line: str) -> Rule:
    """``block example.org/es/`` as a rule."""
    verdict, target = line.split()
    host, slash, path = target.partition("/")
    return Rule(verdict, host, slash + path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; empty where there is no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), LETTERS, LETTERS.lower()), part(2)


def merge_branches(shares: list[dict], z: float) -> list[dict]:
    """Name of the branch for each blocked share, in rising order, of a parent's values; neighbours merge unless they differ clearly."""
    groups: list[tuple[list[dict], int, int]] = []
    for b in shares:
        if groups:
            members, n, k = groups[-1]
            both = (k + b["blocked"]) / (n + b["labelled"])
            error = (both * (1 - both) * (1 / n + 1 / b["labelled"])) ** 0.5
            if abs(k / n - b["share"]) <= z * error:
                groups[-1] = (members + [b], n + b["labelled"], k + b["blocked"])
                continue
        groups.append(([b], b["labelled"], b["blocked"]))
    names = []
    for members, _, _ in groups:
        size, ends = sum(b["size"] for b in members), (min(b["first"] for b in members), max(b["last"] for b in members))
        name = ends[0] if size == 1 else ("|" if size == 2 else "|..|").join(ends)
        names += [{"share": b["share"], "name": name} for b in members]
    return names


def judge_urls(pages: DataFrame, rules: list[Rule], *, depth: int = 6, least_urls: int = 3, least_labelled: int = 5,
               z: float = 2.0, prior: float = 4.0, purity: float = 0.8) -> DataFrame:
    """Allow or block every url.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (the
    longest that fits, or null), ``verdict`` (``allow`` or ``block``),
    ``template`` and ``purity``, the smoothed share of blocked urls among those
    of the template that a rule judged. ``prior`` is the weight, in urls, of the
    share over all hosts in it, and ``purity`` the least that blocks. With fewer
    than ``least_labelled`` judged urls a template blocks nothing.

    A value of a path segment stays itself if it has ``least_urls`` urls; others
    become ``*``. Merged values are named by the first and last of them. From segment
    ``depth`` on the rest of a path counts as one segment. Urls that are null
    or lack ``://`` have empty host and path and share a template. Repeated
    rows stay and count as often as they occur; columns of ``pages`` named like
    a result column are replaced; an empty table gives an empty result.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() in OUTPUT])
    host, path = host_and_path(F.col("url"))
    rule = judged = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        judged = F.when(fits, r.verdict).otherwise(judged)
    rows = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "_judged": judged})
    steps = F.filter(F.split("path", "/", depth + 1), lambda x: x != "")
    rows = rows.withColumns({"_steps": steps, "template": F.lit("")})
    labelled, blocked = F.count("_judged"), F.count(F.when(F.col("_judged") == "block", 1))

    paths = rows.select("host", "_judged", "_steps", "template")
    branches = []
    deepest, n_labelled, n_blocked = paths.agg(F.max(F.size("_steps")), labelled, blocked).first()
    overall = (n_blocked + 0.5) / (n_labelled + 1)

    @F.pandas_udf("array<struct<share:double,name:string>>")
    def merged(values: pd.Series) -> pd.Series:
        return values.map(lambda v: merge_branches(list(v), z))

    def descend(table: DataFrame, level: int, names: DataFrame) -> DataFrame:
        """Extend templates by the segment at ``level``."""
        value = F.get("_steps", F.lit(level))
        joined = table.withColumn("_value", value).join(
            names.select(F.col("host").alias("_host"), F.col("template").alias("_template"), F.col("value").alias("_named"), "name"),
            (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")) & (F.col("_value") == F.col("_named")), "left")
        name = F.when(F.col("_value").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
        return joined.withColumn("template", name).drop("_value", "_host", "_template", "_named", "name")

    for level in range(deepest or 0):
        values = paths.filter(F.size("_steps") > level).groupBy("host", "template", F.get("_steps", F.lit(level)).alias("value")).agg(
            F.count(F.lit(1)).alias("n"), labelled.alias("labelled"), blocked.alias("blocked"))
        share = F.when(F.col("labelled") > 0, F.col("blocked") / F.col("labelled"))
        common = cut_lineage(values.filter(F.col("n") >= least_urls).withColumn("share", share))
        # One entry per blocked share, however many values have it, so the lists below are short.
        shares = common.filter("labelled > 0").groupBy("host", "template", "share").agg(
            F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"),
            F.min("value").alias("first"), F.max("value").alias("last"), F.count(F.lit(1)).alias("size"))
        merges = shares.groupBy("host", "template").agg(
            F.sort_array(F.collect_list(F.struct("share", "labelled", "blocked", "first", "last", "size"))).alias("v")).select(
            "host", "template", F.explode(merged("v")).alias("m")).select("host", "template", "m.*")
        names = cut_lineage(common.join(merges, ["host", "template", "share"], "left").select(
            "host", "template", "value", F.coalesce("name", "value").alias("name")))
        branches.append(names)
        paths = descend(paths, level, names)

    shares = paths.groupBy("host", "template").agg(labelled.alias("labelled"), blocked.alias("blocked"))
    smoothed = ((F.col("blocked") + prior * overall) / (F.col("labelled") + prior)).alias("purity")
    shares = cut_lineage(shares.select("host", "template", smoothed, (F.col("labelled") >= least_labelled).alias("_known")))

    for level, names in enumerate(branches):
        rows = descend(rows, level, names)
    verdict = F.coalesce("_judged", F.when(F.col("_known") & (F.col("purity") >= purity), "block").otherwise("allow"))
    return rows.join(shares, ["host", "template"]).select(
        *pages.columns, "host", "path", "rule", verdict.alias("verdict"), "template", "purity")

