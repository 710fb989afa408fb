"""Secrets in texts, found through a trigram index.

Most rules can only match a text that has certain groups of three characters.
These are derived from each regular expression as options: sets of trigrams of
which at least one must occur in full. The index lists for each such trigram
the texts that have it; intersecting the lists leaves few candidates, and only
those are searched. Rules without such trigrams search every text.

The index holds the trigrams that the rules ask for, in lower case. Texts are
known in it by a 64-bit hash, so copies share their entries, and a collision
only adds a candidate. Everything is a DataFrame or SQL expression.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.spans import let, located, named
from murmur.runtime import cut_lineage


class Rule(NamedTuple):
    """``pattern`` is understood alike by Java and Python; matches whose ``group`` is under ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assignments, access key ids and long hexadecimal strings; then well-known forms of credentials.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i:bearer) {1,4}[A-Za-z0-9._~+/-]{20,}"),
    Rule("url_login", r"://[A-Za-z0-9._%+-]{1,64}:[^\x00-\x20:/@]{3,64}@"),
    Rule("repository_token", r"(ghp|gho|ghu|ghs|ghr|glpat)[_-][A-Za-z0-9_-]{20,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
BASE = 3  # rules of RULES that ``base`` of find_secrets covers
OUTPUT = ("base", "spans")
MOST = 64  # strings or options beyond which a part of a pattern counts as unknown

Options = frozenset[frozenset[str]]
ANYTHING: Options = frozenset([frozenset()])


class Part(NamedTuple):
    """What a part of a pattern matches: one of ``words``, or if that is None a text that fulfils one of ``options``."""

    words: frozenset[str] | None
    options: Options = ANYTHING


def fewest(options: Iterable[frozenset[str]]) -> Options:
    """Options without those that ask for more than another one."""
    options = set(options)
    return frozenset(o for o in options if not any(other < o for other in options))


def wanted(part: Part) -> Options:
    if part.words is None:
        return part.options
    return fewest(frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in part.words)


def both(a: Options, b: Options) -> Options:
    """Options of a text that fulfils a and b; if they are too many, those of the stricter one."""
    if len(a) * len(b) > MOST:
        return max(a, b, key=lambda options: min(map(len, options)))
    return fewest(x | y for x in a for y in b)


def in_a_row(parts: Iterable[Part]) -> Part:
    words, options, exact = frozenset([""]), ANYTHING, True
    for part in parts:
        if part.words is not None and len(words) * len(part.words) <= MOST:
            words = frozenset(a + b for a in words for b in part.words)
        else:
            options = both(both(options, wanted(Part(words))), wanted(part))
            words, exact = frozenset([""]), False
    return Part(words) if exact else Part(None, both(options, wanted(Part(words))))


def either(parts: Sequence[Part]) -> Part:
    if all(p.words is not None for p in parts) and len(words := frozenset().union(*(p.words for p in parts))) <= MOST:
        return Part(words)
    return Part(None, fewest(o for p in parts for o in wanted(p)))


def understood(op: object, value: object) -> Part:
    """One element of a parsed pattern."""
    match str(op):
        case "LITERAL":
            return Part(frozenset([chr(value).lower()]))
        case "IN":
            codes = [range(x[0], x[1] + 1) if str(kind) == "RANGE" else [x] for kind, x in value if str(kind) in ("LITERAL", "RANGE")]
            if len(codes) == len(value) and sum(map(len, codes)) <= 8:
                return Part(frozenset(chr(c).lower() for some in codes for c in some))
        case "BRANCH":
            return either([in_a_row(understood(*x) for x in branch) for branch in value[1]])
        case "SUBPATTERN":
            return in_a_row(understood(*x) for x in value[-1])
        case "ATOMIC_GROUP":
            return in_a_row(understood(*x) for x in value)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return Part(frozenset([""]))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            least, most, inner = value
            part = in_a_row(understood(*x) for x in inner)
            if (least, most) == (0, 1) and part.words is not None:
                return Part(part.words | {""})
            if least == most <= 8:
                return in_a_row([part] * least)
            return Part(None, wanted(part) if least else ANYTHING)
    return Part(None)


def trigram_options(pattern: str) -> Options:
    """Sets of lower-case trigrams; each match of the pattern has all trigrams of one of them.

    An empty set means that a match may have none, so no text can be left out.
    """
    return wanted(in_a_row(understood(*x) for x in regex_parser.parse(pattern)))


def trigram_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Which texts have which of the trigrams: distinct rows of ``trigram`` and ``key``, the text's hash."""
    low = texts.select(F.xxhash64("text").alias("key"), F.lower("text").alias("low")).filter("low is not null")
    every = F.array(*map(F.lit, sorted(trigrams)))
    return low.select("key", F.explode_outer(let(F.col("low"), lambda text: F.filter(every, lambda t: F.contains(text, t)))).alias("trigram")).filter("trigram is not null").distinct()


def candidates(index: DataFrame, options: dict[int, Options]) -> DataFrame:
    """Texts that a rule may match: ``key`` and ``rules``, the numbers of these rules."""
    asked = [(rule, number, len(option), trigram) for rule, some in options.items() for number, option in enumerate(some) for trigram in option]
    lists = F.broadcast(index.sparkSession.createDataFrame(asked, "rule int, option int, size int, trigram string"))  # as many rows as the rules need
    full = index.join(lists, "trigram").groupBy("key", "rule", "option").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
    return full.filter("n = size").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, *, rules: Sequence[Rule] = RULES, n_base: int = BASE) -> DataFrame:
    """Find secrets in the column ``text``.

    Returns the columns of ``docs`` with ``base`` and ``spans``, arrays of
    structs ``start``, ``kind`` (place in ``rules``), ``end``, sorted by these
    (code points, end exclusive). ``spans`` has the matches of all rules, which
    may overlap, ``base`` those of the first ``n_base``. Matches of one rule
    are leftmost and don't overlap.

    Null and empty texts have no spans. Rows are judged one by one, so repeated
    rows get equal results; columns of ``docs`` named like a result column are
    replaced, and an empty table gives an empty one.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in OUTPUT])
    options = {i: trigram_options(rule.pattern) for i, rule in enumerate(rules)}
    options = {i: some for i, some in options.items() if frozenset() not in some}
    text, columns = F.coalesce(F.col("text"), F.lit("")), docs.columns
    if options:
        index = trigram_index(docs.select("text"), frozenset().union(*(o for some in options.values() for o in some)))
        few = cut_lineage(candidates(index, options)).withColumnsRenamed({"key": "_key", "rules": "_rules"})
        docs = docs.withColumn("_key", F.xxhash64("text")).join(few, "_key", "left")

    def matches(i: int, rule: Rule) -> Column:
        spans = F.get("_found", F.lit(i))
        if rule.least:
            spans = F.filter(spans, lambda x: F.length(F.regexp_extract(x["found"], rule.pattern, rule.group)) >= rule.least)
        return named(spans, i)

    possible = [F.coalesce(F.array_contains("_rules", i), F.lit(False)) if i in options else text.rlike(rule.pattern) for i, rule in enumerate(rules)]
    found = docs.withColumn("_found", located(text, [(rule.pattern, maybe) for rule, maybe in zip(rules, possible)]))
    found = found.select(*columns, F.array(*[matches(i, rule) for i, rule in enumerate(rules)]).alias("_found"))
    sorted_spans = lambda spans: F.sort_array(F.flatten(spans))
    return found.select(*columns, sorted_spans(F.slice("_found", 1, n_base)).alias("base"), sorted_spans(F.col("_found")).alias("spans"))
