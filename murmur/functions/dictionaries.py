"""Small dictionary tables (rules, stems, lemmas, stop words, emoji names).

Dictionaries are fixed-size lookup tables. They are read once on the driver,
checked against a size bound, and turned into literal Column expressions
(maps, arrays, folded rule chains), so the per-row work stays inside the JVM
and no join is needed on the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dictionary we inline into an expression. Beyond this a dictionary
# would bloat every task's plan; such tables must be joined instead.
MAX_DICTIONARY_ROWS = 200_000
MAX_RULES = 10_000


def _bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a dictionary-sized table")
    return rows


@dataclass(frozen=True)
class Rule:
    step: int
    position: int
    kind: str  # 'literal' or 'regex'
    pattern: str
    replacement: str


@dataclass(frozen=True)
class RuleSet:
    """Ordered rewrite rules of one rule set.

    Step 2 holds emoticon literals, step 3 negation literals and step 4
    regular expressions; lower-casing (step 1) is implied.
    """

    name: str
    rules: tuple = field(default_factory=tuple)

    def step(self, step: int) -> list:
        return [r for r in self.rules if r.step == step]

    def to_json(self) -> list:
        return [[r.step, r.position, r.kind, r.pattern, r.replacement] for r in self.rules]

    @staticmethod
    def from_json(name: str, rows: list) -> "RuleSet":
        return RuleSet(name, tuple(Rule(int(a), int(b), c, d, e) for a, b, c, d, e in rows))


def load_rule_set(rules_df: DataFrame, rule_set: str = "default") -> RuleSet:
    """Rules of ``rule_set`` ordered by step and position.

    Rows equal in (rule_set, step, position) are copies; one is kept.
    """
    rows = _bounded_collect(
        rules_df.filter(F.col("rule_set") == rule_set)
        .select("step", "position", "kind", "pattern", "replacement")
        .dropDuplicates(["step", "position"]),
        MAX_RULES,
        "text_rules",
    )
    rules = sorted(
        (Rule(int(r.step), int(r.position), r.kind, r.pattern, r.replacement or "") for r in rows),
        key=lambda r: (r.step, r.position),
    )
    return RuleSet(rule_set, tuple(rules))


def load_mapping(df: DataFrame, key: str, value: str, what: str) -> dict:
    """A key -> value dictionary from a small table (first value per key)."""
    rows = _bounded_collect(
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).dropDuplicates([key]),
        MAX_DICTIONARY_ROWS,
        what,
    )
    return {r[0]: r[1] for r in rows}


def load_stems(word_forms: DataFrame) -> dict:
    return load_mapping(word_forms, "word", "stem", "word_forms")


def load_lemmas(word_forms: DataFrame) -> dict:
    return load_mapping(word_forms, "word", "lemma", "word_forms")


def load_emoji_names(emoji_names: DataFrame) -> dict:
    return load_mapping(emoji_names, "emoji", "name", "emoji_names")


def load_stop_words(stop_words: DataFrame) -> list:
    rows = _bounded_collect(
        stop_words.filter(F.col("word").isNotNull()).select("word").distinct(),
        MAX_DICTIONARY_ROWS,
        "stop_words",
    )
    return sorted(r[0] for r in rows)


def map_literal(mapping: dict) -> Column:
    """A literal ``map<string,string>`` Column for a bounded dictionary."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    keys = list(mapping)
    return F.map_from_arrays(F.lit(keys), F.lit([mapping[k] for k in keys]))


def array_literal(values: list) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.lit(list(values))
