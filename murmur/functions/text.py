"""Text normalisation, tokenisation and n-grams as Column expressions.

Every function maps Columns to Columns and compiles to built-in Spark
expressions (``lower``, ``replace``, ``regexp_replace``, higher-order array
functions), so a whole normalisation chain runs in one projection inside
whole-stage code generation. Regular expressions use Java syntax with the
``(?U)`` flag, which makes ``\\s`` and friends Unicode-aware (the no-break
space counts as white space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.dictionaries import RuleSet, map_literal

UNICODE = "(?U)"

# Default URL, mention, repeat, white-space and hashtag patterns, in the
# order they are applied. The URL patterns keep their known
# defects: '[^s]' stops a URL at the next letter s, and 'www.' has an
# unescaped dot.
DEFAULT_REGEX_RULES = [
    (r"https?://[^s]+", "URL"),
    (r"www.[^ ]+", "URL"),
    (r"@[^\s]+", "USR"),
    (r"(.)\1\1+", "$1$1"),
    (r"[\s]+", " "),
    (r"#[a-z0-9]*", ""),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(c))


def replace_literals(c, pairs) -> Column:
    """Apply ``(pattern, replacement)`` literal rules in order.

    Each rule replaces every non-overlapping occurrence, scanning left to
    right, in the text left by the previous rule. Case-sensitive, no padding.
    """
    out = _col(c)
    for pattern, replacement in pairs:
        if pattern:
            out = F.replace(out, F.lit(pattern), F.lit(replacement))
    return out


def replace_regexes(c, pairs) -> Column:
    """Apply ``(regex, replacement)`` rules in order; ``$1`` is group 1."""
    out = _col(c)
    for pattern, replacement in pairs:
        out = F.regexp_replace(out, F.lit(UNICODE + pattern), F.lit(replacement))
    return out


def replace_emoticons(c, rules: RuleSet) -> Column:
    return replace_literals(c, [(r.pattern, r.replacement) for r in rules.step(2)])


def expand_negations(c, rules: RuleSet) -> Column:
    return replace_literals(c, [(r.pattern, r.replacement) for r in rules.step(3)])


def mask_urls(c) -> Column:
    return replace_regexes(c, DEFAULT_REGEX_RULES[0:2])


def mask_mentions(c) -> Column:
    return replace_regexes(c, DEFAULT_REGEX_RULES[2:3])


def squeeze_repeats(c) -> Column:
    """Runs of three or more equal code points become two."""
    return replace_regexes(c, DEFAULT_REGEX_RULES[3:4])


def collapse_whitespace(c) -> Column:
    """Each run of Unicode white space becomes one ASCII space; no trim."""
    return replace_regexes(c, DEFAULT_REGEX_RULES[4:5])


def strip_hashtags(c) -> Column:
    return replace_regexes(c, DEFAULT_REGEX_RULES[5:6])


def apply_rule(c, rule) -> Column:
    if rule.kind == "regex":
        return replace_regexes(c, [(rule.pattern, rule.replacement)])
    return replace_literals(c, [(rule.pattern, rule.replacement)])


def stem_words(c, stems: dict) -> Column:
    """Replace each white-space token by its dictionary stem.

    Tokens are joined by single spaces with no leading or trailing space;
    blank text gives '' and null stays null. Stems apply once.
    """
    tokens = tokenize_whitespace(c)
    if not stems:
        return F.array_join(tokens, " ")
    lookup = map_literal(stems)
    return F.array_join(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t)), " ")


def normalize_text(c, rules: RuleSet, stems: dict | None = None) -> Column:
    """The shared normalisation used for training and serving.

    Lower-case, then the rule set's step-2 and step-3 literal rules and its
    step-4 regular expressions, each in position order, then optional
    stemming by the word-form dictionary.
    """
    out = lowercase(c)
    for step in (2, 3, 4):
        for rule in rules.step(step):
            out = apply_rule(out, rule)
    if stems is not None:
        out = stem_words(out, stems)
    return out


def tokenize_whitespace(c, lower: bool = False) -> Column:
    """Maximal runs of non-white-space characters; no empty tokens."""
    src = lowercase(c) if lower else _col(c)
    return F.regexp_extract_all(src, F.lit(UNICODE + r"\S+"), 0)


def tokenize_alnum(c) -> Column:
    """Non-alphanumeric characters become spaces, then split on spaces.

    Only ASCII letters and digits survive; white space other than the ASCII
    space stays inside tokens.
    """
    spaced = F.regexp_replace(_col(c), F.lit(UNICODE + r"[^A-Za-z0-9\s]"), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def tokenize_words(c) -> Column:
    """Lower-cased runs of two or more word characters (letters, numbers, _)."""
    return F.regexp_extract_all(lowercase(c), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def topic_token_runs(c) -> Column:
    """Maximal runs of word characters, case kept (any length)."""
    return F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{N}_]+"), 0)


def with_value(value, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it.

    The optimizer may put the expression behind a column in place of the
    column, also inside a function that runs for each element of an array. A
    text pipeline would then run again for each element.
    """
    return F.get(F.transform(F.array(_col(value)), use), 0)


def word_ngrams(tokens, min_n: int = 1, max_n: int = 2) -> Column:
    """Every n-gram for n = min_n..max_n, shortest first, joined by spaces."""
    empty = F.array().cast("array<string>")

    def grams(tok):
        parts = []
        for n in range(min_n, max_n + 1):
            if n == 1:
                parts.append(tok)
                continue
            parts.append(F.when(F.size(tok) >= n, F.transform(F.sequence(F.lit(0), F.size(tok) - n), _ngram_at(tok, n))).otherwise(empty))
        out = parts[0] if len(parts) == 1 else F.concat(*parts)
        return F.when(tok.isNull(), F.lit(None).cast("array<string>")).otherwise(out)

    return with_value(tokens, grams)


def _ngram_at(tok: Column, n: int):
    # A one-argument lambda: Spark reads a two-argument one as (element, index).
    def at(i):
        return F.array_join(F.slice(tok, i + 1, n), " ")

    return at


def add_ngrams(df, tokens, min_n: int = 1, max_n: int = 2, out_col: str = "ngrams"):
    """Add ``out_col`` with the n-grams of ``tokens``.

    The tokens are materialised in their own projection first: the n-gram
    lambda reads the token array once per position, and must not re-run the
    normalisation that produced it.
    """
    tmp = "_ngram_tokens"
    return df.withColumn(tmp, _col(tokens)).withColumn(out_col, word_ngrams(F.col(tmp), min_n, max_n)).drop(tmp)


def explode_values(c) -> Column:
    """Explode an array, for use in ``select``; pair it with a null filter.

    ``explode_outer`` is used on purpose: for a plain ``explode`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it below the
    projection that builds the array, inlining the whole text pipeline into
    it a second time (and into every n-gram lambda). The outer form emits a
    null for empty arrays, which callers drop.
    """
    return F.explode_outer(_col(c))


def _code_points_regex(s: str) -> str:
    return "".join(f"\\x{{{ord(ch):x}}}" for ch in s)


def name_emoji(c, names: dict) -> Column:
    """Replace each dictionary emoji by ``:name:``, longest match first.

    The text is cut into pieces by one regular expression: a dictionary
    emoji (longer sequences tried first), a run of characters that cannot
    start one, or a single character. Pieces found in the dictionary are
    renamed and the pieces are joined back. Unknown emoji stay as they are.
    """
    if not names:
        return _col(c)
    ordered = sorted(names, key=lambda e: (-len(e), e))
    alternation = "|".join(_code_points_regex(e) for e in ordered)
    firsts = sorted({e[0] for e in ordered})
    first_class = "".join(_code_points_regex(ch) for ch in firsts)
    pattern = f"(?s)(?:{alternation})|[^{first_class}]+|."
    renamed = {e: f":{n}:" for e, n in names.items()}
    lookup = map_literal(renamed)
    pieces = F.regexp_extract_all(_col(c), F.lit(pattern), 0)
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(lookup, p), p)), "")
