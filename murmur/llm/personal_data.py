"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed patterns. Other
identifiers (passwords, access keys, tokens) have none, so several labelers
vote on every long mixed token: its shape, a gazetteer of credential words
before it, and the characters around it. Expectation-maximisation estimates
how reliable each labeler is from the votes alone, and a logistic classifier
on features of the span is trained with the resulting probabilities.

Texts are handled by SQL expressions only. The votes are counted per
combination of votes and features, a table of a few hundred rows at most,
from which the parameters are estimated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.spans import located, named

KINDS = ("email", "ip", "card", "phone", "secret")
OUTPUT = ("base", "spans")
# \G and the lookbehind keep the search linear; possessive quantifiers where nothing can be given back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?=(?:[\x20-]?[0-9]){13})(?:[\x20-]?[0-9])++"  # a shorter run holds no card
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Tokens that may be secrets: signed web tokens, identity numbers, values of 8 characters or more set after a
#: credential word, and other tokens of 12 or more. The last two have a letter and a digit.
TOKEN = (r"(?<![A-Za-z0-9_+/@.-])(?:eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
         r"|[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
         r"|(?<=(?i:passwor|passw|pw|secre|toke|ke|pi)[dtny][\"']?\x20?[:=]\x20?[\"']?)(?=[^0-9\s]{0,64}[0-9])(?=[^A-Za-z\s]{0,64}[A-Za-z])[^\s\"'<>,;]{8,64}"
         r"|(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+(?![@.][A-Za-z0-9]))")
CREDENTIAL_WORDS = r"(?i)(api|auth|bearer|credential|key|login|passw|pin|pwd|secret|signature|token|ssn|social.security|identity.n)"
BEFORE = 24  # characters in which a credential word is looked for


def luhn(digits: Column) -> Column:
    """True if the check sum of a digit string divides by ten."""
    def value(i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = (F.length(digits) - i) % 2 == 1
        return F.when(double, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``: spans of the fixed patterns as structs ``start``, ``kind`` (place in KINDS), ``end``, sorted."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digit = F.col("_digit")
    docs = docs.withColumn("_digit", text.rlike("[0-9]"))
    docs = docs.withColumn("_found", located(text, [
        (EMAIL, F.contains(text, F.lit("@"))), (IP, digit & text.rlike(r"[0-9]\.[0-9]")), (CARD, digit), (PHONE, digit & F.contains(text, F.lit("+")))]))
    size = lambda x: F.length(digits(x["found"]))
    email, ip, card, phone = (F.get("_found", F.lit(kind)) for kind in range(4))
    valid = [
        email,
        F.filter(ip, lambda x: x["found"].rlike(IP_PARTS)),
        F.filter(card, lambda x: F.when(size(x).between(14, 19), luhn(digits(x["found"]))).otherwise(False)),
        F.filter(phone, lambda x: size(x).between(10, 15)),
    ]
    marked = [named(spans, kind) for kind, spans in enumerate(valid)]
    return docs.withColumn("base", F.sort_array(F.concat(*marked))).drop("_digit", "_found")


def candidates(text: Column) -> Column:
    """Tokens that may be secrets, with the votes of the labelers (``v0``..) and features (``f0``..)."""
    text = F.coalesce(text, F.lit(""))

    def judged(x):
        found, start = x["found"], x["start"]
        before = F.substring(text, F.greatest(start - BEFORE + 1, F.lit(1)), F.least(start, F.lit(BEFORE)))
        flag = lambda c: c.cast("int")
        return F.struct(
            start, x["end"],
            flag(found.rlike(r"^([0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{4}[0-9A-Z]{16}|eyJ.*\..*|[0-9]{3}-[0-9]{2}-[0-9]{4})$")).alias("v0"),
            flag(before.rlike(CREDENTIAL_WORDS)).alias("v1"),
            flag(before.rlike(r"[=:\"'][\x20]?$")).alias("v2"),
            flag(found.rlike(r"([0-9][A-Za-z]+){3}")).alias("v3"),
            flag(F.length(found) >= 18).alias("f0"),
            flag(found.rlike("[a-z]") & found.rlike("[A-Z]")).alias("f1"),
            flag(found.rlike("[_/+-]")).alias("f2"),
            flag(F.length(digits(found)) * 4 >= F.length(found)).alias("f3"),
        )

    return F.transform(F.get(located(text, [(TOKEN, text.rlike("[0-9]"))]), F.lit(0)), judged)


VOTES, FEATURES = ("v0", "v1", "v2", "v3"), ("v0", "v1", "v2", "v3", "f0", "f1", "f2", "f3")


def reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of true spans, and how often each labeler says yes to true and to other spans.

    Expectation-maximisation over counted vote patterns; a prior of some votes
    by fairly good labelers keeps small or one-sided samples in order.
    """
    share, rates = 0.5, [(0.8, 0.2)] * len(VOTES)
    for _ in range(rounds):
        true, total, yes = 1.0, 2.0, [[8.0, 2.0] for _ in rates]
        other = 1.0
        for pattern, n in votes:
            p = n * probability(pattern, share, rates)
            true, other, total = true + p, other + n - p, total + n
            for k, vote in enumerate(pattern):
                yes[k][0] += p * vote
                yes[k][1] += (n - p) * vote
        share = true / total
        rates = [(a / (true + 9), b / (other + 9)) for a, b in yes]
    return share, rates


def probability(pattern: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    """That a span with these votes is a true one."""
    odds = math.log(share / (1 - share)) + sum(
        math.log(a / b) if vote else math.log((1 - a) / (1 - b)) for vote, (a, b) in zip(pattern, rates))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit_classifier(rows: list[tuple[tuple[int, ...], int, float]], rounds: int = 300) -> list[float]:
    """Logistic regression on counted feature patterns with soft labels; intercept first."""
    total = sum(n for _, n, _ in rows)
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for pattern, n, label in rows:
            x = (1, *pattern)
            error = (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - label) * n / total
            for k, v in enumerate(x):
                slope[k] += error * v
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Find personal data in every text.

    Returns the columns of ``docs`` with ``base`` and ``spans``, both arrays of
    structs ``start``, ``kind``, ``end`` sorted by these (code points, end
    exclusive; ``kind`` is a place in ``KINDS``). ``base`` has the spans of the
    fixed patterns, leftmost and without overlap within a kind; ``spans`` adds
    the secrets that the trained classifier gives at least ``threshold`` and
    that no base span touches.

    Null and empty texts have no spans. Rows are judged one by one, so repeated
    rows get equal results; columns of ``docs`` named like a result column are
    replaced. Without any candidate nothing is learned and ``spans`` is ``base``;
    an empty table gives an empty one.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in OUTPUT])
    counted = docs.select(F.explode(candidates(F.col("text"))).alias("c")).groupBy(*[F.col("c")[f].alias(f) for f in FEATURES]).count().collect()
    found = base_spans(docs)
    if not counted:
        return found.withColumn("spans", F.col("base"))
    patterns = sorted((tuple(row)[:-1], row["count"]) for row in counted)
    share, rates = reliabilities([(p[:len(VOTES)], n) for p, n in patterns])
    weights = fit_classifier([(p, n, probability(p[:len(VOTES)], share, rates)) for p, n in patterns])
    least = math.log(threshold / (1 - threshold))

    def secret(x):
        score = F.lit(weights[0])
        for weight, name in zip(weights[1:], FEATURES):
            score = score + weight * x[name]
        return score >= least

    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    added = named(F.filter(F.filter(F.col("_tokens"), secret), apart), KINDS.index("secret"))
    return found.withColumn("_tokens", candidates(F.col("text"))).withColumn("spans", F.sort_array(F.concat("base", added))).drop("_tokens")
