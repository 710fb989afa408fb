"""Places in texts as SQL expressions, for texts with any number of them.

Spark has no running totals over an array. Here they are taken in two steps,
within blocks of about sqrt(n) values and then over the blocks, so n places
cost about n * sqrt(n) cheap steps and not n * n.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is named."""
    return F.element_at(F.transform(F.array(value), body), 1)


def blocks(values: Column) -> Column:
    """An array cut into arrays of about the square root of its size; an empty one gives one empty block."""
    width = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), width), lambda i: F.slice(values, i + 1, width))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running results of an associative operation over an array of ints, each including its own value."""
    def scan(block):
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.when(F.size(done) == 0, x).otherwise(join(F.element_at(done, -1), x)))))

    def carried(scanned):
        totals = scan(F.transform(scanned, lambda b: F.element_at(b, -1)))
        return let(totals, lambda t: F.flatten(F.transform(scanned, lambda b, i: F.when(i == 0, b).otherwise(
            F.transform(b, lambda x: join(F.get(t, i - 1), x))))))

    empty = F.array().cast("array<int>")
    return let(values, lambda v: F.when(F.size(v) == 0, empty).otherwise(let(F.transform(blocks(v), scan), carried)))


def located(text: Column, searches: Sequence[tuple[str, Column]]) -> Column:
    """For each pattern its matches as structs ``start``, ``end`` (code points, end exclusive) and ``found``.

    Splitting by the pattern gives what lies between the matches, so running
    lengths give their places. ``searches`` holds patterns, each with a
    condition; where that is false, the text isn't searched.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def placed(part):
        found = part["found"]
        ends = running(F.zip_with(found, F.slice(part["gaps"], F.lit(1), F.size(found)), lambda m, gap: F.length(m) + F.length(gap)), lambda a, b: a + b)
        return F.when(F.size(found) > 0, F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))).otherwise(none)

    parts = [F.when(possible, F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")))
             for pattern, possible in searches]
    return F.transform(F.array(*parts), placed)


def named(spans: Column, kind: int) -> Column:
    """Spans as structs ``start``, ``kind``, ``end``, which sort by these."""
    return F.transform(spans, lambda x: F.struct(x["start"], F.lit(kind).alias("kind"), x["end"]))


def kind_name(kind: Column, kinds: Sequence[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, kinds)), kind + 1)


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind_name(x["kind"], kinds), x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, kinds: Sequence[str]) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the gap.

    ``spans`` are sorted. A place in a text is found by counting from its
    start, so each block of spans is cut out first and counted within.
    """
    def cut(block):
        begin = F.element_at(block, 1)["from"]
        piece = F.substring(text, begin + 1, F.element_at(block, -1)["start"] - begin)
        gap = lambda x: F.concat(F.lit("["), kind_name(x["kind"], kinds), F.lit("]"))
        return let(piece, lambda p: F.array_join(F.transform(block, lambda x: F.when(x["start"] >= x["from"], F.concat(
            F.substring(p, x["from"] - begin + 1, x["start"] - x["from"]), gap(x))).otherwise("")), ""))

    def whole(reach):
        marked = F.transform(spans, lambda x, i: F.struct(x["start"], x["kind"], F.when(i == 0, 0).otherwise(F.get(reach, i - 1)).alias("from")))
        return F.concat(F.array_join(F.transform(let(marked, blocks), cut), ""), F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(running(F.transform(spans, lambda x: x["end"]), F.greatest), whole)).otherwise(text)
