"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a share of the corpus in words. A source that needs its
documents f times over takes every document floor(f) times; the rest is a
sample without replacement. For it documents are ranked by random odds divided
by inclusion odds, and the front of that order is taken up to the words still
wanted. A document's inclusion odds fall with its length, so that a few outsized
documents seldom fill the share of their source. The cut is found in two steps, over ranges of the order and then inside
one range, so that no task sorts a whole source. One more document, the one
whose size fits best, closes the gap that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.runtime import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
RANGES = 4096
OUTPUT = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    space = [chr(c) for c in (32, 9, 10, 11, 12, 13)]
    edge = lambda at: F.substring(text, at, 1).isin(space).cast("long")
    return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(F.size(F.split(text, SPACE + "+")) - edge(1) - edge(-1)).cast("long")


def pareto_rank(chance: Column, part: Column, size: Column, mean: Column) -> Column:
    """Random odds over inclusion odds.

    The odds of ``part``, the share of the source that is wanted, are raised or
    lowered by the root of mean over own size, four times at most.
    """
    favour = F.least(F.lit(4.0), F.greatest(F.lit(0.25), F.sqrt(mean / F.greatest(size, F.lit(1)))))
    return (chance / (1 - chance)) / (part / (1 - part) * favour)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words wanted of each source (rows ``source``, ``source_size``), as column ``target``.

    A source is held at ``most`` times its size; what it can't use goes to the
    others by weight. With sources sorted by size per weight the held ones come
    first, so running sums give the level at which the shares add up. Both
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1).cast("double")
    table = sizes.select("source", "source_size", weight.alias("weight")).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    past, every = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(past), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before("limit")) / (F.sum("weight").over(every) - before("weight"))
    free = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    table = table.withColumn("level", level).withColumn("share", F.first(free, ignorenulls=True).over(every))
    return table.select("source", "source_size", F.least("limit", F.coalesce("share", F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often each document enters a mix of the sources.

    Sources in order of their names, nulls last, weigh ``weights`` in turn and
    share as many words as the corpus has. Returns the rows of ``docs`` with
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` (0 to ``most``) and ``taken`` (``copies`` times ``size``).
    A source misses its target by a part of one document, that which best
    closes the gap at the cut.

    Null texts have size 0. The order depends on ``seed``, ``doc_id`` and
    ``text`` alone, so reruns agree however the table is stored; rows that
    repeat both share one fate. Columns of ``docs`` named like a result column
    are replaced. An empty table gives an empty result.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in OUTPUT])
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    rows = cut_lineage(docs.select("source", word_count(F.col("text")).alias("size"), chance.alias("chance")))
    sizes = cut_lineage(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean")))
    targets = source_targets(sizes, weights, most).alias("t")
    sources = cut_lineage(targets.join(sizes.alias("z"), F.col("t.source").eqNullSafe(F.col("z.source"))).select("t.*", "mean"))
    factor = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(factor)).withColumn("part", factor - F.floor(factor)).withColumn(
        "wanted", F.col("part") * F.col("source_size"))

    odds = pareto_rank(F.col("chance"), F.col("part"), F.col("size"), F.col("mean"))
    same = rows["source"].eqNullSafe(sources["source"])
    ranked = rows.join(sources, same).filter("part > 0").select(sources["source"], "size", "wanted", odds.alias("rank"))
    ranked = ranked.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    running = Window.partitionBy("source").orderBy("range")
    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("n"), F.first("wanted").alias("wanted")).withColumn(
        "before", F.sum("n").over(running) - F.col("n"))
    cut = ranges.filter("before <= wanted and wanted < before + n").select("source", "range", "before")
    inside = ranked.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.range") == F.col("c.range"))).select(
        "r.source", "r.size", "r.wanted", "r.rank", "c.before")
    steps = inside.groupBy("source", "rank").agg(F.sum("size").alias("n"), F.first("wanted").alias("wanted"), F.first("before").alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("source").orderBy("rank"))
    steps = steps.withColumn("upto", upto)
    cuts = steps.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("rank"))), F.min("rank") * (1 - 1e-12)).alias("cut"),
        F.min(F.when(F.col("upto") <= F.col("wanted"), F.col("wanted") - F.col("upto")).otherwise(F.col("wanted") - F.col("before"))).alias("gap"))
    # One document behind the cut, the one whose size fills the gap best, closes the sample.
    behind = ranked.alias("r").join(cuts.alias("k"), F.col("r.source").eqNullSafe(F.col("k.source"))).filter("r.rank > k.cut")
    last = behind.groupBy("r.source", "r.rank").agg(F.sum("r.size").alias("n"), F.first("k.gap").alias("gap")).filter("n > 0 and n < 2 * gap")
    last = last.groupBy("source").agg(F.min_by("rank", F.struct(F.abs(F.col("n") - F.col("gap")), "rank")).alias("closing"))
    cuts = cuts.alias("k").join(last.alias("l"), F.col("k.source").eqNullSafe(F.col("l.source")), "left").select("k.source", "cut", "closing")
    plan = cut_lineage(sources.alias("s").join(cuts.alias("k"), F.col("s.source").eqNullSafe(F.col("k.source")), "left").select(
        F.col("s.source").alias("_source"), "source_size", "target", "mean", "whole", "part", "cut", "closing"))

    rank = pareto_rank(F.col("_chance"), F.col("part"), F.col("size"), F.col("mean"))
    drawn = F.when(F.col("part") > 0, (rank <= F.col("cut")) | F.coalesce(rank == F.col("closing"), F.lit(False)))
    return (
        docs.withColumns({"_chance": chance, "size": word_count(F.col("text"))})
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("long")).cast("int"))
        .select(*docs.columns, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
