"""Word vectors from the words around each word.

Words that stand near one another are counted over the whole corpus. The
positive pointwise mutual information of those counts is a symmetric matrix,
one row per word, whose leading eigenvectors place words with like neighbours
close together. Counts are whole numbers and every row is summed in a fixed
order, so the vectors depend on the texts and the seed alone: not on the layout
of the files, the number of tasks or the order in which tasks end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import explode_values
from murmur.runtime import cut_lineage, number_rows, work_dir

# Most numbers (words times vector size) in a model. Driver and executors hold
# the whole model; this many take 1 GB.
MAX_MODEL_VALUES = 1 << 27
ROW_PIECE = 1 << 14
SETTLED = 1e-3


def neighbour_pairs(tokens: Column, window: int) -> Column:
    """Pairs of words at most ``window`` places apart, the lesser first; nearer ones weigh more."""

    def at_distance(d: Column) -> Column:
        ahead = F.slice(tokens, d + 1, F.size(tokens))
        return F.transform(ahead, lambda other, i: F.struct(
            F.least(other, F.get(tokens, i)).alias("a"), F.greatest(other, F.get(tokens, i)).alias("b"), (window + 1 - d).alias("n")))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(window)), at_distance))


def association(docs: DataFrame, tokens_col: str, window: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Vocabulary (``word``, ``id`` from 0) and the matrix, one row per word with ``cols`` (ascending) and ``xs``."""
    tokens = cut_lineage(docs.select(F.filter(tokens_col, lambda t: t.isNotNull()).alias("tokens")))
    counts = tokens.select(explode_values("tokens").alias("word")).filter("word is not null").groupBy("word").count()
    words = cut_lineage(number_rows(counts.filter(F.col("count") >= min_count), [F.col("word")]).select(
        "word", (F.col("pos") - 1).cast("int").alias("id")))
    pairs = tokens.select(explode_values(neighbour_pairs(F.col("tokens"), window)).alias("p")).filter("p is not null").groupBy(
        "p.a", "p.b").agg(F.sum("p.n").alias("n"))
    for side, key in (("a", "row"), ("b", "col")):
        pairs = pairs.join(words.select(F.col("word").alias(side), F.col("id").alias(key)), side)
    both = F.when(F.col("row") == F.col("col"), F.array(F.struct("row", "col", (2 * F.col("n")).alias("n")))).otherwise(
        F.array(F.struct("row", "col", "n"), F.struct(F.col("col").alias("row"), F.col("row").alias("col"), "n")))
    cells = cut_lineage(pairs.select(F.explode(both).alias("c")).select("c.*"))
    margins = cut_lineage(cells.groupBy("row").agg(F.sum("n").alias("total")))
    every = margins.agg(F.sum("total")).first()[0] or 0
    known = (
        cells.join(margins, "row").join(margins.select(F.col("row").alias("col"), F.col("total").alias("other")), "col")
        .withColumn("x", F.log(F.col("n") * F.lit(float(every)) / F.col("total") / F.col("other"))).filter("x > 0")
    )
    rows = known.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("col", "x"))).alias("c"))
    return words, cut_lineage(rows.select(F.col("row").alias("id"), F.col("c.col").alias("cols"), F.col("c.x").alias("xs")))


def multiply(matrix: DataFrame, factor: np.ndarray) -> np.ndarray:
    """The matrix times ``factor``. Each row is summed by one task in the order of its columns."""
    shared = matrix.sparkSession.sparkContext.broadcast(factor)

    def products(batches):
        dense = shared.value
        for batch in batches:
            out = np.zeros((batch.num_rows, dense.shape[1]))
            for i, (cols, xs) in enumerate(zip(batch.column("cols"), batch.column("xs"))):
                cols, xs = cols.values.to_numpy(), xs.values.to_numpy()
                for at in range(0, len(cols), ROW_PIECE):
                    out[i] += np.einsum("i,ij->j", xs[at:at + ROW_PIECE], dense[cols[at:at + ROW_PIECE]])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in out], pa.binary())], names=["id", "y"])

    found = matrix.mapInArrow(products, "id int, y binary").toArrow()
    shared.destroy()
    out = np.zeros_like(factor)
    if found.num_rows:
        out[found.column("id").to_numpy()] = np.frombuffer(b"".join(found.column("y").to_pylist())).reshape(-1, factor.shape[1])
    return out


def orthonormal(columns: np.ndarray) -> np.ndarray:
    """Orthonormal basis of the columns' span; columns that add nothing become zero."""
    rows = np.ascontiguousarray(columns.T)
    sizes = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    for i, row in enumerate(rows):
        for _ in range(2):  # the second pass removes what rounding left
            row -= np.einsum("i,ij->j", np.einsum("ij,j->i", rows[:i], row), rows[:i])
        size = np.sqrt(np.einsum("i,i->", row, row))
        row *= 1 / size if size > 1e-9 * sizes[i] else 0
    return np.ascontiguousarray(rows.T)


def word_vectors(docs: DataFrame, tokens_col: str, *, vector_size: int = 100, window: int = 5, min_count: int = 1,
                 epochs: int = 100, seed: int = 42) -> DataFrame:
    """Learn one vector per word: rows ``word``, ``vector`` (floats).

    ``epochs`` bounds the passes over the matrix; they end sooner once a pass
    adds next to nothing. Words seen fewer than ``min_count`` times have no
    vector; words that no other stands near to, or more often than by chance,
    have a zero vector, as have all dimensions beyond the number of words.
    Null tokens are left out. A corpus without words gives an empty table.
    A vocabulary too large for the driver raises an error: raise ``min_count``.
    """
    words, matrix = association(docs, tokens_col, window, min_count)
    n = words.count()
    if n * vector_size > MAX_MODEL_VALUES:
        raise ValueError(f"{n} words of {vector_size} numbers are too many for one model; raise min_count")
    basis = orthonormal(np.random.default_rng(seed).standard_normal((n, vector_size)))
    image, energy = multiply(matrix, basis), 0.0
    for _ in range(epochs - 1):
        reached = float(np.einsum("ij,ij->", image, image))
        if reached <= energy * (1 + SETTLED):
            break
        energy, basis = reached, orthonormal(image)
        image = multiply(matrix, basis)
    inner = np.einsum("ij,ik->jk", basis, image)
    values, turns = np.linalg.eigh((inner + inner.T) / 2)
    vectors = np.einsum("ij,jk->ik", basis, turns * np.sqrt(np.abs(values)))
    length = np.sqrt(np.einsum("ij,ij->", vectors, vectors) / max(n, 1))
    vectors = (vectors / (length or 1.0)).astype(np.float32)
    shared = words.sparkSession.sparkContext.broadcast(vectors)

    def attach(batches):
        for batch in batches:
            rows = shared.value[batch.column("id").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(list(rows), pa.list_(pa.float32()))], names=["word", "vector"])

    return words.mapInArrow(attach, "word string, vector array<float>")


def fit_word_vectors(docs: DataFrame, tokens_col: str, vector_size: int = 100, window: int = 5, min_count: int = 1,
                     epochs: int = 100, seed: int = 42) -> Word2VecModel:
    """The vectors of ``word_vectors`` as an MLlib model, whose ``embedding`` holds a text's mean vector.

    MLlib makes such models only by its own training or from a saved one, so
    the vectors are saved beside the settings of a model of one word.
    """
    vectors = word_vectors(docs, tokens_col, vector_size=int(vector_size), window=int(window), min_count=int(min_count),
                           epochs=int(epochs), seed=seed)
    spark = docs.sparkSession
    path = work_dir(spark, "word_vectors")
    settings = Word2Vec(vectorSize=int(vector_size), windowSize=int(window), minCount=1, maxIter=1, seed=seed, inputCol=tokens_col,
                        outputCol="embedding")
    settings.fit(spark.createDataFrame([(["word"],)], f"`{tokens_col}` array<string>")).save(path)
    vectors.write.mode("overwrite").parquet(f"{path}/data")
    return Word2VecModel.load(path)
