"""Similarity joins over dense vectors: k nearest neighbours, radius and
cosine pairs, nearest-neighbour distance curves.

Exact all-pairs work is split into blocks of rows. Pair joins replicate every
vector to the block pairs it belongs to. Searches for the nearest rows keep one
block per task and stream all rows past it. Either way a task holds no more
than two blocks of bounded size, and only the filtered result leaves it. The
radius join first deals vectors to cells around pivots, so that only near
regions are compared.

Matrix products rule out most pairs; the distances of the others are then
computed one by one, so that results do not depend on the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.runtime import cut_lineage

BLOCK_ROWS = 1024  # small inputs have blocks of this size
MAX_BLOCK_ROWS = 32768
SPREAD = 24  # blocks of larger inputs, until they reach their largest size
CHUNK = 64
SALTS = 32


def n_blocks(n: int) -> int:
    """Number of blocks for n rows: each row is copied about that often."""
    return max(1, min(SPREAD, math.ceil(n / BLOCK_ROWS)), math.ceil(n / MAX_BLOCK_ROWS))


def _block(n_blk: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(n_blk)).cast("int")


def block_pairs(vectors: DataFrame, n_blk: int) -> DataFrame:
    """Replicate each vector (id, v) to its block pairs (i, j), i <= j.

    Adds ``pair`` (group key), ``side`` (0 = first block of the pair,
    1 = second) and ``blk``.
    """
    met = vectors.withColumn("blk", _block(n_blk)).withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(n_blk - 1))))
    return met.withColumn("side", (F.col("_o") < F.col("blk")).cast("int")).withColumn(
        "pair", F.least("blk", "_o") * n_blk + F.greatest("blk", "_o")).drop("_o")


def facing_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """One partition per block of rows: first its own rows (``own``), then all rows, in the given order."""
    n_blk = n_blocks(rows.count())
    own = rows.withColumn("blk", _block(n_blk)).withColumn("own", F.lit(True))
    every = rows.withColumn("blk", F.explode(F.sequence(F.lit(0), F.lit(n_blk - 1)))).withColumn("own", F.lit(False))
    return own.unionByName(every).repartitionById(n_blk, "blk").sortWithinPartitions(F.desc("own"), *order)


def split_own(batches):
    """The own rows of a block and an iterator over the batches of all rows that follow them."""
    own, rest = [], None
    for pdf in batches:
        mine = pdf["own"].to_numpy(bool)
        own.append(pdf[mine])
        if not mine.all():
            rest = pdf[~mine]
            break

    def others():
        if rest is not None:
            yield rest
            yield from batches

    return (pd.concat(own, ignore_index=True) if own else None), others()


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors (id = smallest id, v, w = rows) and the other rows (id, first_id).

    One vector may hold a large part of all rows, so its rows are spread over salts.
    """
    distinct = cut_lineage(vectors.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).cast("double").alias("w")))
    repeated = distinct.filter("w > 1").select(
        "v", F.col("id").alias("first_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_s"))
    rows = vectors.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("_s"))
    copies = rows.join(repeated, ["v", "_s"]).filter(F.col("id") != F.col("first_id")).select("id", "first_id")
    return distinct.select("id", "v", "w"), cut_lineage(copies)


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.stack(pdf["v"].to_numpy()).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray):
    """Exact Euclidean distances in row chunks (symmetric to the last bit)."""
    for s in range(0, len(a), CHUNK):
        diff = a[s:s + CHUNK, None, :] - b[None, :, :]
        yield s, np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))


def _exact(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances between rows i of a and rows j of b (symmetric to the last bit)."""
    out = np.empty(len(i))
    for s in range(0, len(i), 1 << 14):
        diff = a[i[s:s + (1 << 14)]] - b[j[s:s + (1 << 14)]]
        out[s:s + (1 << 14)] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _least_squares(a: np.ndarray, b: np.ndarray, chunk: int = 4 * CHUNK):
    """Lower bounds of the squared distances in row chunks, near to them, from single-precision products.

    The norms are lessened by what rounding can add. Bounds of very large
    values may be NaN.
    """
    centre = b.mean(axis=0)
    with np.errstate(all="ignore"):
        x, y = (a - centre).astype(np.float32), (b - centre).astype(np.float32)
        keep = np.float32(1 - 1.2e-7 * (a.shape[1] + 16))
        xx, yy = (keep * np.einsum("ij,ij->i", z, z) for z in (x, y))
        x *= np.float32(-2)
        for s in range(0, len(a), chunk):
            low = x[s:s + chunk] @ y.T
            low += yy
            low += xx[s:s + chunk, None]
            yield s, low


def distance_sums(a: np.ndarray, b: np.ndarray, w: np.ndarray, starts: np.ndarray, join: np.ufunc = np.add) -> np.ndarray:
    """Sums of the weighted distances from each row of a to the runs of rows of b that begin at ``starts``.

    ``join`` can be another way to combine them, such as the largest.

    Products lose digits where two rows are close, so those distances are computed one by one.
    """
    centre = b.mean(axis=0)
    x, y = a - centre, b - centre
    xx, yy = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
    x *= -2
    out = np.empty((len(a), len(starts)))
    for s in range(0, len(a), CHUNK):
        d = x[s:s + CHUNK] @ y.T
        d += yy
        d += xx[s:s + CHUNK, None]
        i, j = np.nonzero(~(d > 1e-6 * (xx[s:s + CHUNK].max() + yy.max())))
        d[i, j] = 0.0
        np.sqrt(d, out=d)
        d[i, j] = _exact(a, b, s + i, j)
        d *= w
        out[s:s + CHUNK] = join.reduceat(d, starts, axis=1)
    return out


def _first_places(row: np.ndarray, dist: np.ndarray, other: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k smallest (dist, other) of each row 0, 1, ...; each has at least k."""
    order = np.lexsort((other, dist, row))
    best = order[np.searchsorted(row[order], np.arange(row.max() + 1))[:, None] + np.arange(k)]
    return dist[best], other[best]


def nearest_rows(rows: DataFrame, k: int, apart: str | None = None, ward: bool = False) -> DataFrame:
    """The k nearest rows of each row (id, v): ``id``, ``rank`` (from 1), ``other``, ``dist``; ties by the smaller id.

    Rows equal in the column ``apart`` are no neighbours. With ``ward`` the rows
    are centroids of ``w`` points and the distance is that of Ward's linkage.
    """
    kept = rows.select("id", "v", (F.col("w") if ward else F.lit(1.0)).alias("w"), F.col(apart or "id").alias("part"))

    def search(batches):
        own, others = split_own(batches)
        if own is None or not len(own):
            return
        A, wa, part = _matrix(own), own["w"].to_numpy(), own["part"].to_numpy()
        dist, near = np.full((len(A), k), np.inf), np.full((len(A), k), np.iinfo(np.int64).max)
        for pdf in others:
            B, wb, ids, theirs = _matrix(pdf), pdf["w"].to_numpy(), pdf["id"].to_numpy(), pdf["part"].to_numpy()

            def measured(i, j):
                d = _exact(A, B, i, j)
                return np.sqrt(2.0 * wa[i] * wb[j] / (wa[i] + wb[j])) * d if ward else d

            for s, low in _least_squares(A, B):
                at = slice(s, s + len(low))
                if ward:
                    low *= (2.0 * wa[at, None] * wb / (wa[at, None] + wb)).astype(np.float32)
                if apart:
                    low[part[at, None] == theirs] = np.inf
                most = dist[at, -1].copy()
                if np.isinf(most).any() and k < len(B):
                    # No k rows are known yet: the k that look nearest limit the others.
                    first = np.argpartition(low, k - 1, axis=1)[:, :k]
                    far = measured(np.repeat(np.arange(s, s + len(low)), k), first.ravel()).reshape(-1, k)
                    far[~np.isfinite(np.take_along_axis(low, first, axis=1))] = np.inf
                    most = np.minimum(most, far.max(axis=1))
                with np.errstate(over="ignore"):
                    limit = (most * most * (1 + 1e-6)).astype(np.float32)
                i, j = np.nonzero(~(low > limit[:, None]))
                if apart:
                    met = part[s + i] != theirs[j]
                    i, j = i[met], j[met]
                if not len(i):
                    continue
                # Merge the new rows with those known, for the rows that have any.
                changed, turn = np.unique(i, return_inverse=True)
                row = np.concatenate([np.repeat(np.arange(len(changed)), k), turn])
                d = np.concatenate([dist[s + changed].ravel(), measured(s + i, j)])
                other = np.concatenate([near[s + changed].ravel(), ids[j]])
                dist[s + changed], near[s + changed] = _first_places(row, d, other, k)
        ids, row = np.unique(own["id"].to_numpy(), return_inverse=True)
        dist, near = _first_places(np.repeat(row, k), dist.ravel(), near.ravel(), k)  # rows of one id share its k places
        found = near != np.iinfo(np.int64).max
        row, rank = np.nonzero(found)
        for s in range(0, len(row), 1 << 18):
            r, c = row[s:s + (1 << 18)], rank[s:s + (1 << 18)]
            yield pd.DataFrame({"id": ids[r], "rank": c + 1, "other": near[r, c], "dist": dist[r, c]})

    return facing_blocks(kept).mapInPandas(search, "id long, rank int, other long, dist double")


def knn_join(vectors: DataFrame, k: int = 100, include_self: bool = True) -> DataFrame:
    """Exact k nearest neighbours: (vec_id, rank, nbr_id, dist)."""
    near = nearest_rows(vectors, k, None if include_self else "id")
    return near.select(F.col("id").alias("vec_id"), "rank", F.col("other").alias("nbr_id"), "dist")


def _close_pairs(pdf: pd.DataFrame, diagonal: bool, metric: str, limit: float) -> pd.DataFrame:
    """Pairs within the limit between the two sides of a group, or within its one side on the diagonal."""
    left = pdf[pdf["side"] == 0]
    right = left if diagonal else pdf[pdf["side"] == 1]
    if len(left) == 0 or len(right) == 0:
        return pd.DataFrame({"a_id": [], "b_id": [], "dist": []})
    A, B = _matrix(left), _matrix(right)
    aid, bid = left["id"].to_numpy(), right["id"].to_numpy()
    res_a, res_b, res_d = [], [], []

    def within():
        if metric == "cosine":
            for s, d in _cosine(A, B, np.linalg.norm(A, axis=1), np.linalg.norm(B, axis=1)):
                ia, ib = np.nonzero(d <= limit)
                yield s + ia, ib, d[ia, ib]
            return
        for s, low in _least_squares(A, B):
            ia, ib = np.nonzero(~(low > limit * limit * (1 + 1e-6)))
            d = _exact(A, B, s + ia, ib)
            yield s + ia[d <= limit], ib[d <= limit], d[d <= limit]

    for ia, ib, dd in within():
        ga, gb = aid[ia], bid[ib]
        if diagonal:
            # Both orders of a pair are seen inside one block.
            keep = ga < gb
            ga, gb, dd = ga[keep], gb[keep], dd[keep]
        res_a.append(np.minimum(ga, gb))
        res_b.append(np.maximum(ga, gb))
        res_d.append(dd)
    return pd.DataFrame({"a_id": np.concatenate(res_a), "b_id": np.concatenate(res_b), "dist": np.concatenate(res_d)})


def pair_filter(vectors: DataFrame, metric: str, limit: float) -> DataFrame:
    """Unordered pairs (a_id < b_id) with distance <= limit.

    ``metric`` is 'euclidean' or 'cosine' (1 - cosine; zero vectors have
    cosine 0, so distance 1).
    """
    n = vectors.count()
    nb = n_blocks(n)
    pairs = block_pairs(vectors.select("id", "v"), nb)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = divmod(int(pdf["pair"].iloc[0]), nb)
        return _close_pairs(pdf, i == j, metric, limit)

    # Each unordered pair of rows meets in exactly one block pair.
    return pairs.groupBy("pair").applyInPandas(kernel, "a_id long, b_id long, dist double")


def _cosine(A, B, na, nb):
    for s in range(0, len(A), CHUNK):
        dots = A[s:s + CHUNK] @ B.T
        denom = na[s:s + CHUNK, None] * nb[None, :]
        with np.errstate(invalid="ignore", divide="ignore"):
            cos = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
        yield s, 1.0 - cos


def pivot_cells(vectors: DataFrame, eps: float) -> DataFrame:
    """Deal vectors to cells so that any two within ``eps`` meet in exactly one.

    Every row (id, v) is at home in the cell of its nearest pivot and visits
    those cells of lower number that can hold a row within ``eps``: the triangle
    inequality rules out a cell whose pivot is farther than its radius plus
    ``eps``, or farther than the own pivot by over twice ``eps``. Returns
    ``id``, ``v``, ``cell`` and ``home``. Pivots are an arbitrary but fixed
    choice of rows, one for each block of rows.
    """
    n_pivots = n_blocks(vectors.count())
    pivots = _matrix(vectors.orderBy(F.xxhash64("id"), "id").select("v").limit(n_pivots).toPandas())

    def settle(batches):
        for pdf in batches:
            if len(pdf):
                near = [(d.argmin(axis=1), d.min(axis=1)) for _, d in _distances(_matrix(pdf), pivots)]
                cell, r = (np.concatenate(x) for x in zip(*near))
                yield pdf.assign(cell=cell, r=r)

    homes = cut_lineage(vectors.select("id", "v").mapInPandas(settle, "id long, v array<double>, cell int, r double"))
    radius = np.full(len(pivots), -np.inf)
    for cell, r in homes.groupBy("cell").agg(F.max("r")).collect():
        radius[cell] = r
    slack = 1 + 1e-9  # for rounding

    def visit(batches):
        for pdf in batches:
            for s, d in _distances(_matrix(pdf), pivots):
                part = pdf.iloc[s:s + CHUNK]
                own, r = part["cell"].to_numpy()[:, None], part["r"].to_numpy()[:, None]
                row, cell = np.nonzero((np.arange(len(pivots)) < own) & (d <= (radius + eps) * slack) & (d <= (r + 2 * eps) * slack))
                yield pd.DataFrame({"id": part["id"].to_numpy()[row], "v": part["v"].to_numpy()[row], "cell": cell})

    visits = homes.mapInPandas(visit, "id long, v array<double>, cell int")
    return homes.drop("r").withColumn("home", F.lit(True)).unionByName(visits.withColumn("home", F.lit(False)))


def radius_join(vectors: DataFrame, eps: float = 0.83) -> DataFrame:
    """Unordered pairs (a_id < b_id) with Euclidean distance at most ``eps``.

    Only rows that meet in a pivot cell are compared. Cells are cut into blocks
    of bounded size, so a dense region is spread over many tasks.
    """
    cells = cut_lineage(pivot_cells(vectors, eps))
    n = cells.filter("home").count()
    block_rows = max(BLOCK_ROWS, math.ceil(n / n_blocks(n)))
    blocks = lambda home: F.ceil(F.count_if(home) / block_rows).cast("int")
    sizes = cells.groupBy("cell").agg(blocks(F.col("home")).alias("homes"), blocks(~F.col("home")).alias("guests")).filter("homes > 0")
    # Blocks of rows at home are numbered first, then those of visitors, who don't meet one another.
    draw = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    mine = F.when(F.col("home"), draw(F.col("homes"))).otherwise(F.col("homes") + draw(F.col("guests")))
    last = F.when(F.col("home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    met = cells.join(F.broadcast(sizes), "cell").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    groups = met.select("id", "v", "cell", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                        (F.col("mine") > F.col("other")).cast("int").alias("side"))

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return _close_pairs(pdf, pdf["i"].iloc[0] == pdf["j"].iloc[0], "euclidean", eps)

    return groups.groupBy("cell", "i", "j").applyInPandas(kernel, "a_id long, b_id long, dist double")


def cosine_pairs(vectors: DataFrame, max_dist: float = 0.2) -> DataFrame:
    return pair_filter(vectors, "cosine", max_dist)


def approx_knn_join(vectors: DataFrame, k: int = 10, n_tables: int = 12, bucket_rows: int = 512, seed: int = 42) -> DataFrame:
    """Approximate k nearest other rows.

    For each of ``n_tables`` seeded random directions the rows are cut into
    equal-count buckets by their projection (approximate quantiles); exact
    neighbours are searched inside each bucket, and the candidates of all
    tables are merged. Bucket sizes are bounded, so no task grows with the
    data; distances reported are exact.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    n = vectors.count()
    dim = len(vectors.select("v").first()["v"])
    rng = np.random.RandomState(seed)
    n_buckets = max(1, math.ceil(n / bucket_rows))
    parts = []
    for t in range(n_tables):
        r = rng.normal(size=dim).tolist()
        proj = vectors.select("id", "v", F.aggregate(F.zip_with("v", F.lit(r), lambda x, y: x * y), F.lit(0.0),
                                                     lambda acc, x: acc + x).alias("p"))
        if n_buckets > 1:
            qd = QuantileDiscretizer(numBuckets=n_buckets, inputCol="p", outputCol="bucket", relativeError=0.001)
            proj = qd.fit(proj).transform(proj)
        else:
            proj = proj.withColumn("bucket", F.lit(0.0))
        parts.append(proj.select("id", "v", (F.lit(t * (n_buckets + 1)) + F.col("bucket")).cast("long").alias("g")))
    groups = parts[0]
    for p in parts[1:]:
        groups = groups.unionByName(p)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        A = _matrix(pdf)
        ids = pdf["id"].to_numpy()
        out_a, out_b, out_d = [], [], []
        for s, d in _distances(A, A):
            d = np.where(ids[s:s + CHUNK, None] == ids[None, :], np.inf, d)
            kk = min(k, d.shape[1])
            order = np.argsort(d, axis=1, kind="stable")[:, :kk]
            rows = np.arange(d.shape[0])[:, None]
            dd = d[rows, order]
            keep = np.isfinite(dd)
            out_a.append(np.repeat(ids[s:s + CHUNK], kk).reshape(-1, kk)[keep])
            out_b.append(ids[order][keep])
            out_d.append(dd[keep])
        if not out_a:
            return pd.DataFrame({"a": [], "b": [], "dist": []})
        return pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b), "dist": np.concatenate(out_d)})

    cand = groups.groupBy("g").applyInPandas(kernel, "a long, b long, dist double").dropDuplicates(["a", "b"])
    w = Window.partitionBy("a").orderBy("dist", "b")
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("vec_id"), F.col("rank").cast("int"), F.col("b").alias("nbr_id"), "dist")


def k_distance_curve(vectors: DataFrame) -> DataFrame:
    """Distance of each row to its nearest other row, sorted; pos 1..N."""
    from murmur.runtime import number_rows

    nn = cut_lineage(knn_join(vectors, 1, include_self=False).select("vec_id", "dist"))  # sorting reads it twice
    return number_rows(nn, [F.col("dist"), F.col("vec_id")]).select("pos", "vec_id", "dist")


def estimate_eps(curve: DataFrame) -> DataFrame:
    """The knee of the curve: largest x - y after scaling both axes to [0, 1]."""
    stats = curve.agg(F.count(F.lit(1)).alias("n"), F.min("dist").alias("lo"), F.max("dist").alias("hi")).first()
    spark = curve.sparkSession
    if stats["n"] is None or stats["n"] < 2:
        return spark.createDataFrame([], "eps double, pos bigint")
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if hi == lo:
        return spark.createDataFrame([(float(lo), 1)], "eps double, pos bigint")
    x = (F.col("pos") - 1) / F.lit(float(n - 1))
    y = (F.col("dist") - F.lit(lo)) / F.lit(float(hi - lo))
    return curve.select(F.col("dist").alias("eps"), "pos", (x - y).alias("_g")).orderBy(
        F.col("_g").desc(), F.col("pos")).limit(1).select("eps", "pos")
