"""Hard negatives: rows of another label that score almost as high as an anchor's nearest rows of its own label.

Scores are exact inner products of whole numbers.  They are computed at the speed of float32 matrix products:
modulo a few small primes every partial sum is a whole number that float32 holds exactly, and the remainders together
give the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.nearest import usable
from ridelens.llm.storage import stored

# The largest primes p for which a sum of DEPTH products of remainders up to p / 2 stays below 2^24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
DEPTH = 64
TILE = 1 << 20
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, about between ``-p / 2`` and ``p / 2``; exact for whole float32 numbers below 2^24."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class Residues:
    """Rows of whole numbers as float32 matrices of their remainders modulo as many primes as scores need."""

    def __init__(self, x: np.ndarray, primes: tuple[int, ...]):
        self.primes = primes
        self.parts = [((x + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def products(self, other: Residues, mine: slice, theirs: slice) -> np.ndarray:
        """Inner products of the rows ``mine`` with the rows ``theirs`` of ``other``, as 64-bit whole numbers."""
        digits, score, base = [], 0, 1
        for i, p in enumerate(self.primes):
            a, b, left = self.parts[i][mine], other.parts[i][theirs], 0
            for at in range(0, a.shape[1], DEPTH):
                left = _balanced(a[:, at : at + DEPTH] @ b[:, at : at + DEPTH].T + left, p)
            # Chinese remaindering digit by digit: score = d0 + d1 * p0 + d2 * p0 * p1 + ...
            weight = 1
            for q, digit in zip(self.primes, digits):
                left = _balanced(left - digit * np.float32((weight + p // 2) % p - p // 2), p)
                weight *= q
            inverse = (pow(weight, -1, p) + p // 2) % p - p // 2
            digits.append(_balanced(left * np.float32(inverse), p))
            score = score + digits[-1].astype(np.int64) * np.int64(base)
            base *= p
        return score


def residues(*matrices: np.ndarray) -> list[Residues]:
    """The matrices modulo enough primes that every inner product of their rows is determined."""
    longest = max((float(np.square(x.astype(np.float64)).sum(axis=1).max(initial=0)) for x in matrices), default=0.0)
    need, many, count = 2.001 * longest + 3, 1, 0
    while many < need:
        many *= PRIMES[count]
        count += 1
    return [Residues(x, PRIMES[:count]) for x in matrices]


def _first(group: np.ndarray, k: int) -> np.ndarray:
    """Whether each element is among the first ``k`` of its group; equal groups stand together."""
    start = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group)))) < k


class _Rows:
    """One side of a pair of blocks, in order of ``vec_id``."""

    def __init__(self, table: pa.Table, labels: np.ndarray):
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        self.ids, self.labels, self.table = ids[order], labels[order], table.take(order)
        self.v = self.table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def _tiles(anchors: int, rows: int) -> Iterator[tuple[slice, slice]]:
    """A matrix of scores in tiles of at most ``TILE`` cells."""
    wide = min(rows, TILE >> 6)
    high = max(1, TILE // max(1, wide))
    for a in range(0, anchors, high):
        for b in range(0, rows, wide):
            yield slice(a, min(a + high, anchors)), slice(b, min(b + wide, rows))


def _best_of_own_label(rows: _Rows, anchors: _Rows, k: int) -> Iterator[tuple]:
    """For each anchor the ``k`` other rows of its label with the highest scores in this block, by tiles."""
    all_rows, all_anchors = residues(rows.v, anchors.v)
    for label in np.unique(anchors.labels):
        mine, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        for a, b in _tiles(len(mine), len(theirs)):
            at_a, at_b = mine[a], theirs[b]
            score = all_anchors.products(all_rows, at_a, at_b)
            other = anchors.ids[at_a][:, None] != rows.ids[at_b][None, :]
            least = np.iinfo(np.int64).min
            score = np.where(other, score, least)
            limit = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(at_a), least)
            i, j = np.nonzero((score >= limit[:, None]) & other)
            order = np.lexsort((j, -score[i, j], i))
            i, j = i[order], j[order]
            keep = _first(i, k)
            i, j = i[keep], j[keep]
            zero = np.zeros(len(i), np.int64)
            yield anchors.ids[at_a[i]], zero, zero, rows.ids[at_b[j]], score[i, j]


def _best_in_windows(rows: _Rows, anchors: _Rows, k: int, percent: int) -> Iterator[tuple]:
    """For each anchor and positive the ``k`` best rows of other labels within the positive's window, by tiles."""
    all_rows, all_anchors = residues(rows.v, anchors.v)
    # Positives of anchors with fewer than others get an empty window.
    lists = anchors.table["positives"].to_pylist()
    most = max(map(len, lists))
    ids = np.array([[p["vec_id"] for p in x] + [0] * (most - len(x)) for x in lists], np.int64)
    high = np.array([[p["score"] for p in x] + [-1] * (most - len(x)) for x in lists], np.int64)
    low = np.array([[-(-percent * p["score"] // 100) for p in x] + [0] * (most - len(x)) for x in lists], np.int64)
    floor = np.where(high >= 0, low, np.iinfo(np.int64).max).min(axis=1)
    for a, b in _tiles(len(anchors.ids), len(rows.ids)):
        score = all_anchors.products(all_rows, a, b)
        near = (score >= floor[a, None]) & (score <= high[a].max(axis=1)[:, None])
        i, j = np.nonzero(near & (anchors.labels[a, None] != rows.labels[None, b]))
        order = np.lexsort((j, -score[i, j], i))
        i, j = i[order], j[order]
        s = score[i, j]
        i, j = i + a.start, j + b.start
        for p in range(most):
            inside = np.flatnonzero((s >= low[i, p]) & (s <= high[i, p]))
            inside = inside[_first(i[inside], k)]
            to = i[inside]
            yield anchors.ids[to], ids[to, p], high[to, p], rows.ids[j[inside]], s[inside]


def _search(rows: DataFrame, anchors: DataFrame, block_bytes: int, find: Callable[[_Rows, _Rows], Iterator[tuple]]) -> DataFrame:
    """``find`` applied to every pair of a block of rows and a block of anchors with vectors of one length.

    Both kinds of blocks hold about ``block_bytes``, so few copies are sent; small tables are split further, to use all cores.
    """
    size = F.coalesce(F.sum(F.size("v") * F.lit(4).cast("long")), F.lit(0)).alias("bytes")
    total, asked = (df.agg(size, F.count("*").alias("n")).first() for df in (rows, anchors))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1 + total["bytes"] // block_bytes, min(cores, 1 + total["n"] // 4096))
    asks = 1 + asked["bytes"] // block_bytes
    keys = ["part", "ask", "dim"]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        # Both sides come from one table; Spark tells their columns apart only under new names.
        df = df.select([F.col(c).alias(c) for c in df.columns])
        return df.withColumns({own: own_block, "dim": F.size("v")}).withColumn(other, every).groupBy(*keys)

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")])
        if not len(left) or not len(right):
            return schema.empty_table()
        labels = pa.chunked_array(left["label"].chunks + right["label"].chunks).combine_chunks().dictionary_encode().indices.to_numpy()
        found = list(find(_Rows(left, labels[: len(left)]), _Rows(right, labels[len(left) :])))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema) if found else schema.empty_table()

    return dealt(rows, "part", parts, "ask", asks).cogroup(dealt(anchors, "ask", asks, "part", parts)).applyInArrow(block, FOUND)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    block_bytes: int = 1 << 26,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components x count as ``floor(scale * x)``, and scores are inner
    products, higher first, ties by smaller ``vec_id``.  An anchor's positives are its best ``positives`` other rows
    of the same label.  For each positive, the first ``negatives`` rows of other labels are returned whose score is
    at most the positive's and at least ``percent`` percent of it; there are none under a negative score.

    Rows without id, label or vector take no part, nor do those with missing or infinite components, or so large ones that a
    score may not fit a long.  Vectors meet only those of their own length.  Of rows that share an id, the one of
    the smallest label, then vector, counts.  Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate(
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")), F.lit(0.0), lambda a, x: a + x * x
    )
    fit = usable(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = (
        vectors.where(fit)
        .where(length < float(1 << 61))
        .select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.cast("array<int>").alias("v"), is_anchor.alias("is_anchor"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "v", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = stored(rows, "labelled_vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    nearest = _search(rows, anchors, block_bytes, lambda r, a: _best_of_own_label(r, a, positives))
    nearest = nearest.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    kept = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    anchors = stored(anchors.join(kept, "vec_id"), "anchors")

    found = _search(rows, anchors, block_bytes, lambda r, a: _best_in_windows(r, a, negatives, percent))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
