"""Exact top-k search by inner product with a table of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = float(1 << 53)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _scores(a: np.ndarray, q: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers: through doubles where these hold every partial sum."""
    return (a @ q).astype(np.int64) if exact else a.astype(np.int64) @ q.astype(np.int64)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 pivots: int, step: int = 256) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of one block for every query: ``(query_id, ids, scores)``.

    With d the Euclidean distance, ``2 * score = |q|^2 + |x|^2 - d(q, x)^2`` and
    ``d(q, x) >= |d(q, p) - d(x, p)|`` for every pivot p.  The greatest of these lower bounds
    over all pivots gives an upper bound of the score.  Candidates are evaluated in falling
    order of that bound, ``step`` at a time, until the next bound is below the k-th best score.
    """
    top = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    exact = top * top * max(1, vectors.shape[1]) < EXACT
    norms = np.einsum("ij,ij->i", vectors, vectors)
    chosen = vectors[np.linspace(0, len(vectors) - 1, min(pivots, len(vectors))).astype(int)]
    chosen_norms = np.einsum("ij,ij->i", chosen, chosen)

    def to_pivots(x: np.ndarray, x_norms: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(chosen_norms[:, None] + x_norms[None, :] - 2 * (chosen @ x.T), 0))

    table = to_pivots(vectors, norms)
    query_norms = np.einsum("ij,ij->i", queries, queries)
    query_table = to_pivots(queries, query_norms)
    for j, query in enumerate(queries):
        nearest = np.zeros(len(vectors))
        for p in range(len(chosen)):
            np.maximum(nearest, np.abs(table[p] - query_table[p, j]), out=nearest)
        size = query_norms[j] + norms
        bound = (size - nearest * nearest) / 2 + 1e-6 * size + 1
        order = np.argsort(-bound, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), step):
            if len(best) >= k and bound[order[at]] < best[k - 1]:
                break
            rows = order[at : at + step]
            rows = rows[ids[rows] != query_ids[j]]
            best_ids = np.concatenate([best_ids, ids[rows]])
            best = np.concatenate([best, _scores(vectors[rows], query, exact)])
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
        yield int(query_ids[j]), best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32, block_rows: int = 16384,
          query_rows: int = 2048, scale: int = 1024) -> DataFrame:
    """For every query the ``k`` vectors of highest inner product: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``.  Components x count as ``floor(scale * x)``, so scores are
    whole numbers and exact; ties go to the smaller ``vec_id``.  A row never matches a query of its own
    id.  Vectors that are NULL or hold NULL, NaN or infinite components take no part, nor do rows with a NULL id; vectors
    meet only queries of their own length.  Repeated rows of an id count once.

    Vectors are dealt into blocks of about ``block_rows`` and queries into blocks of about
    ``query_rows``; each pair of blocks is one task's work, and only its ``k`` best rows per query leave it.
    """

    def whole(df: DataFrame) -> DataFrame:
        v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            "vec_id", v.alias("v"), F.size("embedding").alias("dim")
        ).dropDuplicates(["vec_id"])

    base, asked = whole(vectors), whole(queries)
    n_blocks = max(1, -(-vectors.count() // block_rows))
    n_asked = max(1, -(-queries.count() // query_rows))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        )

    keys = ["block", "ask", "dim"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right) and left["dim"].iat[0]:
            found = search_block(
                left["vec_id"].to_numpy(), np.stack(left["v"]), right["vec_id"].to_numpy(), np.stack(right["v"]), k, pivots
            )
            out = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    partial = (
        dealt(base, "block", n_blocks, "ask", n_asked)
        .groupBy(*keys)
        .cogroup(dealt(asked, "ask", n_asked, "block", n_blocks).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
