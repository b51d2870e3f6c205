"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are rounded down to whole numbers, and every dimension is a term with an
impact.  A task holds a range of vectors, cut into small blocks, with the largest
and the smallest impact of each term in each block.  A query's bound for a block
sums, per term, the most that any vector there can add.  The query visits blocks
by falling bound, scores them through their forward index (the plain rows), and
stops when the next bound is below its k-th best score.  So the result is exact.

Queries and vectors meet in tasks of bounded size; each task returns k rows per
query, and the best k of all are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.llm.vectors import finite, matrix

#: Vectors and queries that meet in one task, and vectors per block.
RANGE, QUERIES, BLOCK = 20_000, 2_000, 128


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers (through doubles where those are exact)."""
    if float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1] < 2.0 ** 53:
        return (q.astype(np.float64) @ x.astype(np.float64).T).astype(np.int64)
    return q @ x.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores per row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best k vectors, its own id left out; unused places have id -1."""
    # Similar vectors side by side make tight bounds: order by the strongest term, then by id.
    order = np.lexsort((ids, np.abs(vectors).argmax(1)))
    blocks = [np.sort(order[i:i + block]) for i in range(0, len(order), block)]
    blocks = [b[np.argsort(ids[b], kind="stable")] for b in blocks]
    high, low = (np.stack([f(vectors[b], 0) for b in blocks]) for f in (np.max, np.min))
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    visit = np.argsort(-bounds, axis=1, kind="stable")
    least = -np.iinfo(np.int64).max  # can be negated
    scores, found = np.full((len(queries), k), least), np.full((len(queries), k), -1, np.int64)
    live = np.arange(len(queries))
    for turn in range(len(blocks)):
        at = visit[live, turn]
        live = live[(bounds[live, at] >= scores[live, -1]) | (found[live, -1] < 0)]
        if not len(live):
            break
        at = visit[live, turn]
        for b in np.unique(at):
            rows, own = live[at == b], blocks[b]
            new = _products(queries[rows], vectors[own])
            others = ids[own][None, :] != query_ids[rows][:, None]
            new, names = np.where(others, new, least), np.where(others, ids[own], -1)
            new, names = _best(new, names, k)
            scores[rows], found[rows] = _best(np.hstack([scores[rows], new]), np.hstack([found[rows], names]), k)
    return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each query among all ``vectors(vec_id, embedding)``.

    ``is_query`` marks the rows that are queries.  Components x count as floor(scale * x).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product); ties go to
    the smaller vec_id, and a query never matches its own id.  Rows that are null
    or empty, hold a null or non-finite component or have no id take no part;
    vectors of different lengths never match.  Repeated rows count once.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(finite("embedding") & F.col("vec_id").isNotNull())
    rows = saved(rows.dropDuplicates(["vec_id", "embedding"]).withColumn("width", F.size("embedding")), "search-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    ranges, groups = -(-total // RANGE) or 1, -(-(asked or 0) // QUERIES) or 1

    spread = lambda n, name: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("vec_id", "embedding", "width", spread(ranges, "range").alias("part")).withColumn("ask", every(groups))
    queries = rows.where("asks").select("vec_id", "embedding", "width", spread(groups, "group").alias("ask")).withColumn("part", every(ranges))

    def run(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        whole = lambda rows: np.floor(matrix(rows.embedding) * scale).astype(np.int64)
        scores, found = search(asks.vec_id.to_numpy(), whole(asks), held.vec_id.to_numpy(), whole(held), k)
        some = found >= 0
        return pd.DataFrame({"query_id": np.repeat(asks.vec_id.to_numpy(), k)[some.ravel()], "vec_id": found[some], "score": scores[some]})

    key = ["width", "part", "ask"]
    best = queries.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
