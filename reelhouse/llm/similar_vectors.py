"""Exact nearest vectors by inner product, with multi-resolution segment statistics.

A vector is cut into segments; each segment's mean and deviation bound what it
can add to an inner product (the means' product plus, at most, the deviations'
product, times its length).  Bounds are taken from coarse to fine, each only
for the candidates that the one before left, and exact products are computed
for the survivors.  Nothing that could be among a query's best is ever dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (4, 16)
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
STEP = 512
SCALE = 256
_RESULT = "query_id long, vec_id long, score long"


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations beside each other, scaled so that a dot product gives the bound."""
    cut = vectors.reshape(len(vectors), segments, -1)
    weight = np.sqrt(cut.shape[2])
    return np.concatenate((cut.mean(axis=2) * weight, cut.std(axis=2) * weight), axis=1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best in a block, ties to smaller ids."""
    if not len(query_ids) or not len(ids):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [n for n in RESOLUTIONS if queries.shape[1] % n == 0]
    bounds = [(_statistics(queries, n), _statistics(vectors, n)) for n in levels]
    slack = 1e-9 * (np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1).max(initial=0) + 1)
    least = np.full(len(queries), -np.inf)  # each query's k-th best score so far
    best = np.full((len(queries), k), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        alive = np.ones((len(queries), len(ids[part])), bool)
        for ours, theirs in bounds:
            rows, columns = alive.any(axis=1), alive.any(axis=0)
            bound = ours[rows] @ theirs[part][columns].T + slack[rows]
            alive[np.ix_(rows, columns)] &= bound >= least[rows][:, None]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        scores = queries[rows] @ vectors[part][columns].T  # whole numbers, exact in doubles
        scores[~alive[np.ix_(rows, columns)] | (query_ids[rows][:, None] == ids[part][columns])] = -np.inf
        keep = np.nonzero((scores >= least[rows][:, None]) & np.isfinite(scores))
        found.append((rows[keep[0]], start + columns[keep[1]], scores[keep]))
        best[rows] = np.sort(np.concatenate((best[rows], scores), axis=1), axis=1)[:, -k:]
        least = best[:, 0]
    rows, columns, scores = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((columns, -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return query_ids[rows[keep]], ids[columns[keep]], scores[keep].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``, so scores are whole numbers and
    ties are real; they go to the smaller id.  Rows whose key or vector is
    null, or whose vector is empty or holds a null or non-finite component,
    take no part, and neither do vectors of another length than the query's.
    Repeated rows count once each.

    Queries and candidates are packed into blocks, and every block of queries
    meets every block of candidates in a task of its own.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.select(F.col(key).cast("long").alias("id"), whole.alias("x"), F.size(vector).alias("width"), is_query.alias("asks"))
    asking, held = F.count(F.when(F.col("asks"), 1)), F.count(F.lit(1))
    n_queries, n_rows = rows.agg(asking, held).first()
    blocks = -(-n_queries // QUERY_BLOCK) or 1
    parts = -(-n_rows // CANDIDATE_BLOCK) or 1
    queries = rows.where("asks").select("id", "x", "width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    candidates = rows.select("id", "x", "width", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))
    candidates = candidates.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        sides = []
        for table in (ours, theirs):
            parts = [np.asarray(chunk.flatten(), float) for chunk in table.column("x").chunks]
            sides += [table.column("id").to_numpy(), np.concatenate(parts or [np.empty(0)]).reshape(table.num_rows, -1 if table.num_rows else 1)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_in_block(*sides, k))))

    keys = ("block", "part", "width")
    near = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
