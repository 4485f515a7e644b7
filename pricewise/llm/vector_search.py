"""Exact top-k search over vectors by bounds of rising resolution."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates that meet in one group.
QUERY_BLOCK, ROW_BLOCK = 2048, 8192

#: Pairs whose finer bounds or scores are worked out at once.
PAIRS = 100_000


def segment_levels(vectors: np.ndarray, segments: tuple[int, ...]) -> list[np.ndarray]:
    """For each number of segments, a matrix whose inner products bound those of the vectors.

    Over a segment of n components, the inner product is n times the product
    of the means, plus at most n times that of the standard deviations.
    """
    levels = []
    for parts in segments:
        cut = [c for c in np.array_split(vectors, parts, axis=1) if c.shape[1]]
        levels.append(np.column_stack([f(c, axis=1) * math.sqrt(c.shape[1]) for c in cut for f in (np.mean, np.std)]))
    return levels


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, segments: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's position, row's position, score) of the ``k`` best rows of each query.

    Rows are taken in slices. A pair goes on to the next finer bound, and at
    last to its exact score, only while the bound reaches the k-th best score
    that the query has so far.
    """
    query_levels, row_levels = segment_levels(queries.astype(float), segments), segment_levels(rows.astype(float), segments)
    slack = 1e-6 + 1e-9 * np.abs(queries).sum(axis=1) * np.abs(rows).max(initial=0)
    least = np.full(len(queries), -np.inf)
    best = [np.empty(0, np.int64)] * 3
    first, size = 0, 4 * k
    while first < len(rows):
        end = min(len(rows), first + size)
        reach = query_levels[0] @ row_levels[0][first:end].T + slack[:, None]
        q, r = np.nonzero((reach >= least[:, None]) & (query_ids[:, None] != row_ids[None, first:end]))
        r += first
        scores = np.empty(len(q), np.int64)
        alive = np.zeros(len(q), bool)
        for a in range(0, len(q), PAIRS):
            at = np.arange(a, min(len(q), a + PAIRS))
            for finer_q, finer_r in zip(query_levels[1:], row_levels[1:], strict=True):
                at = at[np.einsum("ij,ij->i", finer_q[q[at]], finer_r[r[at]]) + slack[q[at]] >= least[q[at]]]
            scores[at] = np.einsum("ij,ij->i", queries[q[at]], rows[r[at]])
            alive[at] = True
        q, r, scores = (np.concatenate((old, new[alive])) for old, new in zip(best, (q, r, scores), strict=True))
        order = np.lexsort((row_ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        starts = np.searchsorted(q, np.arange(len(queries)))
        kept = np.arange(len(q)) - starts[q] < k
        best = [q[kept], r[kept], scores[kept]]
        full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
        least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        first, size = end, 1024
    return tuple(best)


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", segments: tuple[int, ...] = (1, 4, 16)) -> DataFrame:
    """The ``k`` rows with the highest inner products for each row where ``queries`` is true.

    Components are rounded down to whole multiples of 1 / ``scale``, so scores
    are exact. Ties go to the smaller id. Every row but those with the query's
    id is a candidate; vectors that are null or hold null or non-finite
    components take no part, and shorter vectors end in zeros. Of rows with
    one id, one is the query.

    Blocks of queries meet blocks of rows, so memory stays the same at any
    size. Returns ``query_id``, ``rank`` (from 1), the id and ``score``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), scale).alias("v"), queries.alias("asks")).where("v is not null and id is not null")
    asked = rows.where("asks").dropDuplicates(["id"])
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, query_blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_asked // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("id", "v", block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    asked = asked.select("id", "v", every(row_blocks).alias("r"), block(query_blocks).alias("q"))
    id_type = rows.schema["id"].dataType.simpleString()

    def matrix(column: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        for at, v in enumerate(column):
            out[at, : len(v)] = v
        return out

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *asked["v"].map(len), *rows["v"].map(len)])
        ids, own = rows["id"].to_numpy(), asked["id"].to_numpy()
        q, r, scores = best_of_block(matrix(asked["v"], width), own, matrix(rows["v"], width), ids, k, segments)
        return pd.DataFrame({"query_id": own[q], "id": ids[r], "score": scores})

    found = asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r")).applyInPandas(search, f"query_id {id_type}, id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
