"""Searches of a query set against all vectors, in blocks of bounded size.

Vectors are dealt into blocks by a hash of their id. Each block of queries
meets each block of candidates of the same group in a task of its own, which
returns the best of that block; a window merges them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and in a block of candidates, on average.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096
_LONG = 1 << 63


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of rows with an id and finite numbers only, vectors as doubles.

    Null and empty vectors and those that hold null, NaN or an infinity are
    left out. If an id is repeated, its greatest vector counts.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def block_of(rows: int, size: int) -> Column:
    """Number of the block that an id belongs to if ``rows`` ids are dealt out."""
    return F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows // size)))).cast("int")


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def best_of_blocks(
    queries: DataFrame, candidates: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], score: str, k: int
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` greatest scores, ties to smaller ids.

    Both sides have the columns ``group, query_block, block`` and are met where
    these agree. ``search`` gets both sides of one such cell and returns
    ``query_id, vec_id, score``.
    """
    cell = ["group", "query_block", "block"]
    found = (
        queries.groupBy(*cell)
        .cogroup(candidates.groupBy(*cell))
        .applyInPandas(search, f"query_id long, vec_id long, score {score}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; values beyond a long are cut to its range."""
    most = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).sum())
    if most < _LONG / 2:
        return vectors @ query
    exact = [sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in vectors]
    return np.array([min(max(x, -_LONG), _LONG - 1) for x in exact], np.int64)


def all_blocks(blocks: int) -> Column:
    """One row for each of ``blocks`` block numbers."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
