"""Approximate nearest neighbours by inner product over learned partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.learned_partitions import Router, learn
from gemline.llm.stored import stored
from gemline.llm.vector_blocks import (
    CANDIDATE_ROWS,
    QUERY_ROWS,
    all_blocks,
    best_of_blocks,
    block_of,
    matrix,
    usable_vectors,
)

#: Vectors that the partitions are learned from, at most about so many.
SAMPLE = 8192
#: Partitions as a power of two, and the share of true neighbours to find in the sample.
DEPTH, RECALL = 4, 0.96


def _search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(candidates):
            ids, vectors, asked = candidates["id"].to_numpy(), matrix(candidates["vector"]), matrix(queries["vector"])
            about = asked @ vectors.T
            for query_id, query, scores in zip(queries["id"], asked, about, strict=True):
                scores[ids == query_id] = -np.inf
                # Products of matrices round by position; equal vectors must tie, so the best are computed anew.
                kth = np.partition(scores, -k)[-k] if len(ids) > k else -np.inf
                near = np.flatnonzero((scores > -np.inf) & (scores >= kth - 1e-9 * min(abs(kth), 1e300)))
                exact = (vectors[near] * query).sum(1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def _ranked_partitions(router: Router, vector: Column, n: int) -> Column:
    """The ``n`` most probable partitions of a vector; none for other lengths than the router knows."""
    size = len(router.layers[0])

    def ranked(vectors: pd.Series) -> pd.Series:
        found: list[np.ndarray | None] = [None] * len(vectors)
        known = np.flatnonzero(vectors.str.len() == size)
        if len(known):
            best = router.ranked(matrix(vectors.iloc[known]))[:, :n].astype(np.int32)
            for at, parts in zip(known, best, strict=True):
                found[at] = parts
        return pd.Series(found, dtype=object)

    return F.pandas_udf(ranked, "array<int>")(vector)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """About the ``k`` nearest vectors of every query by inner product in double precision.

    Partitions are learned from a sample of about ``SAMPLE`` vectors, and
    every vector is then filed under its most probable one. A query visits the
    partitions that are most probable for it and ranks all vectors there by
    their exact score. Returns ``query_id, rank, vec_id, score``, ties to
    smaller ids. ``is_query`` is a condition on the column ``id``.

    Zero vectors take no part; see ``usable_vectors`` for nulls, numbers that
    are not finite and repeated ids. Vectors meet others of the same length.
    Lengths other than the most common one are searched completely, and so is
    a table too small to learn from.
    """
    usable = usable_vectors(vectors, id_column, vector_column).filter(F.exists("vector", lambda x: x != 0))
    rows = stored(usable.withColumn("length", F.size("vector")), "vectors")
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    n, length = (usual["count"], usual["length"]) if usual else (0, 0)
    common = F.col("length") == length
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1.0, SAMPLE / max(1, n)) * (1 << 20))
    sample = rows.filter(common & chosen).orderBy("id").select("vector").toPandas()

    filed = rows.withColumn("group", -F.col("length"))
    asked, visits, parts = filed.filter(is_query), 1, 1
    if len(sample) >= (k << DEPTH):
        router, visits = learn(matrix(sample["vector"]), DEPTH, k, recall)
        parts = 1 << DEPTH
        ranked = [F.coalesce(_ranked_partitions(router, F.col("vector"), m), F.array(-F.col("length"))) for m in (1, visits)]
        filed = rows.withColumn("group", ranked[0][0])
        asked = rows.filter(is_query).withColumn("group", F.explode(ranked[1]))
    # A partition may hold twice its even share before its blocks are larger than meant.
    size, query_size = CANDIDATE_ROWS * parts // 2 or 1, QUERY_ROWS * parts // (2 * visits) or 1
    total, total_asked = rows.count(), rows.filter(is_query).count()
    blocks, query_blocks = max(1, -(-total // size)), max(1, -(-total_asked // query_size))
    return best_of_blocks(
        asked.withColumn("query_block", block_of(total_asked, query_size)).withColumn("block", all_blocks(blocks)),
        filed.withColumn("block", block_of(total, size)).withColumn("query_block", all_blocks(query_blocks)),
        _search(k),
        "double",
        k,
    )
