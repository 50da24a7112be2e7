"""Exact top-k search by inner product with vector-approximation files.

Every block of vectors is stored with an approximation: per component, the
number of a quantised cell in one byte. A query first scans the cells, which
bound every score from both sides. It then reads exact vectors in the order of
their bounds until no bound can reach the k-th best score any more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.stored import stored
from gemline.llm.vector_blocks import (
    CANDIDATE_ROWS,
    QUERY_ROWS,
    all_blocks,
    best_of_blocks,
    block_of,
    matrix,
    usable_vectors,
    whole_products,
)

#: Cells in each component of an approximation, and exact vectors that are read at a time.
CELLS, STEP = 64, 64


def _approximation(block: pd.DataFrame) -> pd.DataFrame:
    """Packs a block: ids, exact vectors, cells, and the lowest value and width of the cells."""
    exact = matrix(block["vector"]).astype(np.int64)
    low, high = exact.min(0).astype(float), exact.max(0).astype(float)
    width = np.maximum(np.ceil((high - low + 1) / CELLS), 1)
    cells = np.minimum((exact - low) // width, CELLS - 1).astype(np.uint8)
    first = block.iloc[0]
    packed = (block["id"].to_numpy(np.int64), exact, cells, np.stack([low, width]))
    return pd.DataFrame([[first["group"], first["block"], *(part.tobytes() for part in packed)]])


def _search(k: int):
    def search(queries: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(packed):
            asked, block = matrix(queries["vector"]).astype(np.int64), packed.iloc[0]
            size = asked.shape[1]
            ids = np.frombuffer(block["ids"], np.int64)
            exact = np.frombuffer(block["exact"], np.int64).reshape(-1, size)
            low, width = np.frombuffer(block["grid"]).reshape(2, size)
            middles = np.frombuffer(block["cells"], np.uint8).reshape(-1, size) * width + (low + (width - 1) / 2)
            about = asked.astype(float) @ middles.T
            # Half a cell in every component, and what doubles may round away.
            reach = np.abs(asked.astype(float)) @ ((width - 1) / 2) + 1e-9 * np.abs(about).max(1) + 1e-6
            for query_id, query, middle, slack in zip(queries["id"], asked, about, reach, strict=True):
                middle[ids == query_id] = -np.inf
                sure = np.partition(middle, -k)[-k] - slack if len(ids) > k else -np.inf
                left = np.flatnonzero((middle + slack >= sure) & (middle > -np.inf))
                left = left[np.argsort(-middle[left])]
                scores = np.empty(0, np.int64)
                for start in range(0, len(left), STEP):
                    if start >= k and np.partition(scores, -k)[-k] > middle[left[start]] + slack:
                        break
                    scores = np.append(scores, whole_products(exact[left[start : start + STEP]], query))
                near = ids[left[: len(scores)]]
                best = np.lexsort((near, ~scores))[:k]
                found.append((np.full(len(best), query_id), near[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` greatest integer inner products of every query with all other vectors.

    Components become ``floor(scale * x)``. ``is_query`` is a condition on the
    column ``id``. Returns ``query_id, rank, vec_id, score``, ranks from 1,
    ties to smaller ids, and fewer rows where there are fewer candidates.
    Vectors only meet others of the same length. See ``usable_vectors`` for
    nulls, numbers that are not finite and repeated ids.
    """
    whole = F.transform("vector", lambda x: F.floor(scale * x))
    rows = stored(usable_vectors(vectors, id_column, vector_column).select("id", whole.alias("vector")), "whole-vectors")
    rows = rows.withColumn("group", F.size("vector"))
    asked = rows.filter(is_query)
    n, n_asked = rows.count(), asked.count()
    blocks, query_blocks = max(1, -(-n // CANDIDATE_ROWS)), max(1, -(-n_asked // QUERY_ROWS))
    file = (
        rows.withColumn("block", block_of(n, CANDIDATE_ROWS))
        .groupBy("group", "block")
        .applyInPandas(_approximation, "group int, block int, ids binary, exact binary, cells binary, grid binary")
    )
    return best_of_blocks(
        asked.withColumn("query_block", block_of(n_asked, QUERY_ROWS)).withColumn("block", all_blocks(blocks)),
        file.withColumn("query_block", all_blocks(query_blocks)),
        _search(k),
        "long",
        k,
    )
