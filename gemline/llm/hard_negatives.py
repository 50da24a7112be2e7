"""Hard negatives for contrastive training, found in cover trees.

An anchor's positives are the vectors of its own label with the greatest inner
products. A hard negative has another label and a score that is close to a
positive's, but not so close that its label is in doubt. Vectors are dealt into
trees of bounded size. Every block of anchors meets every tree in a task of its
own, and windows merge what the trees return.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemline.llm.cover_tree import CoverTree
from gemline.llm.stored import stored
from gemline.operators.joins import small_side

#: Vectors in a tree and anchors in a block, on average.
TREE_ROWS, ANCHOR_ROWS = 2048, 8192
#: Anchors that go down a tree together, which bounds a task's memory.
TOGETHER = 512
CELL = ["group", "block", "span"]
_TREE = "group string, block long, spans long, ids array<long>, labels array<string>, vectors array<long>, nodes array<double>"


def _labelled(rows: DataFrame, is_anchor: Column, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id, label, vector, anchor`` of the rows that take part, one for each id."""
    finite = F.forall("given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{label_column}`").cast("string").alias("label"),
        F.col(f"`{vector_column}`").cast("array<double>").alias("given"),
    )
    whole = given.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("given") > 0) & finite).select(
        "id", F.struct("label", F.transform("given", lambda x: F.floor(scale * x)).alias("vector")).alias("row")
    )
    return whole.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*", is_anchor.alias("anchor"))


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    tree = CoverTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()))
    arrays = tree.ids, tree.labels, tree.vectors.ravel(), tree.nodes().ravel()
    return pd.DataFrame([[first["group"], first["block"], first["spans"], *arrays]])


def _dealt(rows: DataFrame, group: Column) -> tuple[DataFrame, DataFrame]:
    """Anchors and trees of each group, both copied so that every block of anchors meets every tree."""
    rows = rows.withColumn("group", group)
    sizes = rows.groupBy("group").agg(
        F.ceil(F.count("*") / TREE_ROWS).alias("blocks"),
        F.greatest(F.ceil(F.count_if("anchor") / ANCHOR_ROWS), F.lit(1)).alias("spans"),
    )
    placed = rows.join(small_side(stored(sizes, "group-sizes")), "group")
    part = F.xxhash64("id")
    trees = placed.withColumn("block", F.pmod(part, "blocks")).groupBy("group", "block").applyInPandas(_tree, _TREE)
    anchors = placed.filter("anchor").withColumn("span", F.pmod(part, "spans"))
    return (
        anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))),
        trees.withColumn("span", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spans") - 1))),
    )


def _searched(anchors: DataFrame, trees: DataFrame, search: Callable[[CoverTree, pd.DataFrame], pd.DataFrame], columns: str) -> DataFrame:
    """What ``search`` finds for the anchors in each tree that they meet."""
    names = [column.split()[0] for column in columns.split(", ")]

    def cell(asked: pd.DataFrame, planted: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(planted):
            return pd.DataFrame(columns=names)
        row = planted.iloc[0]
        tree = CoverTree(row["ids"], row["labels"], row["vectors"].reshape(len(row["ids"]), -1), row["nodes"].reshape(-1, 6))
        found = [search(tree, asked.iloc[start : start + TOGETHER]) for start in range(0, len(asked), TOGETHER)]
        return pd.concat(found)[names]

    return anchors.groupBy(*CELL).cogroup(trees.groupBy(*CELL)).applyInPandas(cell, columns)


def _within_long(score: int) -> int:
    return min(max(score, -(1 << 63)), (1 << 63) - 1)


def _first(found: DataFrame, of: list[str], score: str, item: str, k: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    Components become ``floor(scale * x)``, and a score is the integer inner
    product with the anchor. ``is_anchor`` is a condition on the column ``id``. An
    anchor's ``positives`` are the other rows of its label with the greatest
    scores. Its negatives have another label and a score of at least
    ``window[0]`` and at most ``window[1]`` percent of the positive's; the
    ``negatives`` greatest are returned as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Ties go to smaller ids. There
    are fewer rows where fewer vectors qualify, and none for a negative positive.

    Rows take no part if their id, label or vector is null, or if the vector is
    empty or holds null, NaN or an infinity. If an id is repeated, its greatest
    label and vector count. Vectors only meet others of the same length.
    """
    least, most = window
    rows = stored(_labelled(vectors, is_anchor, scale, id_column, vector_column, label_column), "labelled-vectors")

    def alike(tree: CoverTree, anchors: pd.DataFrame) -> pd.DataFrame:
        ids, all_scores = anchors["id"].to_numpy(), np.iinfo(np.int64)
        windows = np.tile(np.array([all_scores.min, all_scores.max]), (len(ids), 1, 1))
        at, _, found, scores = tree.best_of_all(np.stack(anchors["vector"].to_numpy()), windows, tree.ids != ids[:, None], positives)
        return pd.DataFrame({"anchor_id": ids[at], "positive_id": found, "score": scores})

    def unlike(tree: CoverTree, anchors: pd.DataFrame) -> pd.DataFrame:
        ids = anchors["id"].to_numpy()
        near, scores = np.zeros((2, len(ids), positives), np.int64)
        # Where an anchor has fewer positives, the window is empty.
        windows = np.tile(np.array([1, 0]), (len(ids), positives, 1))
        for i, known in enumerate(anchors["near"]):
            for w, p in enumerate(known):
                near[i, w], scores[i, w] = p["id"], p["score"]
                windows[i, w] = _within_long(-(-least * int(p["score"]) // 100)), _within_long(most * int(p["score"]) // 100)
        labels = pd.factorize(np.concatenate([tree.labels, anchors["label"].to_numpy()]))[0]
        other = labels[: len(tree.labels)] != labels[len(tree.labels) :, None]
        at, w, found, products = tree.best_of_all(np.stack(anchors["vector"].to_numpy()), windows, other, negatives)
        return pd.DataFrame(
            {"anchor_id": ids[at], "positive_id": near[at, w], "negative_id": found, "positive_score": scores[at, w], "negative_score": products}
        )

    size = F.size("vector").cast("string")
    found = _searched(*_dealt(rows, F.concat_ws(":", size, "label")), alike, "anchor_id long, positive_id long, score long")
    near = _first(found, ["anchor_id"], "score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("near")
    )
    anchors, trees = _dealt(rows, size)
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _searched(anchors.join(small_side(stored(near, "positives")), "id"), trees, unlike, columns)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
