"""Hard negatives against a search through all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gemline.llm import hard_negatives as module
from gemline.llm.cover_tree import CoverTree
from gemline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, row int, rank int"


def _made_up(n: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in loose clusters, with copies, and labels that cut through the clusters."""
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(8, 6))[random.integers(8, size=n)] + 0.4 * random.normal(size=(n, 6))).round(2)
    vectors[20:40], vectors[50] = vectors[20], 0
    return vectors, random.integers(3, size=n)


def _expected(vectors: np.ndarray, labels: np.ndarray, step: int) -> set[tuple]:
    whole, ids, found = np.floor(256 * vectors).astype(int), np.arange(len(vectors)), set()
    for anchor in ids[::step]:
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        positives = [p for p in order if labels[p] == labels[anchor] and p != anchor][:5]
        for p in positives:
            near = [n for n in order if labels[n] != labels[anchor] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            found |= {(anchor, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near[:10], 1)}
    return found


@pytest.mark.parametrize("tree_rows", [2048, 60])
def test_negatives_equal_brute_force(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(module, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 7)
    vectors, labels = _made_up()
    n = len(vectors)
    rows = [(i, f"l{labels[i]}", v, 0, 0) for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [math.nan] * 6, [None] * 6, [math.inf] * 6, [9.0, 9.0]]
    rows += [(10 * n + 10 * i, "l1", v, 0, 0) for i, v in enumerate(odd)] + [(None, "l1", [9.0] * 6, 0, 0), (n, None, [9.0] * 6, 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hard_negatives(table, F.col("id") % 10 == 0).collect()}
    assert found == _expected(vectors, labels, 10)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).collect() == []


def test_tree_covers_its_points_and_opens_few_of_them():
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 5)) * 1000
    vectors = (np.repeat(centres, 50, axis=0) + random.normal(size=(2000, 5)) * 10).astype(np.int64)
    tree = CoverTree.build(np.arange(2000), np.zeros(2000), vectors)
    assert sorted(tree.ids) == list(range(2000))
    squares = (tree.floats**2).sum(1)
    lifted = np.column_stack([tree.floats, np.sqrt(squares.max() - squares)]) / tree.norm
    for centre, reach, start, stop in zip(tree.centre, tree.reach, tree.start, tree.stop, strict=True):
        chords = np.linalg.norm(lifted[start:stop] - lifted[centre], axis=1)
        assert (2 * np.arcsin(np.minimum(chords / 2, 1)) <= reach + 1e-6).all()

    scored = []
    floats = tree.floats

    class Counted(np.ndarray):
        def __getitem__(self, key):
            part = np.asarray(self)[key]
            scored.append(len(part))
            return part

    tree.floats = floats.view(Counted)
    query = vectors[77]
    ((ids, scores),) = tree.best(query, [(-np.inf, np.inf)], np.ones(2000, bool), 5)
    best = np.lexsort((np.arange(2000), -(vectors @ query)))[:5]
    assert ids.tolist() == best.tolist() and scores.tolist() == (vectors @ query)[best].tolist()
    assert sum(scored) < 600


def test_many_anchors_go_down_the_tree_together():
    vectors, labels = _made_up()
    whole = np.floor(256 * vectors).astype(np.int64)
    tree = CoverTree.build(np.arange(len(whole)), labels, whole)
    looked_up = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            looked_up.append(key)
            return np.asarray(self)[key]

    tree.floats = tree.floats.view(Counted)
    windows = np.tile(np.array([[-20_000, 90_000], [5_000, 30_000], [1, 0]]), (len(whole), 1, 1))
    at, places, ids, scores = tree.best_of_all(whole, windows, tree.labels != labels[:, None], 3)
    expected = []
    for i, products in enumerate(whole @ whole.T):
        order = np.lexsort((np.arange(len(whole)), -products))
        for w, (least, most) in enumerate(windows[i]):
            fit = [n for n in order if labels[n] != labels[i] and least <= products[n] <= most]
            expected += [(i, w, n, products[n]) for n in fit[:3]]
    assert sorted(zip(at, places, ids, scores, strict=True)) == sorted(expected)
    assert len(looked_up) < 100


def test_products_beyond_doubles_stay_exact():
    vectors = np.array([[1 << 30, 1], [1 << 30, 2], [1 << 30, 3]] * 10, np.int64)
    tree = CoverTree.build(np.arange(30), np.zeros(30), vectors)
    ((ids, scores),) = tree.best(np.array([1 << 30, 1]), [(-np.inf, (1 << 60) + 2)], np.ones(30, bool), 2)
    assert ids.tolist() == [1, 4] and scores.tolist() == [(1 << 60) + 2] * 2
