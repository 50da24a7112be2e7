"""Learned partitions of vectors: a balanced cut of a neighbour graph and a classifier for it."""

from __future__ import annotations

import numpy as np

#: Neighbours of a vector in the graph, and passes that improve its cut.
NEIGHBOURS, PASSES = 10, 12
#: A partition may hold so many times its even share of the sample.
ROOM = 1.1
HIDDEN, EPOCHS, BATCH = 128, 30, 256


def _nearest(asked: np.ndarray, vectors: np.ndarray, k: int, skip_self: bool) -> np.ndarray:
    found = []
    for start in range(0, len(asked), 1024):
        scores = asked[start : start + 1024] @ vectors.T
        if skip_self:
            rows = np.arange(len(scores))
            scores[rows, start + rows] = -np.inf
        found.append(np.argpartition(-scores, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _halves(vectors: np.ndarray, rows: np.ndarray, depth: int) -> list[np.ndarray]:
    """Splits rows at the median of their main direction, ``depth`` times."""
    if not depth:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = rows[np.argsort(centred @ direction, kind="stable")]
    half = len(order) // 2
    return _halves(vectors, order[:half], depth - 1) + _halves(vectors, order[half:], depth - 1)


def _balanced_cut(vectors: np.ndarray, near: np.ndarray, depth: int) -> np.ndarray:
    """Partition of each vector, with few graph edges between partitions of like size.

    Starts from median splits. Then vectors move to the partition that most of
    their neighbours are in, those that gain most first, as long as it has room.
    """
    parts, label = 1 << depth, np.empty(len(vectors), int)
    for part, rows in enumerate(_halves(vectors, np.arange(len(vectors)), depth)):
        label[rows] = part
    room = int(ROOM * len(vectors) / parts) + 1
    sizes = np.bincount(label, minlength=parts)
    source, target = np.repeat(np.arange(len(vectors)), near.shape[1]), near.ravel()
    for _ in range(PASSES):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (source, label[target]), 1)
        np.add.at(votes, (target, label[source]), 1)
        best = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(vectors)), label]
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[row]] < room:
                sizes[label[row]] -= 1
                sizes[best[row]] += 1
                label[row] = best[row]
    return label


class Router:
    """A network with one hidden layer that ranks the partitions in which a vector's neighbours are."""

    def __init__(self, vectors: np.ndarray, wanted: np.ndarray, seed: int = 7) -> None:
        random, size = np.random.default_rng(seed), vectors.shape[1]
        self.scale = 1 / (np.sqrt((vectors**2).mean()) + 1e-12)
        self.layers = [
            random.normal(0, size**-0.5, (size, HIDDEN)),
            np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, (HIDDEN, wanted.shape[1])),
            np.zeros(wanted.shape[1]),
        ]
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(vectors)), max(1, len(vectors) // BATCH)):
                step += 1
                hidden, chances = self._forward(vectors[rows])
                off = (chances - wanted[rows]) / len(rows)
                back = (off @ self.layers[2].T) * (1 - hidden**2)
                slopes = [(vectors[rows] * self.scale).T @ back, back.sum(0), hidden.T @ off, off.sum(0)]
                for k, slope in enumerate(slopes):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                    even = np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8
                    self.layers[k] = self.layers[k] - 3e-3 * means[k] / (1 - 0.9**step) / even

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(vectors * self.scale @ self.layers[0] + self.layers[1])
        scores = hidden @ self.layers[2] + self.layers[3]
        chances = np.exp(scores - scores.max(1, keepdims=True))
        return hidden, chances / chances.sum(1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-self._forward(vectors)[1], axis=1, kind="stable")


def learn(sample: np.ndarray, depth: int, k: int, recall: float) -> tuple[Router, int]:
    """A router for ``2 ** depth`` partitions and how many of them a query has to visit.

    One vector in ten is held back to ask for its ``k`` nearest; the number of
    visits is the least that finds the share ``recall`` of them.
    """
    held = np.arange(len(sample)) % 10 == 9
    known, asked = sample[~held], sample[held]
    near = _nearest(known, known, min(NEIGHBOURS, len(known) - 1), skip_self=True)
    label = _balanced_cut(known, near, depth)
    wanted = np.zeros((len(known), 1 << depth))
    np.add.at(wanted, (np.arange(len(known))[:, None], label[near]), 1)
    wanted[np.arange(len(known)), label] += 1
    router = Router(known, wanted / wanted.sum(1, keepdims=True))
    homes = router.ranked(known)[:, 0]
    visits = np.argsort(router.ranked(asked), axis=1)
    turns = np.take_along_axis(visits, homes[_nearest(asked, known, k, skip_self=False)], axis=1)
    return router, int(np.quantile(turns, recall, method="higher")) + 1
