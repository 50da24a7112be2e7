"""A cover tree that finds the greatest inner products within score windows.

Vectors get one more component, which lifts them all onto one sphere. A query has
none there, so a smaller angle to it is a greater inner product. The centres of
each level cover their points within a radius that shrinks from level to level, and
that radius bounds the products of all points below.
"""

from __future__ import annotations

import numpy as np

from gemline.llm.vector_blocks import whole_products

#: The cover radius of a level as a part of the one above, and points that are kept together.
SHRINK, LEAF = 0.75, 16
#: What rounding may add to an angle or take from it.
SLACK = 1e-6
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _angles(lifted: np.ndarray, centre: int, points: np.ndarray) -> np.ndarray:
    """Angles between unit vectors, from their distance, which is exact for small ones too."""
    return 2 * np.arcsin(np.minimum(np.linalg.norm(lifted[points] - lifted[centre], axis=1) / 2, 1))


def _stretches(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its stop, after the place of the stretch they belong to."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + starts[owner]


class CoverTree:
    """Whole-numbered vectors with their ids and labels, and nodes that cover stretches of them.

    The arrays of ``stored`` rebuild it without another look at distances.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.floats = vectors.astype(float)
        self.norm = float(np.linalg.norm(self.floats, axis=1).max(initial=0))
        # Place of the centre, covering angle, first point and end, first child and end.
        self.centre, self.start, self.stop, self.first, self.last = nodes[:, [0, 2, 3, 4, 5]].T.astype(int)
        self.reach = nodes[:, 1]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        floats = vectors.astype(float)
        squares = (floats**2).sum(1)
        lifted = np.column_stack([floats, np.sqrt(squares.max() - squares)]) / max(np.sqrt(squares.max()), 1)
        order = np.arange(len(ids))
        nodes = [[0, _angles(lifted, 0, order).max(), 0, len(ids), 0, 0]]
        for node in nodes:
            centre, reach, start, stop, *_ = node
            if stop - start <= LEAF or reach <= SLACK:
                continue
            points = order[start:stop]
            # Centres are taken farthest first, until every point is near one of them.
            near, owner, centres = _angles(lifted, centre, points), np.zeros(len(points), int), [centre]
            while near.max() > SHRINK * reach:
                centres.append(points[near.argmax()])
                angles = _angles(lifted, centres[-1], points)
                owner[angles < near] = len(centres) - 1
                near = np.minimum(near, angles)
            by_owner = np.argsort(owner, kind="stable")
            order[start:stop] = points[by_owner]
            cuts = np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
            radii = np.maximum.reduceat(near[by_owner], cuts[:-1])
            node[4:] = len(nodes), len(nodes) + len(centres)
            nodes.extend([c, r, start + a, start + b, 0, 0] for c, r, a, b in zip(centres, radii, cuts, cuts[1:], strict=False))
        places, table = np.argsort(order), np.array(nodes, float)
        table[:, 0] = places[table[:, 0].astype(int)]
        return cls(ids[order], labels[order], vectors[order], table)

    def nodes(self) -> np.ndarray:
        return np.column_stack([self.centre, self.reach, self.start, self.stop, self.first, self.last]).astype(float)

    def best(self, query: np.ndarray, windows: list[tuple[float, float]], allowed: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` greatest products in each window of scores, ties to smaller ids."""
        whole = [[int(min(max(edge, _LEAST), _MOST)) for edge in window] for window in windows]
        _, places, ids, scores = self.best_of_all(query[None], np.array([whole], np.int64), allowed[None], k)
        return [(ids[places == w], scores[places == w]) for w in range(len(windows))]

    def best_of_all(self, queries: np.ndarray, windows: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """:meth:`best` for many queries: the places of query and window, id and score of all that is found.

        ``windows`` has the least and the greatest score of each window of each query, and
        ``allowed`` the points that each may find. All queries go down the tree
        together, level by level. Nodes that can hold nothing better than the
        centres seen so far are skipped, and points are scored exactly.
        """
        floats = queries.astype(float)
        scale = self.norm * np.linalg.norm(floats, axis=1)[:, None]
        exact, slack = scale.max(initial=0) < 1 << 52, 1 + 1e-9 * scale
        scores, seen = np.zeros(allowed.shape, np.int64), np.zeros(allowed.shape, bool)
        low, high = windows[:, :, 0].copy(), windows[:, :, 1]

        best = np.full((*low.shape, k), _LEAST)

        def score(points: np.ndarray, reached: np.ndarray) -> np.ndarray:
            if exact:
                found = (floats @ self.floats[points].T).astype(np.int64)
            else:
                found = np.array([whole_products(self.vectors[points], query) for query in queries]).reshape(reached.shape)
            # A centre comes up again further down, but counts once.
            new = reached & allowed[:, points] & ~seen[:, points]
            scores[:, points] = found
            seen[:, points] |= reached
            for w in range(low.shape[1]):
                inside = new & (found >= low[:, w, None]) & (found <= high[:, w, None])
                known = np.hstack([best[:, w], np.where(inside, found, _LEAST)])
                best[:, w] = np.partition(known, -k, axis=1)[:, -k:]
                low[:, w] = np.maximum(low[:, w], best[:, w].min(1))
            return found

        def useful(least: np.ndarray, most: np.ndarray, reached: np.ndarray) -> np.ndarray:
            hit = np.zeros(reached.shape, bool)
            for w in range(low.shape[1]):
                hit |= (most >= low[:, w, None]) & (least <= high[:, w, None]) & (low[:, w, None] <= high[:, w, None])
            return hit & reached

        nodes, reached, leaves = np.zeros(1, int), np.ones((len(queries), 1), bool), []
        while len(nodes):
            angles = np.arccos(np.clip(score(self.centre[nodes], reached) / np.maximum(scale, 1), -1, 1))
            reach = self.reach[nodes] + SLACK
            least = scale * np.cos(np.minimum(angles + reach, np.pi)) - slack
            most = scale * np.cos(np.maximum(angles - reach, 0)) + slack
            reached = useful(least, most, reached & (self.stop[nodes] - self.start[nodes] > 1))
            last = self.first[nodes] == self.last[nodes]
            leaves.append((nodes[last], least[:, last], most[:, last], reached[:, last]))
            inner = ~last & reached.any(0)
            above, nodes = _stretches(self.first[nodes[inner]], self.last[nodes[inner]])
            reached = reached[:, inner][:, above]
        for nodes, least, most, reached in leaves:
            reached = useful(least, most, reached)
            some = reached.any(0)
            if some.any():
                above, points = _stretches(self.start[nodes[some]], self.stop[nodes[some]])
                score(points, reached[:, some][:, above])
    
        seen &= allowed
        found = []
        for w in range(low.shape[1]):
            query, point = np.nonzero(seen & (scores >= low[:, w, None]) & (scores <= high[:, w, None]))
            ids, products = self.ids[point], scores[query, point]
            order = np.lexsort((ids, ~products, query))
            query = query[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((query[first], np.full(first.sum(), w), ids[order][first], products[order][first]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))
