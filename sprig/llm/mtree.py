"""An M-tree over integer vectors, searched for the largest inner products.

Vectors get one more component that brings all to the same length, and queries a
zero.  Then the nearest vector is the one with the largest inner product, and the
triangle inequality holds.  A node has a routing vector, a covering radius and
the distance to its parent's routing vector; a page holds a few dozen vectors
with their distances to the routing vector.

A block of queries goes through the tree together, most promising node first.
Stored distances tell which queries need a node, or a page's vector, at all.
"""

from __future__ import annotations

import heapq
from io import BytesIO

import numpy as np

PAGE = 64
_FANOUT = 16


class MTree:
    """``ids`` and ``vectors`` in page order, with the nodes' arrays."""

    def __init__(self, **arrays: np.ndarray) -> None:
        self.arrays = arrays
        self.ids, self.vectors, self.reach = arrays["ids"], arrays["vectors"], arrays["reach"]
        self.routing, self.radius, self.up = arrays["routing"], arrays["radius"], arrays["up"]
        self.children, self.pages, self.length = arrays["children"], arrays["pages"], float(arrays["length"])

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> MTree:
        """A tree over at least one vector, split from the top: members go to the nearest of a few random ones."""
        random = np.random.default_rng(seed)
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        longest = squares.max()
        points = np.c_[vectors, np.sqrt(np.maximum(longest - squares, 0))].astype(np.float64)

        def distances(members: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 * longest - 2 * points[members] @ at.T, 0))

        routing, radius, up, children, pages, order, reach = [], [], [], [], [], [], []
        waiting = [(np.arange(len(ids)), points[0], 0.0)]
        while waiting:
            below = []
            for members, center, above in waiting:
                far = distances(members, center[None])[:, 0]
                routing.append(center)
                radius.append(far.max())
                up.append(above)
                if len(members) <= PAGE:
                    children.append((0, 0))
                    pages.append((len(order), len(order) + len(members)))
                    order += members.tolist()
                    reach += far.tolist()
                    continue
                centers = points[random.choice(members, min(_FANOUT, -(-len(members) // PAGE)), replace=False)]
                nearest = distances(members, centers).argmin(axis=1)
                groups = [members[nearest == c] for c in range(len(centers))]
                if max(map(len, groups)) == len(members):  # all alike
                    groups = np.array_split(members, len(centers))
                full = [(g, c) for g, c in zip(groups, centers, strict=True) if len(g)]
                children.append((-len(below) - 1, len(full)))
                pages.append((0, 0))
                below += [(g, c, float(np.sqrt(max(2 * longest - 2 * c @ center, 0)))) for g, c in full]
            start = len(routing)
            for k in range(start - len(waiting), start):
                if children[k][1]:
                    children[k] = (start - children[k][0] - 1, children[k][1])
            waiting = below
        order = np.array(order)
        return cls(ids=ids[order], vectors=vectors[order], reach=np.array(reach), routing=np.array(routing), radius=np.array(radius), up=np.array(up), children=np.array(children), pages=np.array(pages), length=np.array(longest))

    def to_bytes(self) -> bytes:
        out = BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MTree:
        with np.load(BytesIO(data)) as arrays:
            return cls(**arrays)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the ``k`` largest inner products with vectors of another id than ``own``: scores, ids, and which are filled."""
        n, squares = len(queries), (queries.astype(np.float64) ** 2).sum(axis=1)
        points = np.c_[queries, np.zeros(n)].astype(np.float64)
        whole = squares + self.length
        slack = 1e-7 * whole + 0.5  # scores are whole numbers; this covers rounding
        lowest = np.iinfo(np.int64).min
        scores, ids = np.full((n, k), lowest), np.full((n, k), np.iinfo(np.int64).max)
        filled = np.zeros((n, k), bool)
        floor = np.full(n, -np.inf)

        def distance(who: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(whole[who, None] - 2 * points[who] @ at.T, 0))

        def most(who: np.ndarray, least: np.ndarray) -> np.ndarray:
            """The largest score that a vector at this distance or more can have."""
            least = np.maximum(least, 0)
            return (whole[who].reshape(-1, *[1] * (least.ndim - 1)) - least**2) / 2 + slack[who].reshape(-1, *[1] * (least.ndim - 1))

        everyone = np.arange(n)
        heap = [(0.0, 0, everyone, distance(everyone, self.routing[:1])[:, 0])]
        while heap:
            _, node, who, far = heapq.heappop(heap)
            needed = most(who, far - self.radius[node]) >= floor[who]
            who, far = who[needed], far[needed]
            if not len(who):
                continue
            first, count = self.children[node]
            if count:
                kids = np.arange(first, first + count)
                near = most(who, np.abs(far[:, None] - self.up[kids]) - self.radius[kids]) >= floor[who, None]
                for kid, wanted in zip(kids, near.T, strict=True):
                    if wanted.any():
                        some = who[wanted]
                        away = distance(some, self.routing[kid : kid + 1])[:, 0]
                        heapq.heappush(heap, (-float(most(some, away - self.radius[kid]).max()), int(kid), some, away))
                continue
            start, end = self.pages[node]
            near = (most(who, np.abs(far[:, None] - self.reach[start:end])) >= floor[who, None]).any(axis=0)
            page = start + np.flatnonzero(near)
            if not len(page):
                continue
            if self.length * squares.max() < 2.0**104:  # whole numbers below 2^52 are exact in floating point, which is faster
                exact = (points[who, :-1] @ self.vectors[page].T.astype(np.float64)).astype(np.int64)
            else:
                exact = queries[who] @ self.vectors[page].T
            other = own[who, None] != self.ids[page]
            better = ((exact >= floor[who, None]) & other).any(axis=1)
            who, exact, other = who[better], exact[better], other[better]
            all_scores = np.c_[scores[who], np.where(other, exact, lowest)]
            all_ids = np.c_[ids[who], np.where(other, self.ids[page], np.iinfo(np.int64).max)]
            all_filled = np.c_[filled[who], other]
            best = np.lexsort((all_ids, ~all_scores, ~all_filled), axis=-1)[:, :k]
            scores[who], ids[who], filled[who] = (np.take_along_axis(x, best, axis=1) for x in (all_scores, all_ids, all_filled))
            floor[who] = np.where(filled[who, -1], scores[who, -1], -np.inf)
        return scores, ids, filled
