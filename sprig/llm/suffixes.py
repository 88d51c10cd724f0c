"""Suffix arrays of byte strings by induced sorting, on numpy arrays.

A suffix is S-type if it is smaller than the next one, else L-type; an S-type
suffix after an L-type one is leftmost-smaller.  Once the leftmost-smaller
suffixes are in order, one scan up and one scan down the buckets of first bytes
place all others.  Both scans take a bucket at a time, so numpy does the work.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True for S-type suffixes; the last position is the sentinel."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    smaller = text[differs] < text[differs + 1]
    out = np.repeat(smaller, np.diff(np.r_[-1, differs]))
    return np.r_[out, np.ones(n - len(out), bool)]


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given leftmost-smaller suffixes in order."""
    n, top = len(text), int(text.max()) + 1
    sizes = np.bincount(text, minlength=top)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    sa = np.full(n, -1, np.int64)

    def place(found: np.ndarray, at: np.ndarray, step: int) -> None:
        """Appends suffixes to their buckets, from the front or from the back."""
        chars = text[found]
        order = np.argsort(chars, kind="stable")
        chars, found = chars[order], found[order]
        counts = np.bincount(chars, minlength=top)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        sa[at[chars] + step * rank] = found
        at += step * counts

    seeds_by = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=top))
    seed_heads = np.r_[0, seed_ends[:-1]]
    front = heads.copy()
    for c in np.flatnonzero(sizes):
        done = heads[c]
        while done < front[c]:  # L-type suffixes of this bucket, and those that they bring into it
            got = sa[done : front[c]]
            done = front[c]
            before = got[got > 0] - 1
            place(before[~small[before]], front, 1)
        got = seeds_by[seed_heads[c] : seed_ends[c]]
        before = got[got > 0] - 1
        place(before[~small[before]], front, 1)
    back = ends - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c] - 1
        while done > back[c]:
            got = sa[back[c] + 1 : done + 1][::-1]
            done = back[c]
            before = got[got > 0] - 1
            place(before[small[before]], back, -1)
        got = sa[heads[c] : front[c]][::-1]
        before = got[got > 0] - 1
        place(before[small[before]], back, -1)
    sa[0] = n - 1
    return sa


def _ranked(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Order of the suffixes of a string of names: pairs of names get names of their own until all differ."""
    if len(names) == 0 or names.max() + 1 == len(names):
        return np.argsort(names)
    pairs = names * (len(names) + 1)
    pairs[: len(names) - reach] += names[reach:] + 1
    order = np.argsort(pairs, kind="stable")
    fresh = np.empty(len(names), np.int64)
    fresh[order] = np.cumsum(np.r_[0, np.diff(pairs[order]) != 0])
    return _ranked(fresh, 2 * reach)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``data`` (bytes), in order."""
    text = np.r_[data.astype(np.uint16) + 1, np.uint16(0)]
    small = _types(text)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, left)
    is_left = np.zeros(len(text), bool)
    is_left[left] = True
    subs = order[is_left[order]]  # leftmost-smaller substrings in order; equal ones are neighbours
    size = np.zeros(len(text), np.int64)
    size[left] = np.diff(np.r_[left, len(text) - 1]) + 1
    same = size[subs[1:]] == size[subs[:-1]]
    alive, k = np.flatnonzero(same), 0
    while len(alive):
        equal = text[subs[alive] + k] == text[subs[alive + 1] + k]
        same[alive[~equal]] = False
        k += 1
        alive = alive[equal & (size[subs[alive]] > k)]
    name = np.empty(len(text), np.int64)
    name[subs] = np.cumsum(np.r_[0, ~same])[: len(subs)]
    return _induce(text, small, left[_ranked(name[left])])[1:]


def common_prefixes(data: np.ndarray, sa: np.ndarray, stop: int = -1) -> np.ndarray:
    """For each suffix in text order, the length that it shares with the one before it in ``sa``.

    A byte ``stop`` equals nothing, itself included, so no match runs over it.  Where a suffix and its
    neighbour both continue a matching pair, the length is one less than that pair's; only the others are compared.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    joined = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (data[:-1] == data[before[:-1]]) & (data[:-1] != stop)
    fresh = np.r_[True, ~joined]
    at = np.flatnonzero(fresh)
    length = np.zeros(len(at), np.int64)
    alive = np.flatnonzero(before[at] >= 0)
    while len(alive):
        a, b = at[alive] + length[alive], before[at[alive]] + length[alive]
        inside = np.maximum(a, b) < n
        alive, a, b = alive[inside], a[inside], b[inside]
        alive = alive[(data[a] == data[b]) & (data[a] != stop)]
        length[alive] += 1
    run = np.cumsum(fresh) - 1
    return length[run] - (np.arange(n) - at[run])
