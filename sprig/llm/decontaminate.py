"""Benchmark passages in a corpus, found by the q-gram lemma.

``k`` edits destroy at most ``q`` * ``k`` of the q-grams of a passage, so a near copy
still shares the others, and edits move them by at most ``k`` diagonals.  Shared
q-grams are counted in overlapping bands of diagonals; a region that reaches the
bound is verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.repeats import PIECE, byte_symbols, gram_hashes
from sprig.session import ship_package

#: Characters of benchmark that are held by a task at once.
_BLOCK_CHARS = 4 << 20
_SLOTS = 1 << 22
#: Shared q-grams that are counted at a time.
_PAIRS = 1 << 21


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


@lru_cache(1000)  # repetitive texts give the same window again and again
def align(passage: bytes, text: bytes, spare: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text`` that starts in its first ``spare`` + 1 bytes, and that part's end.

    Exact for up to ``most`` edits; where it takes more, some larger number.
    """
    a, width = np.frombuffer(passage, np.uint8), spare + 2 * most + 1
    b = np.full(len(a) + width, -1, np.int16)  # bytes that equal nothing stand on either side
    b[most : most + len(text)] = np.frombuffer(text, np.uint8)[: len(b) - most]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # row[d]: edits for a[:i] against text that ends at i + d
    for i, char in enumerate(a):
        best = row + (b[i : i + width] != char)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), max(0, min(len(a) + end - most, len(text)))


class Passages:
    """An index of the q-grams of passages, with the edits that each allows."""

    def __init__(self, items: list[tuple[int, str]], q: int, rate: float) -> None:
        kept = [(i, t) for i, t in ((i, plain(t).encode()) for i, t in items) if len(t) >= q]
        self.ids, self.texts, self.q = [i for i, _ in kept], [t for _, t in kept], q
        self.size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((self.size * rate).astype(np.int64), (self.size - q) // q)
        self.bound = self.size - q + 1 - q * self.edits
        grams = [gram_hashes(byte_symbols(t), q) for t in self.texts]
        gram = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.grams & np.uint64(_SLOTS - 1)] = True

    def regions(self, data: bytes) -> list[tuple[int, int, int]]:
        """(passage, first and last start it may have) wherever a band of diagonals reaches the bound."""
        gram = gram_hashes(byte_symbols(data), self.q) if len(data) >= self.q else np.empty(0, np.uint64)
        at = np.flatnonzero(self.slots[gram & np.uint64(_SLOTS - 1)])
        found = np.searchsorted(self.grams, gram[at])
        same = self.grams[np.minimum(found, len(self.grams) - 1)] == gram[at]
        at, found = at[same], found[same]
        n, low, first = self.count[found], len(data) + 1, 0
        ends = np.cumsum(n)
        band, hits = np.empty(0, np.int64), np.empty(0, np.int64)
        regions: list[tuple[int, int, int]] = []
        while first < len(at):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PAIRS)))
            k, grams = n[first:last], found[first:last]
            entry = np.repeat(self.first[grams] - (np.cumsum(k) - k), k) + np.arange(k.sum())
            item, diagonal = self.item[entry], np.repeat(at[first:last], k) - self.place[entry]
            fresh, counts = np.unique((item << 40) + (diagonal + low) // (self.edits[item] + 1), return_counts=True)
            band, home = np.unique(np.r_[band, fresh], return_inverse=True)
            hits = np.bincount(home, np.r_[hits, counts], len(band)).astype(np.int64)
            item = band >> 40
            width, size = self.edits[item] + 1, self.size[item]
            start = (band & ((1 << 40) - 1)) * width - low
            both = hits + np.r_[np.where(np.diff(band) == 1, hits[1:], 0), 0]
            done = start + 2 * width + size <= at[last] if last < len(at) else np.ones(len(band), bool)  # later q-grams are beyond it
            full = done & (both >= self.bound[item])
            regions += zip(item[full].tolist(), start[full].tolist(), (start + 2 * width - 1)[full].tolist(), strict=True)
            band, hits, first = band[~done], hits[~done], last
        return regions

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(index of the text, passage id, start, end, edits) of each near copy; places are bytes of the plain text."""
        part: list[tuple[int, int, bytes]] = []
        held, overlap = 0, int((self.size + 2 * self.edits).max(initial=0)) + 1
        for i, text in enumerate(texts):
            data = plain(text).encode()
            for base in range(0, max(1, len(data)), 16 * PIECE):
                part.append((i, base, data[base : base + 16 * PIECE + overlap]))
                held += len(part[-1][2])
                if held >= PIECE:
                    yield from self._verified(part)
                    part, held = [], 0
        yield from self._verified(part)

    def _verified(self, part: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int, int, int]]:
        sizes = np.array([len(x[2]) + 1 for x in part], np.int64)
        starts = np.cumsum(sizes) - sizes
        best: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for item, first, last in self.regions(b"\xff".join(x[2] for x in part)):
            passage, spare = self.texts[item], int(self.edits[item])
            near = np.searchsorted(starts, [max(0, first), max(0, last)], side="right") - 1
            for at in range(near[0], near[1] + 1):
                i, base, data = part[at]
                begin = max(0, first - int(starts[at]))
                same = data.find(passage, begin, max(0, last - int(starts[at])) + len(passage) + spare)
                if same >= 0:  # nothing to align
                    best.setdefault((i, item), []).append((0, base + same, base + same + len(passage)))
                    continue
                edits, end = align(passage, data[begin : max(0, last - int(starts[at])) + len(passage) + spare], max(0, last - first), spare)
                if edits <= spare:  # from the end back, for the start
                    _, size = align(passage[::-1], data[max(0, begin + end - len(passage) - spare) : begin + end][::-1], 0, edits)
                    best.setdefault((i, item), []).append((edits, base + begin + end - size, base + begin + end))
        for (i, item), spans in best.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(spans):
                if all(end <= a or b <= start for a, b in taken):
                    taken.append((start, end))
                    yield i, self.ids[item], start, end, edits


def _search(passages: Callable[[], Passages]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = passages()
        for batch in batches:
            rows = list(index.find(batch["text"].to_pylist()))
            doc, *rest = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([batch["doc_id"].take(pa.array(doc, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, (pa.int64(), pa.int64(), pa.int64(), pa.int32()), strict=True))], names=["doc_id", "item_id", "start", "end", "edits"])

    return run


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, q: int = 8, rate: float = 0.1) -> DataFrame:
    """Near copies of whole benchmark texts (``item_id``, ``text``) in the ``text`` of documents.

    Texts are compared in lower case with one space for white space.  A copy may differ by edits of up to ``rate`` of
    the item's bytes, and by fewer where an item is so short that the lemma would prove nothing.  Items under ``q``
    bytes are no passages and take no part; null texts match nothing.  Returns ``doc_id``, ``item_id``, ``start`` and
    ``end`` (bytes of the plain text) and ``edits`` for each copy; of copies of one item that overlap, the closest.
    Rows that repeat are reported as often.  A large benchmark is searched for in blocks, each in a pass of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = chars // _BLOCK_CHARS + 1
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()]
        held = spark.sparkContext.broadcast(rows)
        part = texts.mapInArrow(_search(lambda held=held: Passages(held.value, q, rate)), "doc_id long, item_id long, start long, end long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark text, whole and with at most a tenth of its characters changed."""
    return find_benchmark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
