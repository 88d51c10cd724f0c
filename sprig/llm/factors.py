"""Removal of word sequences that an earlier document has, by relative Lempel-Ziv parsing.

:mod:`sprig.llm.repeats` deals the stretches that may repeat into shards, equal
windows of words always to one shard.  A shard takes its documents in ascending
order and writes each as factors, greedily: the longest copy, from the place the
index names, of what earlier documents hold.  A factor of at least one window is
duplicate text.  Where a factor ends, the windows across its end are looked up
too, since they may stand elsewhere in the reference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.repeats import covered, earliest, judged, keyed, later_windows, ranges_of, word_ranges


def unmatched(words: list[bytes], index: dict[tuple, tuple[list[bytes], int]], window: int) -> list[int]:
    """Starts of the windows of ``words`` that no factor from the indexed texts covers."""
    at, left = 0, []
    while at + window <= len(words):
        source = index.get(tuple(words[at : at + window]))
        if source is None:
            left.append(at)
            at += 1
            continue
        text, place = source
        size = window
        while at + size < len(words) and place + size < len(text) and words[at + size] == text[place + size]:
            size += 1
        at += size - window + 1
    return left


def _new_windows(window: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        pieces = earliest(zip(*(table[c].to_pylist() for c in ("piece", "key", "tag", "lo")), strict=True), True)
        index: dict[tuple, tuple[list[bytes], int]] = {}
        rows = []
        for key, group in groupby(sorted(pieces.items(), key=lambda x: x[1][0]), key=lambda x: x[1][0]):
            texts = []
            for piece, (_, places) in group:
                words = piece.split(b" ")
                new = unmatched(words, index, window)
                texts.append((words, new))
                rows += [(key, tag, lo + at, 1) for tag, lo in places for at in new]
            for words, new in texts:  # only now: a document isn't its own reference
                for at in new:
                    index.setdefault(tuple(words[at : at + window]), (words, at))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()), strict=True)], names=["key", "tag", "lo", "n"])

    return run


def _strip(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, ranges in zip(batch["text"].cast(pa.binary()).to_pylist(), ranges_of(batch["ranges"], "lo", "n", "first"), strict=True):
                words = text.split()
                sizes.append(len(words))
                gone = covered(later_windows(len(words) - window + 1, ranges), window, len(words)) if len(ranges) else np.zeros(len(words), bool)
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if len(edges) else b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def _word_cutter(window: int) -> Callable:
    def cutter(text: bytes) -> Callable:
        words = text.split()
        return lambda lo, n: b" ".join(words[lo : lo + n + window - 1])

    return cutter


def remove_repeated_passages(docs: DataFrame, window: int = 13, gram: int = 6) -> DataFrame:
    """Removes each word of ``text`` that lies in a run of ``window`` words which a document with a smaller ``doc_id`` has too.

    Words are runs of characters other than ASCII white space, compared as they are; windows are judged on the
    input, not on what is left.  Returns ``doc_id``, ``n_words``, ``spans`` (removed runs of words, end exclusive)
    and ``kept`` (the other words, joined by one space).  A null text has no words, a null id comes last, and
    rows with one id never take from one another.  Other columns are ignored.  ``gram`` is the number of words
    that pick the candidates, and doesn't change the result.
    """
    told = judged(keyed(docs), word_ranges(window, gram), _word_cutter(window), _new_windows(window), 8 * window, all_of_document=True)
    return told.mapInArrow(_strip(window), "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept string")


def repeated_passage_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 13-word passages leaves of each document: sizes and a digest."""
    out = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
