"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

:mod:`sprig.llm.repeats` finds the stretches that may repeat and deals them into
shards, equal windows always to one shard.  Each shard's suffix array brings
equal windows together, the common prefixes tell where a group of them ends, and
the earliest of each group stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.repeats import byte_ranges, covered, earliest, judged, keyed, later_windows, ranges_of
from sprig.llm.suffixes import common_prefixes, suffix_array

#: Never part of UTF-8 text, so it can stand between texts.
_STOP = 0xFF


def _first_windows(window: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        least = earliest(zip(*(table[c].to_pylist() for c in ("piece", "key", "tag", "lo")), strict=True), False)
        data = np.frombuffer(b"\xff".join(least), np.uint8)
        sizes = np.array([len(p) + 1 for p in least])
        owner = np.repeat(np.arange(len(sizes)), sizes)[: len(data)]
        offset = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
        docs, doc = np.unique(np.array([(key, places[0][0]) for key, places in least.values()]), axis=0, return_inverse=True)
        lo = np.array([places[0][1] for _, places in least.values()])
        place = (doc.reshape(-1)[owner] << 40) + lo[owner] + offset
        sa = suffix_array(data)
        fresh = common_prefixes(data, sa, _STOP)[sa] < window
        whole = offset[sa] + window < sizes[owner[sa]]
        place[sa[~whole]] = np.iinfo(np.int64).max
        group = np.cumsum(fresh) - 1
        least_place = np.minimum.reduceat(place[sa], np.flatnonzero(fresh))
        first = np.zeros(len(data) + 2, np.int8)
        first[1 + sa[whole & (place[sa] == least_place[group])]] = 1
        edges = np.diff(first)
        start = np.flatnonzero(edges == 1)
        n = np.flatnonzero(edges == -1) - start
        return pa.table({"key": docs[doc.reshape(-1)[owner[start]], 0], "tag": docs[doc.reshape(-1)[owner[start]], 1], "lo": lo[owner[start]] + offset[start], "n": n.astype(np.int32)})

    return run


def _strip(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch["text"].cast(pa.binary()).to_pylist(), ranges_of(batch["ranges"], "lo", "n", "first"), strict=True):
                if len(ranges) == 0:
                    spans.append([])
                    kept.append(text)
                    continue
                again = later_windows(len(text) - window + 1, ranges)
                gone = covered(again, window, len(text))
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()), "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), "kept": pa.array(kept, pa.binary())})

    return run


def remove_repeated_substrings(docs: DataFrame, window: int = 100, gram: int = 32) -> DataFrame:
    """Removes each byte of ``text`` that lies in a string of ``window`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further left in the same one; strings are judged on
    the input, not on what is left.  Returns ``doc_id``, ``n_bytes``, ``spans`` (removed runs, end exclusive) and
    ``kept`` (the other bytes; a cut may fall inside a character, hence binary).  A null text counts as empty and
    a null id comes last.  Of rows with one id but other texts, the smaller checksum comes first; rows that repeat
    whole get equal results.  Other columns are ignored.  ``gram`` is the length of the inner grams that pick the
    candidates, and doesn't change the result.
    """
    told = judged(keyed(docs), byte_ranges(window, gram), lambda text: lambda lo, n: text[lo : lo + n + window - 1], _first_windows(window), 2 * window)
    return told.mapInArrow(_strip(window), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_substring_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of each document: sizes, number of removed runs and a digest."""
    out = remove_repeated_substrings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
