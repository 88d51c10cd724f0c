"""Which stretches of a corpus may occur more than once, found with one small shuffle.

A text is cut into overlapping windows of fixed length (bytes or words).  Every
window is owned by the inner gram with the smallest hash, so equal windows
always have equal owners, wherever they stand.  A window can occur twice only
if its owner's hash does, and only such windows go on to an exact comparison.

Windows with the same owner are consecutive and travel as one range.  A task
keeps one entry per hash for the exchange: where a hash repeats within a batch,
all its ranges are known to repeat at once, and one entry tells the others.  A
passage found in a third of all documents thus costs an entry per batch, not
one per document.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprig.session import ship_package, work_path

#: Bytes that are put through numpy at once; longer texts are cut into overlapping pieces.
PIECE = 1 << 16
#: Pieces that one exact comparison holds, roughly.
SHARD_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
RANGES = "key long, tag long, lo long, n int, gram long"


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the pair that orders documents: ``key`` (the id, null last) and
    ``tag`` (a checksum of the text, which tells rows with one id apart)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("key"), F.crc32(text).alias("tag"))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def gram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` symbols from each position on; the last ``k`` - 1 positions have none."""
    h, size = symbols, 1
    while size < k:
        step = min(size, k - size)
        h = mixed(h[: len(h) - step] * _ODD + h[step:])
        size += step
    return h


def owned_ranges(symbols: np.ndarray, ends: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and owner's hash of each run of windows with one owner.

    ``symbols`` holds texts end to end and ``ends`` the end of the text that each position belongs to.
    """
    if len(symbols) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams, width = gram_hashes(symbols, k), window - k + 1
    places = np.arange(len(grams), dtype=np.uint64)
    least, size = (grams & ~np.uint64(0xFFFFFFFF)) | places, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner[np.arange(len(owner)) + window > ends[: len(owner)]] = -1
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    n = np.diff(np.r_[first, len(owner)])
    inside = owner[first] >= 0
    return first[inside], n[inside], grams[owner[first[inside]]]


def byte_symbols(data: bytes) -> np.ndarray:
    return _SPREAD[np.frombuffer(data, np.uint8)]


def byte_ranges(window: int, k: int) -> Callable:
    """Ranges of byte windows over a list of texts: (text's index, first start, number of starts, hash)."""

    def find(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        def flush(part: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
            sizes = np.array([len(x[2]) for x in part])
            ends = np.cumsum(sizes)
            lo, n, gram = owned_ranges(byte_symbols(b"".join(x[2] for x in part)), np.repeat(ends, sizes), window, k)
            at = np.searchsorted(ends, lo, side="right")
            base = np.array([x[1] for x in part]) - (ends - sizes)
            return np.array([x[0] for x in part])[at], lo + base[at], n, gram

        part, held = [], 0
        for i, text in enumerate(texts):
            for start in range(0, max(1, len(text) - window + 1), PIECE):
                piece = text[start : start + PIECE + window - 1]
                part.append((i, start, piece))
                held += len(piece)
                if held >= PIECE:
                    yield flush(part)
                    part, held = [], 0
        if part:
            yield flush(part)

    return find


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word, that is each run of bytes other than ASCII white space."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, (raw != 32) & ((raw < 9) | (raw > 13)), False]))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    place = at - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), _ODD, np.uint64))
    return mixed(np.add.reduceat(_SPREAD[raw[at]] * powers[place], np.cumsum(sizes) - sizes))


def word_ranges(window: int, k: int) -> Callable:
    """Ranges of windows of words over a list of texts, as :func:`byte_ranges` gives them for bytes."""

    def find(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        def flush(part: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
            sizes = np.array([len(x[1]) for x in part])
            ends = np.cumsum(sizes)
            lo, n, gram = owned_ranges(np.concatenate([x[1] for x in part]), np.repeat(ends, sizes), window, k)
            at = np.searchsorted(ends, lo, side="right")
            return np.array([x[0] for x in part])[at], lo - (ends - sizes)[at], n, gram

        part, held = [], 0
        for i, text in enumerate(texts):
            hashes, at = [], 0
            while at < len(text):
                cut = text.find(b" ", at + PIECE)
                cut = len(text) if cut < 0 else cut
                hashes.append(word_hashes(text[at:cut]))
                at = cut
            if hashes:
                part.append((i, np.concatenate(hashes)))
                held += len(part[-1][1])
            if held >= PIECE // 8:
                yield flush(part)
                part, held = [], 0
        if part:
            yield flush(part)

    return find


_FIELDS = {"gram": np.uint64, "key": np.int64, "tag": np.uint32, "lo": np.uint32, "n": np.uint16, "known": np.uint8}


def _packed(buckets: int, find: Callable) -> Callable:
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in _FIELDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            parts = [x for x in find(texts) if len(x[0])]
            if not parts:
                continue
            doc, lo, n, gram = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(gram, kind="stable")
            same = gram[order][1:] == gram[order][:-1]
            known = np.zeros(len(gram), np.uint8)
            known[order] = np.r_[same, False] | np.r_[False, same]
            teller = np.zeros(len(gram), bool)
            teller[order] = np.r_[True, ~same]
            # known ranges go anywhere; one entry of each hash (2: it speaks only for the others) goes to the hash's bucket
            told = np.flatnonzero(teller & (known == 1))
            spread = mixed(gram + lo.astype(np.uint64) * _ODD + doc.astype(np.uint64))
            at = np.r_[np.where(known == 1, spread, gram), gram[told]] % np.uint64(buckets)
            pick = np.r_[np.arange(len(gram)), told]
            known = np.r_[known, np.full(len(told), 2, np.uint8)]
            by = np.argsort(at, kind="stable")
            cuts = np.flatnonzero(np.r_[True, at[by][1:] != at[by][:-1]])
            values = {
                "gram": gram[pick],
                "key": batch["key"].to_numpy(zero_copy_only=False)[doc[pick]],
                "tag": batch["tag"].to_numpy(zero_copy_only=False)[doc[pick]],
                "lo": lo[pick],
                "n": n[pick],
                "known": known,
            }
            groups = np.split(by, cuts[1:])
            yield pa.record_batch([pa.array(at[by[cuts]].astype(np.int32)), *(pa.array([values[f].astype(t)[g].tobytes() for g in groups], pa.binary()) for f, t in _FIELDS.items())], schema=schema)

    return run


def _repeated(table: pa.Table) -> pa.Table:
    x = {f: np.frombuffer(b"".join(table[f].to_pylist()), t) for f, t in _FIELDS.items()}
    asked = np.flatnonzero(x["known"] != 1)
    asked = asked[np.argsort(x["gram"][asked], kind="stable")]
    gram = x["gram"][asked]
    several = np.zeros(len(asked), bool)
    several[1:] = gram[1:] == gram[:-1]
    several[:-1] |= several[1:]
    several &= x["known"][asked] == 0
    found = np.r_[np.flatnonzero(x["known"] == 1), asked[several]]
    return pa.table({"key": x["key"][found], "tag": x["tag"][found].astype(np.int64), "lo": x["lo"][found].astype(np.int64), "n": x["n"][found].astype(np.int32), "gram": x["gram"][found].view(np.int64)})


def repeated_ranges(docs: DataFrame, find: Callable, buckets: int) -> DataFrame:
    """Ranges of windows of ``keyed`` documents whose owner's hash occurs more than once.

    ``find`` maps a list of texts to ranges, as :func:`byte_ranges` does.  ``buckets`` is the number of groups
    that the exchange is dealt into; each is held by one task, so it should grow with the corpus.
    """
    packed = ", ".join(["bucket int", *(f"{name} binary" for name in _FIELDS)])
    return docs.select("text", "key", "tag").mapInArrow(_packed(buckets, find), packed).groupBy("bucket").applyInArrow(_repeated, RANGES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder.  Its plan starts anew there, so loops don't carry their history along."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """:func:`stored`, after which the shuffle files behind ``df`` go.

    Spark deletes those of a plan once the driver has collected its garbage, which may be long after; until then they
    would take as much disk as the corpus.
    """
    spark = df.sparkSession
    out = stored(df, "repeats")
    del df
    for _ in range(3):  # what the first pass finalizes holds more
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)
    return out


def bucket_count(docs: DataFrame, size: int = 24 << 20) -> int:
    """A number of groups that grows with the corpus: one for every ``size`` bytes of text, and at least one for each shuffle partition."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // size))


def ranges_of(column: pa.Array, *fields: str) -> list[np.ndarray]:
    """The structs of a list column as one array of rows for each list (null: no rows)."""
    flat = column.flatten()
    rows = np.stack([flat.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in fields], axis=1)
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.split(rows, np.cumsum(sizes)[:-1])


def earliest(pieces: Iterator[tuple], all_of_document: bool) -> dict[bytes, tuple[int, list[tuple]]]:
    """For each piece the smallest key that has it, with (tag, lo, ...) of its first place there, or of all places."""
    least: dict[bytes, tuple[int, list[tuple]]] = {}
    for piece, key, *at in pieces:
        held = least.get(piece)
        if held is None or key < held[0]:
            least[piece] = (key, [tuple(at)])
        elif key == held[0] and all_of_document:
            held[1].append(tuple(at))
        elif key == held[0]:
            held[1][0] = min(held[1][0], tuple(at))
    return least


def _cut(shards: int, cutter: Callable, all_of_document: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:

            def pieces(batch: pa.RecordBatch = batch) -> Iterator[tuple]:
                for text, key, tag, ranges in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["key"].to_pylist(), batch["tag"].to_pylist(), ranges_of(batch["ranges"], "lo", "n", "gram"), strict=True):
                    cut = cutter(text)
                    for lo, n, gram in ranges.tolist():
                        yield cut(lo, n), key, tag, lo, gram % shards

            rows = [(shard, key, tag, lo, piece) for piece, (key, places) in earliest(pieces(), all_of_document).items() for tag, lo, shard in places]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["shard", "key", "tag", "lo", "piece"])

    return run


def judged(docs: DataFrame, find: Callable, cutter: Callable, settle: Callable, piece_bytes: int, all_of_document: bool = False) -> DataFrame:
    """``keyed`` documents with ``ranges``: the windows that may repeat (``first`` 0) and, of these, first occurrences (1).

    ``cutter`` maps a text to a function that cuts out the piece holding a range of windows.  ``settle`` gets a
    shard of pieces with the place of each piece's earliest occurrence, and returns the ranges of windows that
    occur nowhere earlier.  Equal rows are one document: it is searched once and all of them get its ranges.  Whatever a copy of a piece holds repeats by definition, so copies are dropped before
    the shuffle.  ``piece_bytes`` is a piece's usual size; it sets the number of shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    once = docs
    if not docs.groupBy("key", "tag").count().where("count > 1").isEmpty():
        once = docs.groupBy("key", "tag").agg(F.first("text").alias("text"))
    found = settled(repeated_ranges(once, find, bucket_count(docs)))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.count() * piece_bytes // SHARD_BYTES)
    ranges = found.groupBy("key", "tag").agg(F.collect_list(F.struct("lo", "n", "gram")).alias("ranges"))
    pieces = once.join(ranges, ["key", "tag"]).select("text", "key", "tag", "ranges").mapInArrow(_cut(shards, cutter, all_of_document), "shard int, key long, tag long, lo long, piece binary")
    # stored before they are grouped: the shuffled texts and pieces take more disk than the corpus, and go first
    firsts = settled(pieces.groupBy("shard").applyInArrow(settle, "key long, tag long, lo long, n int"))
    told = found.select("key", "tag", "lo", "n", F.lit(0).alias("first")).unionByName(firsts.withColumn("first", F.lit(1)))
    del pieces, firsts
    told = settled(told.groupBy("key", "tag").agg(F.collect_list(F.struct("lo", "n", "first")).alias("ranges")))
    return docs.join(told, ["key", "tag"], "left").select("doc_id", "text", "ranges")


def within(ranges: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` positions that a range (first, number) holds."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, ranges[:, 0], 1)
    np.add.at(steps, ranges[:, 0] + ranges[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def later_windows(n_windows: int, ranges: np.ndarray) -> np.ndarray:
    """True for each window start that repeats an earlier one: in a range that may repeat (third column 0) and in no range of first occurrences (1)."""
    return within(ranges[ranges[:, 2] == 0], n_windows) & ~within(ranges[ranges[:, 2] == 1], n_windows)


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """True for each position of ``size`` that a window beginning at a flagged start covers."""
    steps = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(starts)
    steps[at] += 1
    steps[at + window] -= 1
    return np.cumsum(steps[:-1]) > 0
