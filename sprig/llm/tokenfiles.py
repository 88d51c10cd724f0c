"""Token ids of a corpus as compact files, and back.

A file holds blocks of whole documents in ascending ``doc_id`` order.  Within a
block an id is written as its rank by frequency, in one to four bytes with the
lowest first.  The lengths stand apart: a control byte holds those of four ids,
two bits each, so numpy decodes a block by looking control bytes up in a table.

The files are Parquet tables with a row for each block, written and read by
Spark in any storage:

========== ===============================================================
part, seq  the file's place among all files and the block's place in it
first      ids in the file before this block
n_tokens   ids in this block
doc_ids    int64 values; ``has_id`` holds a byte for each, 0 for a null id
sizes      uint32 values: ids of each document
ranked     uint32 values: the block's distinct ids, most frequent first
control    control bytes
data       bytes of the ranks
========== ===============================================================
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.session import ship_package, work_path

#: Ids after which a block ends.
_BLOCK = 1 << 20
_WORDS_KEPT = 1_000_000
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
_BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), *((c, pa.binary()) for c in ("doc_ids", "has_id", "sizes", "ranked", "control", "data"))])


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    size = 1 + (values >> 8 > 0).astype(np.uint8) + (values >> 16 > 0) + (values >> 24 > 0)
    lengths = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    lengths[: len(values)] = size - 1
    control = (lengths.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` wrote."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n].astype(np.int64)
    at = np.cumsum(size) - size
    raw = np.frombuffer(data, np.uint8)
    values = raw[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        values[longer] |= raw[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class Encoder:
    """Texts to ids as little-endian bytes, with the ids of known words at hand where the tokenizer takes words one by one."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        ids = self._plain(["rain falls.", " \nrain ", "falls."])
        self.by_word = ids[0] == ids[1] + ids[2]
        self.last = np.array(sorted(i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")), np.uint32)

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Plain words are encoded as one text and told apart by the ids that end words; others one by one."""
        ended = {w: w[:-1] for w in new if w[-1] in ".," and w[:-1].isalpha()}
        plain = [w for w in {*new.difference(ended), *ended.values()} if w.isalpha() and w not in self.words]
        if plain and len(self.last):
            ids = np.frombuffer(self._plain([" ".join(plain)])[0], "<u4")
            ends = np.flatnonzero(np.isin(ids, self.last)) + 1
            if len(ends) == len(plain):
                raw, at = ids.tobytes(), 0
                for word, end in zip(plain, (4 * ends).tolist(), strict=True):
                    self.words[word] = raw[at:end]
                    at = end
        signs = dict(zip(".,", self._plain([".", ","]), strict=True))
        self.words.update((w, self.words[core] + signs[w[-1]]) for w, core in ended.items() if core in self.words)
        rest = [w for w in new if w not in self.words]
        self.words.update(zip(rest, self._plain(rest), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._plain(texts)
        if len(self.words) > _WORDS_KEPT:
            self.words.clear()
        odd = {i for i, text in enumerate(texts) if re.search("[\x1c-\x1f]", text)}  # white space to Python only
        words = [[] if i in odd else text.split() for i, text in enumerate(texts)]
        if new := set().union(*words) - self.words.keys():
            self._learn(new)
        ids_of = self.words.__getitem__
        return [self._plain([texts[i]])[0] if i in odd else b"".join(map(ids_of, found)) for i, found in enumerate(words)]


def _write_blocks(tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end = Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, seq, first, held = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[bytes] = []
        docs: list[int | None] = []

        def block() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), "<u4")
            counts = np.bincount(values)
            ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            rank = np.zeros(len(counts), np.uint32)
            rank[ranked] = np.arange(len(ranked))
            row = [part, seq, first, len(values), np.array([d or 0 for d in docs], "<i8").tobytes(), bytes(d is not None for d in docs), np.array([len(x) // 4 for x in ids], "<u4").tobytes(), ranked.astype("<u4").tobytes(), *pack(rank[values])]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _BLOCK_SCHEMA, strict=True)], schema=_BLOCK_SCHEMA)

        for batch in batches:
            texts, keys = batch["text"], batch["doc_id"].to_pylist()
            for i in range(0, len(keys), 256):
                ids += [x + end for x in encode(texts.slice(i, 256).to_pylist())]
                docs += keys[i : i + 256]
                held += sum(map(len, ids[len(ids) - len(keys[i : i + 256]) :])) // 4
                if held >= _BLOCK:
                    yield block()
                    seq, first, held = seq + 1, first + held, 0
                    ids.clear()
                    docs.clear()
        if docs:
            yield block()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encodes ``text`` (null: empty) with the tokenizer file at ``tokenizer``, ends each document with ``end_id`` and writes files under ``path``.

    Documents stand in ascending ``doc_id`` order, null ids last and rows with one id by text.  Strings that the
    tokenizer marks as special count as such.  ``path`` must not exist; ``tokenizer`` must be readable on every executor.
    """
    ship_package(docs.sparkSession)
    order = F.col("doc_id").asc_nulls_last()
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(order).sortWithinPartitions(order, "text")
    fields = "part int, seq int, first long, n_tokens long, doc_ids binary, has_id binary, sizes binary, ranked binary, control binary, data binary"
    placed.mapInArrow(_write_blocks(tokenizer, end_id), fields).write.parquet(path)


def _read_blocks(starts: dict[int, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ranked"], "<u4")[unpack(row["control"], row["data"], row["n_tokens"])].tobytes()
                sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                missing = np.frombuffer(row["has_id"], np.uint8) == 0
                cuts = zip((4 * (ends - sizes)).tolist(), (4 * ends).tolist(), strict=True)
                yield pa.record_batch({"doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing), "start": starts[row["part"]] + row["first"] + ends - sizes, "n_tokens": sizes, "ids": pa.array([ids[a:b] for a, b in cuts], pa.binary())})

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit values) of each document."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    starts, total = {}, 0
    for row in sorted(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()):  # one row for each file
        starts[row.part] = total
        total += row.n
    return blocks.mapInArrow(_read_blocks(starts), "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files in the shared folder, reads them back, and lists each document's place, length and checksum.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names; id 1 ends each document.
    """
    path = work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
