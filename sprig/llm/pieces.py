"""Token ids of a SentencePiece BPE model by merging all words at once, and their text again.

A text is cut into words, which no piece of the model spans, and each distinct word is merged once.  All new words lie
in one flat array of symbols.  In a round every segment merges its pairs of least rank from left to right; merged
symbols are closed up, and a segment leaves once no pair of it is a piece.  Segments are the stretches of a word whose
neighbouring characters occur together in some piece, so nothing merges across them.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.session import ship_package

#: Characters merged in one go, and words whose ids a worker keeps at hand.
_CHARACTERS = 1 << 20
_WORDS_KEPT = 500_000
_SPACE = "▁"
#: A symbol for a character that is no piece is this plus its code point.
_RAW = 1 << 20
_NONE = np.iinfo(np.int32).max
_GONE = -1


def _after(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every stretch, one stretch after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return np.repeat(shift, sizes) + np.arange(int(sizes.sum()))


class PieceEncoder:
    """Ids that the ``sentencepiece`` library gives with the BPE model at ``path``, without begin or end ids."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = {self.model.id_to_piece(i): i for i in range(self.model.vocab_size()) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.unknown = self.model.unk_id()
        in_bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = np.array(in_bytes) if self.model.is_byte(in_bytes[0]) else None
        order = {s: r for r, s in enumerate(sorted({self.model.get_score(i) for i in pieces.values()}, reverse=True))}

        def symbol(part: str) -> int | None:
            return pieces.get(part, _RAW + ord(part) if len(part) == 1 else None)

        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 21 | right] = order[self.model.get_score(i)], i
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        #: The last entry stands for a pair that is no piece.
        self.ranks = np.array([*(pairs[k][0] for k in self.keys.tolist()), _NONE], np.int32)
        self.merged = np.array([*(pairs[k][1] for k in self.keys.tolist()), 0], np.int32)
        letters = sorted({c for p in pieces for c in p})
        self.letters = np.array([ord(c) for c in letters], np.int64)
        self.letter_symbols = np.array([symbol(c) for c in letters], np.int64)
        number = {c: n for n, c in enumerate(letters)}
        #: Whether a piece holds the one letter before the other.  Only letters of longer pieces have a row of their own.
        joined = sorted({c for p in pieces if len(p) > 1 for c in p})
        self.row = np.full(len(letters) + 1, len(joined), np.int64)
        self.row[[number[c] for c in joined]] = np.arange(len(joined))
        place = {c: n for n, c in enumerate(joined)}
        self.meet = np.zeros((len(joined) + 1, len(joined) + 1), bool)
        for p in pieces:
            for a, b in zip(p, p[1:]):
                self.meet[place[a], place[b]] = True
        #: Places of the pairs of two single letters.
        left, right = np.meshgrid(*[np.array([symbol(c) for c in joined], np.int64)] * 2, indexing="ij")
        self.letter_pairs = self._pair(left.ravel(), right.ravel()).reshape(left.shape)
        #: Words begin at a space mark after another character unless a piece spans such a place.
        spans = any(b == _SPACE != a for p in pieces for a, b in zip(p, p[1:]))
        self.split = re.compile("(?s).+" if spans else f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+").findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs among ``keys``; the last place for pairs that are no piece."""
        key = left << 21 | right
        at = np.searchsorted(self.keys, key)
        return np.where(np.append(self.keys, -1)[at] == key, at, len(self.keys))

    def _in_order(self, symbols: list[int]) -> list[int]:
        """One segment merged pair by pair: least rank first, then the leftmost."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(*places: tuple[int, int]) -> None:
            for a, b in places:
                if a >= 0 and b >= 0 and (found := self.pairs.get(symbols[a] << 21 | symbols[b])):
                    heapq.heappush(queue, (found[0], a, symbols[a], symbols[b], found[1]))

        offer(*((i, i + 1) for i in range(len(symbols) - 1)))
        while queue:
            _, a, left, right, new = heapq.heappop(queue)
            b = after[a]
            if symbols[a] != left or b < 0 or symbols[b] != right:
                continue
            symbols[a], symbols[b], after[a] = new, _GONE, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer((before[a], a), (a, after[a]))
        return symbols

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letter = np.searchsorted(self.letters, codes)
        known = np.append(self.letters, -1)[letter] == codes
        letter[~known] = len(self.letters)
        out = np.where(known, np.append(self.letter_symbols, 0)[letter], _RAW + codes)
        row = self.row[letter]
        joins = np.append(self.meet[row[:-1], row[1:]], False)
        joins[np.cumsum(sizes) - 1] = False
        segment = np.cumsum(np.append(0, ~joins[:-1]))
        first = np.append(np.flatnonzero(np.diff(segment, prepend=-1)), len(codes))
        last, several = np.full(segment[-1] + 1, -1, np.int32), np.zeros(segment[-1] + 1, bool)
        chars, disordered = out.copy(), []

        at = np.flatnonzero(joins | np.append(False, joins[:-1]))
        symbol, seg = out[at], segment[at]
        pair = np.full(len(at), len(self.keys))
        inner = np.flatnonzero(joins[at])
        pair[inner] = self.letter_pairs[row[at[inner]], row[at[inner] + 1]]
        while len(at):
            rank = self.ranks[pair]
            starts = np.flatnonzero(np.diff(seg, prepend=-1))
            least, here = np.minimum.reduceat(rank, starts), seg[starts]
            # merging several pairs at once is right unless it made a pair that should have come before the later ones
            wrong = several[here] & (least <= last[here])
            disordered += here[wrong].tolist()
            least[wrong] = _NONE
            live = np.repeat(least, np.diff(np.append(starts, len(at))))
            chosen = np.flatnonzero((rank == live) & (live < _NONE))
            # of neighbouring pairs, which share a symbol, every second one merges
            fresh = np.diff(chosen, prepend=-2) != 1
            chosen = chosen[(chosen - chosen[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            last[here] = least
            several[here] = np.bincount(np.searchsorted(starts, chosen, "right") - 1, minlength=len(starts)) > 1
            symbol[chosen] = self.merged[pair[chosen]]
            out[at[chosen]], out[at[chosen + 1]] = symbol[chosen], _GONE
            keep = live < _NONE
            keep[chosen + 1] = False
            changed = np.zeros(len(at), bool)
            changed[chosen] = True
            at, symbol, seg, pair, changed = at[keep], symbol[keep], seg[keep], pair[keep], changed[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            inside = again + 1 < len(at)
            inside[inside] = seg[again[inside]] == seg[again[inside] + 1]
            pair[again] = len(self.keys)
            pair[again[inside]] = self._pair(symbol[again[inside]], symbol[again[inside] + 1])
        for s in disordered:
            out[first[s] : first[s + 1]] = self._in_order(chars[first[s] : first[s + 1]].tolist())
        return self._ids(out, np.repeat(np.arange(len(words)), sizes), len(words))

    def _ids(self, out: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols to ids: a character that is no piece becomes its bytes, or the unknown id if the model has no bytes."""
        word, out = word[out != _GONE], out[out != _GONE]
        raw = np.flatnonzero(out >= _RAW)
        if len(raw) and self.bytes is None:
            out[raw] = self.unknown
            repeated = raw[1:][(np.diff(raw) == 1) & (word[raw[1:]] == word[raw[:-1]])]
            word, out = np.delete(word, repeated), np.delete(out, repeated)
        elif len(raw):
            found = [chr(c - _RAW).encode() for c in out[raw].tolist()]
            n = np.ones(len(out), np.int64)
            n[raw] = [len(b) for b in found]
            is_raw = np.repeat(out >= _RAW, n)
            out, word = np.repeat(out, n), np.repeat(word, n)
            out[is_raw] = self.bytes[np.frombuffer(b"".join(found), np.uint8)]
        return out.astype(np.int32), np.bincount(word, minlength=n_words)

    def _learn(self, new: list[str]) -> None:
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        cuts = [0, *np.flatnonzero(np.diff(ends // _CHARACTERS)) + 1, len(new)]
        for a, b in zip(cuts, cuts[1:]):
            ids, sizes = self._merge(new[a:b])
            self.known.update(zip(new[a:b], range(len(self.starts), len(self.starts) + b - a)))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        words = [self.split(self.model.normalize(text)) if text else [] for text in texts]
        if len(self.known) > _WORDS_KEPT:
            self._forget()
        if new := list(set().union(*words) - self.known.keys()):
            self._learn(new)
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return self.ids[_after(self.starts[at], sizes)], np.diff(ends)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``_CHARACTERS`` in all; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > _CHARACTERS:
            yield start, i
            start, held = i, 0
        held += len(text)
    if texts:
        yield start, len(texts)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text of each row, with the SentencePiece BPE model file ``model``.

    A null or empty text has no ids and decodes to an empty text.  Equal rows and rows without an id each keep their
    row, other columns are left out, and an empty table gives an empty one.  Texts of any length are encoded whole.
    ``model`` must be readable on every executor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            keys, texts = batch["doc_id"], batch["text"].to_pylist()
            for a, b in _slices(texts):
                ids, sizes = encoder.encode(texts[a:b])
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                decoded = [encoder.model.decode(ids[i:j].tolist()) for i, j in zip(ends, ends[1:])]
                yield pa.record_batch({"doc_id": keys[a:b], "ids": pa.ListArray.from_arrays(ends, ids), "decoded": pa.array(decoded, pa.string())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of the text they decode to.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
