"""Toxicity of documents whose worst words may be disguised.

A disguised word ("1d10t", "i d i o t", "idiooot") is read as the output of a noisy
channel.  Each sign stands for one or more letters, and a Viterbi search picks
the letters that a character model of the whole corpus finds likeliest.  Labelled
documents tell which words and word beginnings speak for toxic text; a document
is scored by those that its own and its restored words have.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.session import checkpoint_root, ship_package

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
#: Log odds from which a word counts as evidence; weaker ones are topics or languages and would add up in long texts.
_TELLING = 3.0
_LETTERS = 28  # word edge, a to z, any other letter
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[0-9@$!|*])(?:[ ._-](?:[^\W_]|[0-9@$!|*])){3,}(?![^\s.,;:!?])")
_DRAWN = re.compile(r"([^\W\d_])\1\1")
#: Letters with one or two signs behind them that may be letters too.
_SIGNED = re.compile(r"[^\W\d_]+[$+@€]{1,2}")
#: Longer strings are no masked words; they keep their likeliest reading only, which is not remembered.
_WORD = 40
#: Cost of a new word among letters that stand apart: most such runs are one or two words.
_BREAK = 2.0
_EDGES = ".,;:?\"'()[]<>&%#=-_/~"


def _code(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


class Restorer:
    """Restores disguised words under a model of letter triples (costs by code, ``model[a, b, c]``)."""

    def __init__(self, model: np.ndarray) -> None:
        self.cost = model.tolist()
        self.known: dict[str, str] = {}

    def word(self, word: str, spaced: bool = False) -> str:
        if len(word) > _WORD:
            return self._search(word, spaced)
        if (word, spaced) not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[word, spaced] = self._search(word, spaced)
        return self.known[word, spaced]

    def _search(self, word: str, spaced: bool) -> str:
        """The cheapest letters for a word; runs of three and more letters shrink to one or two.

        If the letters stood apart (``spaced``), a new word may begin at any of them.
        """
        lattice: list[list[str]] = []
        for m in re.finditer(r"(.)\1*", word):
            char, size = m[1], len(m[0])
            options = [char] if char.isalpha() else list(SIGNS.get(char, ""))
            if not options:
                continue
            if size > 2:
                lattice.append(options + [2 * o for o in options])
            else:
                lattice += [options] * size
        if spaced:
            lattice[1:] = [options + [f" {o}" for o in options] for options in lattice[1:]]
        # each path keeps its last letters and the path before them
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in [*lattice, [" "]]:
            fresh: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, before) in paths.items():
                for option in options:
                    x, y, total = a, b, cost + _BREAK * (len(option) > 1 and option[0] == " ")
                    for char in option:
                        total += self.cost[x][y][_code(char)]
                        x, y = y, _code(char)
                    if (x, y) not in fresh or total < fresh[x, y][0]:
                        fresh[x, y] = (total, (option, before))
            paths = fresh
        path, letters = min(paths.values(), key=lambda path: path[0])[1], []
        while path:
            option, path = path
            letters.append(option)
        return "".join(reversed(letters)).strip()

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, with disguised ones restored.

        Where a disguise is open to several readings, all count: signs at a word's end as letters and as punctuation,
        each vowel for one or two masked letters, letters that stand apart as one word and as several.
        """
        text = text.lower()
        found, odd = set(), set()
        for word in set(text.split()):
            if _DRAWN.search(word):
                odd.add(word.strip(_EDGES))
            if word.isalpha():
                found.add(word)
                continue
            core = word.strip(_EDGES)
            if _SIGNED.fullmatch(core):
                odd.add(core)
            core = core if core.isalpha() else re.sub(r"([^\w\s])\1*$", "", core)
            if core.isalpha():
                found.add(core)
            elif any(c.isalpha() for c in core):
                found.update(x for x in re.split(r"[\W\d_]+", core) if x)
                odd.add(core)
        for word in [w for w in odd if len(w) <= _WORD and 0 < w.count("*") < 3]:
            first, *rest = word.split("*")
            odd.update(first + "".join(map("".join, zip(vowels, rest, strict=True))) for vowels in product(SIGNS["*"], repeat=len(rest)))
        found.update(self.word(w) for w in odd)
        for m in _SPACED.finditer(text):
            run = re.sub(r"[ ._-]", "", m[0])
            found.add(self.word(run))
            found.update(self.word(run, True).split())
        return found


def features(words: set[str]) -> set[str]:
    """Words as they are, and beginnings of four and five letters."""
    return words | {w[:4] + "~" for w in words if len(w) > 4} | {w[:5] + "~" for w in words if len(w) > 5}


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_LETTERS**3, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            codes = _CODES[np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8)]
            total += np.bincount((codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:], minlength=len(total)) if len(codes) > 50_000 else 0
            if len(codes) <= 50_000:
                np.add.at(total, (codes[:-2] * _LETTERS + codes[1:-1]) * _LETTERS + codes[2:], 1)
    seen = np.flatnonzero(total)
    yield pa.record_batch({"triple": seen.astype(np.int32), "n": total[seen]})


def letter_model(docs: DataFrame) -> np.ndarray:
    """Costs of each letter after two others, from the texts of all documents.  The counts are at most 28^3 numbers for a task."""
    rows = docs.where("text is not null").select("text").mapInArrow(_triples, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_LETTERS**3, 0.01)
    for row in rows:
        counts[row.triple] += row.n
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def _counted(restorer: Callable[[], Restorer], only: frozenset[str] | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer()
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                counts.update(features(restore.words(text)) if only is None else features(restore.words(text)) & only)
            yield pa.record_batch({"feature": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    return run


def _scored(restorer: Callable[[], Restorer], weights: Callable[[], dict[str, float]], base: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, table = restorer(), weights()
        for batch in batches:
            sums = [base + sum(table[f] for f in features(restore.words(text)) & table.keys()) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], pa.float64())], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, least: int = 4) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each document, judged by ``text`` alone.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows don't count).  Evidence is fitted on up to ``fit_rows`` labelled
    documents, picked by a hash of their ids; a word or beginning counts if ``least`` toxic ones or more have it, and more than chance
    would bring.  The character model covers all documents.  A null text counts as empty.  Without toxic labels no
    document is toxic.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    held = spark.sparkContext.broadcast(letter_model(docs))

    def restorer() -> Restorer:
        return Restorer(held.value)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = texts.join(marks, "doc_id").checkpoint()
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = n.get(1, 0), n.get(0, 0)

    def counts(toxic: int, only: frozenset[str] | None, at_least: int) -> dict[str, int]:
        rows = sample.where(F.col("toxic") == toxic).select("text").mapInArrow(_counted(restorer, only), "feature string, n long")
        return {r.feature: r.n for r in rows.groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).collect()}

    toxic = counts(1, None, least) if bad else {}
    clean = counts(0, frozenset(toxic), 1) if toxic else {}
    share, weights = bad / max(1, bad + good), {}
    for feature, t in toxic.items():
        c = clean.get(feature, 0)
        surprise = t * math.log(t / (t + c) / share) + (c * math.log(c / (t + c) / (1 - share)) if c else 0.0)
        weight = math.log((t + 0.5) / (bad + 1) / ((c + 0.5) / (good + 1)))
        if weight > _TELLING and surprise > math.log(len(toxic)) + 1:
            weights[feature] = weight
    table = spark.sparkContext.broadcast(weights)
    # Evidence of saying nothing: how many sampled documents without any such word are toxic.
    silent = sample.select("doc_id", "text").mapInArrow(_scored(restorer, lambda: table.value, 0.0), "doc_id long, score double").where("score = 0.5").join(marks, "doc_id").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    rate = ((silent.bad or 0) + 0.05) / (silent.n + 1)
    return texts.mapInArrow(_scored(restorer, lambda: table.value, math.log(min(rate, 0.3) / (1 - min(rate, 0.3)))), "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.7 on.

    Rows whose crc32(doc_id) mod 3 is 1 are held out: their labels are not used.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
