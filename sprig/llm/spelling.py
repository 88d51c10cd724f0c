"""Spelling variants of the words in a corpus: words one edit apart, and the common form of each.

Two words one edit apart agree in the first or the last half of the shorter one, so words meet only with words of like
length that share a half.  Each such group is a sorted list, the second kind of reversed words.  A stretch of the list
that shares a prefix, as the longest common prefixes (LCPs) of neighbours tell, shares the rows of the edit matrix for
that prefix too: a row holds three numbers, since only lengths one apart count.  All words of a group are compared with
the list at once, a letter at a time, and a stretch is skipped as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.pieces import _after
from sprig.session import ship_package, work_path

#: A run of a document whose checksum this number divides loses one letter: made-up typing errors.
TYPO_EVERY = 199
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Different words that a task counts before it passes counts on, rows of groups it holds, and words it compares at once.
_COUNTED, _ROWS, _ASKING = 300_000, 200_000, 8192
#: More edits than near words have.
_FAR = 2


def _with_typo(word: bytes, start: int, every: int) -> bytes:
    """``word``, without a letter if ``every`` divides its checksum, continued from ``start``.  Words are in Latin-1, a byte for each letter."""
    checksum = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    if checksum % every:
        return word
    at = checksum % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, typo_every: int | None = None) -> DataFrame:
    """``word`` and ``n``: runs of letters from A to Z and U+00C0 to U+00FF, only A to Z lower-cased, and how often each occurs.

    With ``typo_every`` one run in so many loses a letter, by the checksum of ``doc_id`` and run.  Null and empty texts
    hold no word; equal rows count each; other columns are left out.  A null id counts as an empty one.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": [w.decode("latin-1") for w in total], "n": pa.array(total.values(), pa.int64())})

        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                # other characters become question marks, which part words as any sign does
                found = Counter(w for w in text.as_py().encode("latin-1", "replace").translate(_LETTERS).split() if len(w) >= min_length)
                if typo_every:
                    start = zlib.crc32(f"{key}:".encode())
                    for word, n in found.items():
                        total[_with_typo(word, start, typo_every)] += n
                else:
                    total.update(found)
                if len(total) > _COUNTED:
                    yield rows()
                    total.clear()
        yield rows()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), "text").where("text is not null")
    counted = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) & (F.length("word") >= min_length))


def _shared(words: np.ndarray) -> np.ndarray:
    """LCP of each row of letters with the row before it."""
    same = np.zeros(len(words), np.int64)
    same[1:] = np.cumprod(words[1:] == words[:-1], axis=1, dtype=np.int8).sum(axis=1)
    return same


def near_pairs(words: np.ndarray, groups: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (asking, near) of a sorted list that are in one group and exactly one edit apart.

    ``words`` has a row of letters for each word, filled up with zeros, in order of group and word; the words of a group
    differ.  ``asking`` names the rows to compare with all others.
    """
    lcp = np.where(np.diff(groups, prepend=groups[:1] - 1) != 0, -1, _shared(words))
    letters = np.pad(words, ((0, 0), (1, 2)))
    sizes = (words > 0).sum(axis=1)
    # a stretch is named by its number among the starts; all words of a group form one at first
    starts = np.append(np.flatnonzero(lcp < 0), len(lcp))
    query, at = asking, np.searchsorted(starts, asking, "right") - 1
    # row[k]: edits between the first ``depth`` letters of the stretch and the first ``depth + k - 1`` of the asking word
    row = np.tile(np.array([_FAR, 0, 1], np.int8), (len(query), 1))
    found = [(asking[:0], asking[:0])]
    for depth in range(words.shape[1] + 1):
        finer = np.append(np.flatnonzero(lcp <= depth), len(lcp))
        low, high = np.searchsorted(finer, starts[at]), np.searchsorted(finer, starts[at + 1])
        parent = np.repeat(np.arange(len(query)), high - low)
        at = _after(low, high - low)
        starts, query, row = finer, query[parent], row[parent]
        letter = letters[starts[at], depth + 1]
        # the word of the list that ends here has its distance in the row
        beyond = sizes[query] - depth + 1
        hit = np.flatnonzero((letter == 0) & (beyond >= 0) & (beyond <= 2))
        hit = hit[row[hit, beyond[hit]] == 1]
        found.append((query[hit], starts[at[hit]]))
        new = row + (letters[query[:, None], depth + np.arange(3)] != letter[:, None])
        np.minimum(new[:, :2], row[:, 1:] + 1, out=new[:, :2])
        for k in (1, 2):
            np.minimum(new[:, k], new[:, k - 1] + 1, out=new[:, k])
        near = np.flatnonzero((letter > 0) & (new.min(axis=1) < _FAR))
        query, at, row = query[near], at[near], np.minimum(new[near], _FAR).astype(np.int8)
        if not len(near):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def _groups(table: pa.Table) -> np.ndarray:
    """A number for each row that rises where the row's group differs from the one before."""
    columns = [table[c].to_numpy() for c in ("key", "size", "reversed")]
    return np.cumsum(np.append(0, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _links(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words within the groups of ``table``, which holds whole groups in order."""
    groups = _groups(table)
    table = table.filter(pa.array(np.bincount(groups)[groups] > 1))
    groups = _groups(table) if len(table) else groups[:0]
    size, head, backwards = (table[c].to_numpy() for c in ("size", "head", "reversed"))
    for width in np.unique(np.ceil(np.log2(size + 2))):
        rows = np.flatnonzero(np.ceil(np.log2(size + 2)) == width)
        texts = np.array([w.encode("latin-1") for w in table["text"].take(rows).to_pylist()])
        words = texts.view(np.uint8).reshape(len(rows), -1)
        sizes = np.char.str_len(texts)
        for first in range(0, len(rows), _ASKING):
            a, b = near_pairs(words, groups[rows], np.arange(first, min(first + _ASKING, len(rows))))
            # a pair counts in the group of the shorter word's length, and among reversed words only if the first halves differ
            fits = np.minimum(sizes[a], sizes[b]) == size[rows[a]]
            fits &= (head[rows[a]] == head[rows[b]]) != backwards[rows[a]]
            a, b = rows[a[fits]], rows[b[fits]]
            yield pa.record_batch({"word": table["word"].take(a).combine_chunks(), "near": table["word"].take(b).combine_chunks(), "near_n": table["n"].take(b).combine_chunks()})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _ROWS:
            table = pa.Table.from_batches(held)
            last = int(np.searchsorted(groups := _groups(table), groups[-1]))
            yield from _links(table[:last])
            held = table[last:].combine_chunks().to_batches()
    if held:
        yield from _links(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every two of the different words that are one inserted, deleted or replaced letter apart, both ways.

    ``words`` has ``word`` (of letters up to U+00FF) and ``n``.  A word goes to four groups: by its first and by its last
    half, with words as long or a letter longer and with words a letter shorter.  A task holds the groups' words, which
    share half their letters, never texts.
    """
    ship_package(words.sparkSession)
    length, word = F.length("word"), F.col("word")
    places = []
    for less in (0, 1):
        half = F.floor((length - less) / 2).cast("int")
        head = F.xxhash64(F.left(word, half))
        for backwards in (False, True):
            key = F.xxhash64(F.right(word, half)) if backwards else head
            places.append(F.struct(key.alias("key"), (length - less).alias("size"), F.lit(backwards).alias("reversed"), (F.reverse(word) if backwards else word).alias("text"), head.alias("head")))
    placed = words.select("word", "n", F.explode(F.array(*places)).alias("p")).select("p.*", "word", "n")
    group = ["key", "size", "reversed"]
    return placed.repartition(*group).sortWithinPartitions(*group, "text").mapInArrow(_compare, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of a word lead in the end.  Every step reaches twice as far, through a written table."""
    spark, ahead = forms.sparkSession, forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        path = work_path(spark, "word-roots")
        ahead.write.parquet(path)
        roots = spark.read.parquet(path)
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with ``n_near`` near words, its ``form`` and that form's ``form_n``, and its ``root``.

    The form is the near word with the greatest ``n``, the first in code-point order among equals, if it occurs at least
    ``ratio`` times as often as the word; else null.  The root is the last word that forms lead to, or the word itself.
    ``words`` has different words in ``word`` with counts in ``n``; an empty table gives an empty one.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    path = work_path(words.sparkSession, "word-forms")
    words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(path)
    forms = words.sparkSession.read.parquet(path)
    roots = _follow(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Variants among the documents' words of at least six letters and five occurrences, with some typing errors made up."""
    path = work_path(spark, "word-counts")
    count_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), typo_every=TYPO_EVERY).write.parquet(path)
    return group_variants(spark.read.parquet(path))
