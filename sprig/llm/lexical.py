"""Ranked search for words, with documents grouped by length.

A document's score depends on its length only through its normaliser ``m``, a small integer.  The index puts documents
of equal ``m`` into one stratum and lists, for each term and stratum, the documents by how often the term occurs (tf).
What a term adds to a score is then computed once for each tf, and its greatest value bounds the whole stratum.  A
search visits the strata with the highest bounds first and ends where no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.pieces import _after
from sprig.session import ship_package, work_path

#: Letters and digits of UTF-8 text: only A to Z are lower-cased, other ASCII characters part terms, the rest belongs to them.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of queries that are searched for in one pass, and postings that a task indexes at once.
_QUERY_BYTES, _POSTINGS = 8 << 20, 2_000_000
#: Strata in the first visit; every further visit takes twice as many.
_FIRST_STRATA = 8


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


def _count_terms(numbers: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, tfs = [], [0], [], []
            for text in batch["text"].cast(pa.binary()):
                found = terms_of(text.as_py())
                sizes.append(len(found))
                for term, n in Counter(found).items():
                    if (number := numbers.get(term)) is not None:
                        terms.append(number)
                        tfs.append(n)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, tfs)]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "tfs"])

    return run


class Best:
    """The ``k`` best documents so far: highest score, then smallest id, then no id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.ids, self.missing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        if len(scores) > self.k:
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids, missing = scores[enough], ids[enough], missing[enough]
        scores, ids, missing = (np.append(a, b) for a, b in ((self.scores, scores), (self.ids, ids), (self.missing, missing)))
        top = np.lexsort((ids, missing, -scores))[: self.k]
        self.scores, self.ids, self.missing = scores[top], ids[top], missing[top]
        if len(top) == self.k:
            self.least = int(self.scores[-1])


class StratifiedIndex:
    """Postings of some documents by term, stratum and tf.

    ``doc``, ``term`` and ``tf`` have an entry for each posting, ``m`` one for each document; ``weights`` are the terms'.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, weights: np.ndarray) -> None:
        norms, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf, stratum = doc[order], term[order], tf[order], stratum[doc[order]]
        new_list = np.append(True, (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1]))
        new_tf = np.flatnonzero(new_list | np.append(True, tf[1:] != tf[:-1]))
        impact = 1_000_000_000 * tf[new_tf] // (1000 * tf[new_tf] + 8 * norms[stratum[new_tf]]) * weights[term[new_tf]]
        self.impact = np.repeat(impact, np.diff(np.append(new_tf, len(tf))))
        #: Each list of a term in a stratum: where it starts, how long it is, its stratum and the greatest it adds.
        self.starts = np.flatnonzero(new_list)
        self.sizes = np.diff(np.append(self.starts, len(tf)))
        self.strata, self.most = stratum[self.starts], self.impact[self.starts + self.sizes - 1]
        self.lists_of_term = np.searchsorted(term[self.starts], np.arange(len(weights) + 1))
        self.n_strata, self.n_docs = len(norms), len(m)

    def search(self, terms: np.ndarray, best: Best, ids: np.ndarray, missing: np.ndarray) -> None:
        """Offers ``best`` every document that may be among the best for the different ``terms``."""
        first = self.lists_of_term[terms]
        lists = _after(first, self.lists_of_term[terms + 1] - first)
        bound = np.zeros(self.n_strata, np.int64)
        np.add.at(bound, self.strata[lists], self.most[lists])
        order = np.argsort(-bound, kind="stable")
        visit = np.empty(self.n_strata, np.int64)
        visit[order] = np.arange(self.n_strata)
        lists = lists[np.argsort(visit[self.strata[lists]], kind="stable")]
        turn, at, width = visit[self.strata[lists]], 0, _FIRST_STRATA
        while at < self.n_strata and bound[order[at]] >= best.least:
            now = lists[np.searchsorted(turn, at) : np.searchsorted(turn, at + width)]
            postings = _after(self.starts[now], self.sizes[now])
            scores = np.zeros(self.n_docs, np.int64)
            np.add.at(scores, self.doc[postings], self.impact[postings])
            good = np.flatnonzero(scores >= best.least)
            best.add(scores[good], ids[good], missing[good])
            at, width = at + width, 2 * width


def _search(queries: list[np.ndarray], weights: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]

        def visit(rows: pa.Table) -> None:
            rows = rows.combine_chunks()
            terms, tfs = rows["terms"].combine_chunks(), rows["tfs"].combine_chunks()
            doc = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy(zero_copy_only=False))
            index = StratifiedIndex(doc, terms.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64), rows["m"].to_numpy(), weights)
            ids, missing = rows["doc_id"].fill_null(0).to_numpy(), rows["doc_id"].is_null().to_numpy()
            for query, found in zip(queries, best, strict=True):
                index.search(query, found, ids, missing)

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch["terms"].flatten())
            if n >= _POSTINGS:
                visit(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            visit(pa.Table.from_batches(held))
        for query, found in enumerate(best):
            yield pa.record_batch({"query": pa.array([query] * len(found.ids), pa.int32()), "doc_id": pa.array(found.ids, mask=found.missing), "score": found.scores})

    return run


def _search_block(docs: DataFrame, items: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [set(terms_of(text)) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    queries = [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in asked]
    path = work_path(spark, "term-counts")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    texts.mapInArrow(_count_terms(numbers), "doc_id long, n long, terms array<int>, tfs array<int>").write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # one row for each term of the queries
    df = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(numbers), np.int64)
    for row in df:
        weights[row.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row["count"] + 1)))
    normaliser = F.expr(f"10 + (90 * n * {total.docs}L) div {max(total.terms, 1)}L").alias("m")
    strata = counts.where(F.size("terms") > 0).select("doc_id", "terms", "tfs", normaliser).repartitionByRange("m", "doc_id")
    found = strata.mapInArrow(_search(queries, weights, k), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(items)], "query int, item_id long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each row of ``queries``.

    Both tables have ``text``; they are joined with ``doc_id`` and ``item_id``, and other columns are left out.  Rows
    with a null or empty text find nothing and are not found.  Equal rows count each, equal scores rank by ``doc_id``
    with nulls last, and either table may be empty.  Queries are read in blocks of at most 8 MB, or one longer query;
    each block takes one pass over the documents, which indexes the block's terms.
    """
    ship_package(docs.sparkSession)
    found, items, held = [], [], 0
    for row in queries.select(F.col("item_id").cast("long"), F.encode("text", "UTF-8").alias("text")).where("text is not null").toLocalIterator():
        if items and held + len(row.text) > _QUERY_BYTES:
            found.append(_search_block(docs, items, k))
            items, held = [], 0
        items.append((row.item_id, bytes(row.text)))
        held += len(row.text)
    found.append(_search_block(docs, items, k))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most, by weight, with the words of each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
