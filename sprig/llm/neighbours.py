"""Near-duplicate documents by n-gram Jaccard similarity, with MinHash banding.

Documents with equal n-gram sets become one text first.  A text's band is the
hash of a few minima over its n-grams; texts that share a band are compared on
their whole sets.  A small band lists its pairs.  A larger one is dealt into blocks of
bounded size, and each task compares two blocks: it returns how many links each
text has there and one text that stands for those tied to it, never the pairs.
No task holds a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.repeats import gram_hashes, keyed, mixed, stored, word_hashes
from sprig.session import ship_package

#: Texts of a band whose pairs are listed one by one.
_PAIRED = 16
#: N-grams in a block of a larger band; each text counts as a thousand more, so that a block has at most a thousand texts.
_BLOCK = 1_000_000


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` minima that let pairs of this similarity meet with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngrams(text: bytes, n: int) -> np.ndarray:
    """Hashes of the distinct runs of ``n`` words, ascending; a shorter text is one run."""
    words = word_hashes(text)
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


def identity(grams: np.ndarray) -> bytes | None:
    """Sixteen bytes that stand for a set of n-grams."""
    return np.array([np.add.reduce(mixed(grams)), np.bitwise_xor.reduce(mixed(grams + np.uint64(1)))], np.uint64).tobytes() if len(grams) else None


def _signed(n: int, bands: int, rows: int) -> Callable:
    factors = np.random.default_rng(11).integers(1, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                grams = ngrams(text, n)
                ids.append(identity(grams))
                sizes.append(len(grams))
                least = np.full(bands * rows, 2**32 - 1, np.uint32)
                low = (grams >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(low), 4096):
                    scaled = low[at : at + 4096, None] * factors
                    np.minimum(least, (scaled ^ (scaled >> np.uint32(15))).min(axis=0), out=least)
                key = np.arange(bands, dtype=np.uint64)
                for column in least.reshape(bands, rows).T:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
                found.append(key.view(np.int64) if len(grams) else None)
            yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "key", "node", "size", "bands"])

    return run


def _sets(n: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t, n) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([pa.array([identity(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "grams"])

    return run


def _alike(similarity: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x) if len(x) >= similarity * len(y) else 0
                kept.append(shared >= similarity * (len(x) + len(y) - shared) - 1e-9)
            yield pa.record_batch([batch["a"], batch["b"], pa.array(kept, pa.bool_())], names=["a", "b", "alike"])

    return run


def _shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``x`` has in common with each of ``y``."""
    out = np.zeros((len(x), len(y)), np.float32)
    both = np.intersect1d(np.concatenate(x), np.concatenate(y))
    places = []
    for sets in (x, y):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(both, values)
        known = both[np.minimum(at, len(both) - 1)] == values if len(both) else np.zeros(len(values), bool)
        order = np.argsort(at[known], kind="stable")
        places.append((at[known][order], owner[known][order]))
    for low in range(0, len(both), 4096):
        tables = []
        for (at, owner), sets in zip(places, (x, y), strict=True):
            part = slice(*np.searchsorted(at, [low, low + 4096]))
            table = np.zeros((len(sets), min(4096, len(both) - low)), np.float32)
            table[owner[part], at[part] - low] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def _tied(near: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric table of links can reach."""
    label = np.arange(len(near))
    while True:
        low = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _blocks(similarity: float) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        i, j, band = (table[c][0].as_py() for c in ("i", "j", "band"))
        sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
        earlier = [np.array([b for b in bands if b < band], np.int64) for bands in table["large"].to_pylist()]
        block = table["block"].to_numpy()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = np.zeros((len(sets), len(sets)), bool)
        if len(left) and len(right):
            pick = lambda values, rows: [values[r] for r in rows]
            shared = _shared(pick(sets, left), pick(sets, right))
            size = np.array([len(s) for s in sets], np.float64)
            alike = shared >= similarity * (size[left][:, None] + size[right] - shared) - 1e-9
            # Two texts that meet in several large bands count in the first of them.
            near[np.ix_(left, right)] = alike & (_shared(pick(earlier, left), pick(earlier, right)) == 0)
            near |= near.T
            np.fill_diagonal(near, False)
        links, first = near.sum(axis=1), _tied(near)
        linked = np.flatnonzero(links)
        return pa.table({"a": table["node"].take(linked), "b": table["node"].take(first[linked]), "links": pa.array(links[linked], pa.int64())})

    return run


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``label`` that each ``node`` can reach over ``links`` (``a``, ``b``).  A label is a struct whose ``node`` names its owner."""
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(nodes.join(both.select(F.col("a").alias("node")).distinct(), "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        low = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("of"), F.col("label").alias("far"))
        fresh = stored(low.join(jump, F.col("low.node") == F.col("of"), "left").select("node", F.least("low", F.coalesce("far", "low")).alias("label"), (F.col("label") != F.least("low", F.coalesce("far", "low"))).alias("moved")), "labels")
        labels = fresh.drop("moved")
        if fresh.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.995, rows: int = 5) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` for each document.

    Two texts are linked if their sets of ``n``-word runs have a Jaccard similarity of ``similarity`` or more.  Links
    join documents into classes; ``class_id`` is the smallest ``doc_id`` of the class, a document's own if it is alone.
    ``links`` counts the other texts (not copies) that the document's text is like.  Texts without words are alone and
    shorter texts than ``n`` words are one run.  A null id comes last.  ``recall`` is the least probability for a link at
    the threshold to be seen.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = keyed(docs)
    signed = stored(source.select("doc_id", "text", "key").mapInArrow(_signed(n, bands_for(similarity, recall, rows), rows), "doc_id long, key long, node binary, size long, bands array<long>"), "signatures")
    texts = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("size").alias("size"))
    members = texts.select("node", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.col("size") + 1000).alias("weight")).where("n > 1")
    members = stored(members.join(shared, "band"), "bands")
    large = members.where(F.col("n") > _PAIRED)
    bands_of = large.groupBy("node").agg(F.collect_list("band").alias("large"))

    # Pairs of small bands, but for those that also meet in a large one.
    small = members.where(F.col("n") <= _PAIRED).join(bands_of, "node", "left").withColumn("large", F.coalesce("large", F.array().cast("array<long>")))
    small = small.groupBy("band").agg(F.sort_array(F.collect_list(F.struct("node", "large"))).alias("nodes"))
    pairs = small.select(F.posexplode("nodes").alias("at", "x"), "nodes").select("x", F.explode(F.expr("slice(nodes, at + 2, size(nodes))")).alias("y"))
    pairs = pairs.where(~F.arrays_overlap("x.large", "y.large")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()

    # One document stands for each text: the first with its n-gram set.
    chosen = texts.join(members.select("node").distinct(), "node").select("key").distinct()
    sets = stored(source.join(chosen, "key").select("text").mapInArrow(_sets(n), "node binary, grams binary").dropDuplicates(["node"]), "ngrams")

    first, second = sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    compared = pairs.join(second, "b").join(first, "a").select("a", "b", "x", "y").mapInArrow(_alike(similarity), "a binary, b binary, alike boolean")
    listed = stored(compared.where("alike").select("a", "b"), "links")

    dealt = large.withColumn("blocks", F.ceil(F.col("weight") / _BLOCK)).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("node", "band", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    blocks = dealt.join(bands_of, "node").join(sets, "node").groupBy("band", "i", "j")
    tied = stored(blocks.applyInArrow(_blocks(similarity), "a binary, b binary, links long"), "links")

    labels = connected(texts.select("node", F.struct("key", "node").alias("label")), listed.unionByName(tied.where("a != b").select("a", "b")))
    degrees = listed.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("links")).unionByName(tied.select(F.col("a").alias("node"), "links"))
    degrees = degrees.groupBy("node").agg(F.sum("links").alias("links"))
    first = texts.select("node", F.col("key").alias("alone"))
    known = first.join(labels, "node", "left").join(degrees, "node", "left").select("node", F.coalesce("label.key", "alone").alias("class"), "links")
    out = signed.select("doc_id", "key", "node").join(known, "node", "left")
    class_id = F.coalesce("class", "key")
    return out.select("doc_id", F.when(class_id != 2**63 - 1, class_id).alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word runs, similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
