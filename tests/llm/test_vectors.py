import numpy as np
import pytest
from pyspark.sql import functions as F

from sprig.llm.mtree import MTree
from sprig.llm.vectors import largest_products, nearest_embeddings


def best(rows, own, query, k):
    """The k largest inner products by comparing with every row."""
    scores = [(-int(np.dot(query, v)), i) for i, v in rows if i != own and len(v) == len(query)]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize(("n", "spread"), [(1, 5), (30, 2), (3000, 40), (1500, 0)])
def test_tree_finds_the_best(n, spread):
    r = np.random.default_rng(n)
    centers = r.integers(-50, 50, (12, 6))
    vectors = centers[r.integers(0, 12, n)] + r.integers(-spread, spread + 1, (n, 6))
    ids = r.permutation(n) * 3
    tree = MTree.from_bytes(MTree.build(ids, vectors).to_bytes())
    scores, found, filled = tree.top(ids[:20], vectors[:20], 7)
    for q in range(min(n, 20)):
        got = [(int(i), int(s)) for i, s, f in zip(found[q], scores[q], filled[q], strict=True) if f]
        assert got == best(list(zip(ids.tolist(), vectors, strict=True)), ids[q], vectors[q], 7)


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (3, None), (4, [1, None]), (None, [9, 9]), (5, [1, 1, 1]), (6, []), (7, [0, 0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, vector array<long>, shard int")
    got = sorted(tuple(r) for r in largest_products(df, F.col("vec_id") < 6, 2).collect())
    assert got == [(1, 1, 2, 11), (1, 2, 2, 11), (2, 1, 1, 11), (2, 2, 7, 0)]
    assert largest_products(df.limit(0), F.lit(True), 2).count() == 0


def test_embeddings(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = [(r.vec_id, np.floor(np.array(r.embedding, np.float64) * 64).astype(np.int64)) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    got = {}
    for r in nearest_embeddings(spark, path).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {i: best(rows, i, v, 20) for i, v in rows if i % 20 == 0}
