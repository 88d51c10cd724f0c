"""Exact search for the vectors with the largest inner products, over M-trees.

Every shard of the vectors has a tree of its own.  Blocks of queries meet each
tree once; the best of all shards are merged by query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.llm.mtree import MTree
from sprig.session import checkpoint_root, ship_package

_SHARD_ROWS, _BLOCK_ROWS = 1 << 14, 512


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _planted(table: pa.Table) -> pa.Table:
    width = table["width"][0].as_py()
    tree = MTree.build(table["vec_id"].to_numpy(), _matrix(table["vector"], width))
    return pa.table({"width": pa.array([width], pa.int32()), "shard": table["shard"][:1], "tree": pa.array([tree.to_bytes()], pa.binary())})


def _gathered(table: pa.Table) -> pa.Table:
    width = table["width"][0].as_py()
    return pa.table({"width": pa.array([width], pa.int32()), "own": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()), "queries": pa.array([_matrix(table["vector"], width).tobytes()], pa.binary())})


def _searched(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["own"], np.int64)
                scores, ids, filled = MTree.from_bytes(row["tree"]).top(own, np.frombuffer(row["queries"], np.int64).reshape(len(own), -1), k)
                yield pa.record_batch({"query_id": np.repeat(own, k).reshape(-1, k)[filled], "vec_id": ids[filled], "score": scores[filled]})

    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query the ``k`` rows with the largest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); ``is_query`` marks the rows to search for.  A row never finds
    its own id; ties go to the smaller one.  Rows without an id or a vector, or with a null in it, take no part, and vectors meet only
    those of their length.  Of rows that share an id, all can be found, and one is searched for.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    whole = vectors.where("vec_id is not null and size(vector) > 0").where(~F.exists("vector", F.isnull)).select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("width"), is_query.alias("asked")).checkpoint()
    n = whole.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    shards, blocks = n.rows // _SHARD_ROWS + 1, n.asked // _BLOCK_ROWS + 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    trees = whole.select("width", dealt(shards).alias("shard"), "vec_id", "vector").groupBy("width", "shard").applyInArrow(_planted, "width int, shard int, tree binary")
    asked = whole.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", "vector", F.size("vector").alias("width"), dealt(blocks).alias("block"))
    queries = asked.groupBy("width", "block").applyInArrow(_gathered, "width int, own binary, queries binary")
    met = trees.join(queries, "width").repartition(max(1, min(shards * blocks, 4096)))
    found = met.select("tree", "own", "queries").mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings closest by inner product to every twentieth one, on components scaled by 64 and rounded down."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = table.where("embedding is not null").where(finite).select("vec_id", F.transform(x, lambda v: F.floor(v * 64)).alias("vector"))
    return largest_products(scaled, F.col("vec_id") % 20 == 0, k=20)
