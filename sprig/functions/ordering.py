"""Reproducible pseudo-random order and exact global positions without one partition.

The order key is the first 15 hex digits of ``md5("<seed>:<key>")`` as a
non-negative 60-bit integer, so it depends only on the seed and the key, never
on partitioning or input order.  The same value is computed by DuckDB as
``('0x' || substr(md5(x), 1, 15))::bigint``.

Global positions are assigned in two passes over the data: rows are bucketed
by the top bits of their hash (so bucket order agrees with hash order), the
bucket sizes are counted (one small row per bucket), their running offsets are
broadcast, and a ``row_number`` within each bucket is added to its offset.  No
step puts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprig.session import work_path

HASH_BITS = 60


def seeded_hash(seed, key) -> Column:
    """Non-negative 60-bit integer from md5 of ``seed:key``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def with_positions(
    df: DataFrame,
    order_col: str,
    tiebreak: list[str],
    position_col: str = "position",
    total_col: str | None = None,
    bucket_bits: int = 16,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Add 1-based ``position`` in ascending ``order_col`` (then ``tiebreak``).

    ``order_col`` must hold non-negative integers below 2**60 that are roughly
    uniform (a seeded hash).  With ``group_cols`` positions restart per group.
    ``total_col`` adds the row count (of the group) to every row.

    The rows are shuffled by bucket and numbered within it; the bucket
    sizes (one small row per bucket) are counted over the same bucketing and
    broadcast as running offsets.  The input is read twice, once for the
    sizes and once for the rows, so an expensive input is best checkpointed
    first.
    """
    groups = list(group_cols or [])
    shift = HASH_BITS - bucket_bits
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_col), shift))
    part = Window.partitionBy(*groups, "_bucket")
    ranked = bucketed.withColumn(
        "_rn", F.row_number().over(part.orderBy(F.col(order_col), *[F.col(c) for c in tiebreak]))
    ).withColumn("_bsize", F.count(F.lit(1)).over(part))
    # one row per (group, bucket): at most 2**bucket_bits rows per group
    sizes = ranked.groupBy(*groups, "_bucket").agg(F.max("_bsize").alias("_size"))
    w = Window.partitionBy(*groups).orderBy("_bucket") if groups else Window.orderBy("_bucket")
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if total_col:
        tw = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
        offsets = offsets.withColumn(total_col, F.sum("_size").over(tw))
    offsets = offsets.drop("_size")
    joined = ranked.join(F.broadcast(offsets) if not groups else offsets, on=[*groups, "_bucket"], how="inner")
    return joined.withColumn(position_col, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        "_bucket", "_rn", "_bsize", "_offset"
    )


def with_ordered_positions(
    df: DataFrame, order_cols: list[str], position_col: str = "position", total_col: str | None = None
) -> DataFrame:
    """Add the exact 1-based position of each row in ascending ``order_cols``.

    ``order_cols`` must identify rows uniquely.  Rows are range-partitioned on
    the full key (Spark samples the key to choose balanced bounds, so a hot
    leading value such as one large iteration is still split across tasks)
    and sorted within each partition.  One count per partition gives the
    offsets, a table with one row per shuffle partition, which is broadcast.
    The row's index inside its partition comes from the partition-local part
    of ``monotonically_increasing_id``.  Rows are written with both numbers
    before they are counted, so counts and rows can't come from different
    bounds.  ``total_col`` adds the row count.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    path = work_path(spark, "ordered-rows")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_size").over(Window.partitionBy(F.lit(0))))
    offsets = offsets.drop("_size")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
