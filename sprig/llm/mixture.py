"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the words, at most ``limit`` times what it has.  A
document is due a number of copies; the whole ones are certain, and the rest of
the target is drawn.  Each document gets random odds, divided by its odds of
inclusion, and the smallest ranks are taken until the target is met.  That is a
sample of fixed size with unequal probabilities.

Ranks are summed in bins first, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.session import checkpoint_root

WORDS = r"[^\x20\x09-\x0D]+"
_BIN_ROWS = 5_000


def source_targets(sources: DataFrame, total: Column | float, limit: float) -> DataFrame:
    """``target`` for each row of ``sources`` (``weight``, ``source_size``, sizes over 0).

    ``total`` is shared by weight.  A target stops at ``limit`` times its source's size, and the excess is shared
    again by weight until none is above.  In order of size by weight, the sources that stop come first, so one
    pass of running sums finds the level of the others.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_size", "source")
    cap = F.col("source_size") * limit
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (total - before) / weights
    free = F.max(F.when(level * F.col("weight") <= cap, level)).over(Window.partitionBy())
    return sources.withColumn("level", level).withColumn("target", F.least(cap, F.coalesce(F.greatest(free, F.lit(0.0)) * F.col("weight"), cap))).drop("level")


def mix(docs: DataFrame, weights: list[float], total_share: float, limit: float = 2.0, seed: int = 0, value: Column | None = None) -> DataFrame:
    """How many copies of each document a mix of all sources takes.

    ``weights`` repeat over the sources in code-point order, null last.  The mix has ``total_share`` times the words of
    ``docs``; no document is taken more than ``limit`` times (a whole number).  ``value`` (positive, null: 1)
    makes documents likelier within their source in proportion.  Returns ``doc_id``, ``source``, ``size`` (words
    of ``text``), ``source_size``, ``target`` of the source and ``copies``.  Runs with one ``seed`` agree.  Texts
    that are null or without words are taken 0 times.  Repeated rows are drawn together.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    value = F.lit(1.0) if value is None else F.greatest(F.coalesce(value.cast("double"), F.lit(1.0)), F.lit(1e-9))
    sized = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORDS)).cast("long").alias("size"), value.alias("value"), F.xxhash64("doc_id", text, F.lit(seed)).alias("draw")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("value")).alias("value_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
    total = F.sum("source_size").over(Window.partitionBy()) * total_share
    full = source_targets(sources.withColumn("total", total).where("source_size > 0"), F.col("total"), limit)
    targets = sources.where("source_size = 0").withColumn("target", F.lit(0.0)).unionByName(full.drop("total")).checkpoint()

    due = F.least(F.lit(float(limit)), F.col("target") * F.col("value") / F.col("value_size"))
    chance = F.col("due") - F.col("whole")
    uniform = (F.col("draw").bitwiseAND(2**52 - 1) + 0.5) / 2.0**52
    rank = uniform / (1 - uniform) * (1 - chance) / chance
    bins = F.greatest(F.lit(1), F.ceil(F.col("n") / _BIN_ROWS))
    ranked = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("due", F.when(F.col("size") > 0, due).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("due") + 1e-9))
        .withColumn("rank", F.when(chance > 1e-9, rank))
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins))
    )
    by_bin = ranked.groupBy("source", "bin").agg(F.sum(F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)).alias("drawn"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("goal"))
    of_source = Window.partitionBy("source")
    by_bin = by_bin.select(
        F.col("source").alias("of"),
        F.col("bin").alias("of_bin"),
        (F.col("goal") - F.sum("certain").over(of_source) - F.sum("drawn").over(of_source.orderBy(F.col("bin").asc_nulls_first())) + F.col("drawn")).alias("room"),
        "drawn",
    )
    placed = ranked.drop("of").join(by_bin, F.col("source").eqNullSafe(F.col("of")) & F.col("bin").eqNullSafe(F.col("of_bin")))
    # Only in the bin where the room runs out does the order matter.
    split = F.col("rank").isNotNull() & (F.col("room") > 0) & (F.col("room") < F.col("drawn"))
    before = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "draw").rowsBetween(Window.unboundedPreceding, -1))
    fields = ["doc_id", "source", "size", "source_size", "target"]
    sure = placed.where(~split).select(*fields, (F.col("whole") + F.when(F.col("rank").isNotNull() & (F.col("room") >= F.col("drawn")), 1).otherwise(0)).alias("copies"))
    cut = placed.where(split).withColumn("before", F.coalesce(before, F.lit(0)))
    return sure.unionByName(cut.select(*fields, (F.col("whole") + (F.col("before") + F.col("size") / 2 <= F.col("room")).cast("int")).alias("copies")))


def mixture_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents with one and a half times their words, sources weighing 5, 2 and 1 in turn: words taken of each document."""
    out = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"), weights=[5, 2, 1], total_share=1.5, limit=2)
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
