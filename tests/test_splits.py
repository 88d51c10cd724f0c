from pyspark.sql import functions as F

from sprig.operators import datasets as ds


def frame(spark, n, parts):
    return spark.range(n).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("example_id")).repartition(parts)


def test_fraction_split_sizes(spark):
    out = ds.split_by_fraction(frame(spark, 101, 3), "example_id", 7).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 90, "validation": 5, "test": 6}


def test_count_split_sizes(spark):
    out = ds.split_by_count(frame(spark, 2000, 2), "example_id", 1).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"test": 1573, "validation": 427}


def test_shuffle_is_a_permutation_independent_of_partitioning(spark):
    a = {r.example_id: r.position for r in ds.shuffle(frame(spark, 500, 1), "example_id", 3).collect()}
    b = {r.example_id: r.position for r in ds.shuffle(frame(spark, 500, 7), "example_id", 3).collect()}
    c = {r.example_id: r.position for r in ds.shuffle(frame(spark, 500, 7), "example_id", 4).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501)) and a != c


def test_prefix_cut_is_odd(spark):
    msgs = [{"role": "user", "content": str(i)} for i in range(6)]
    df = spark.createDataFrame([(i, msgs) for i in range(50)], "conv_id long, messages array<struct<role:string,content:string>>")
    kept = {r.n_kept for r in ds.cut_conversations(df, "conv_id", 1).collect()}
    assert kept <= {3, 5} and len(kept) == 2
