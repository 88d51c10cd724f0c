import pytest
from pyspark.sql import functions as F

from sprig.llm.quality import document_quality, score_quality


def test_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    scored = document_quality(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("held_out").select("quality", "keep").collect()
    good, bad = ([r.keep for r in scored if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_sparse_sites_lean_on_the_whole(spark):
    text = F.when(F.col("id") % 10 < F.when(F.col("host") == "bad", 8).otherwise(1), "!! ## !! $$").otherwise("some quite plain words in a row")
    docs = spark.range(1000).withColumn("host", F.when(F.col("id") < 300, "bad").when(F.col("id") == 999, "one").otherwise("good")).select(F.col("id").alias("doc_id"), text.alias("text"), "host", F.lit(1).alias("band"), F.lit(0).alias("good"))
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.when(F.col("text").startswith("!"), 0).otherwise(1).alias("quality"))
    got = {r.host: r for r in score_quality(docs, labels, F.col("host"), F.lit(None)).join(docs.select("doc_id", "host"), "doc_id").groupBy("host").agg(F.avg("host_rate").alias("rate")).collect()}
    assert got["bad"].rate == pytest.approx(0.2, abs=0.05) and got["good"].rate == pytest.approx(0.9, abs=0.05)
    assert got["bad"].rate < got["one"].rate < got["good"].rate


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "h"), (2, "a b", "h"), (2, "a b", "h")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(2, 1), (2, 1), (1, None), (None, 0)], "doc_id long, quality int")
    rows = score_quality(docs, labels, F.col("source"), F.col("source")).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels.limit(0), F.col("source"), F.col("source")).count() == 0
