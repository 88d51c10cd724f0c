"""A crawled corpus made into training data, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir), where
``docs`` is what the stage before it kept, and returns a DataFrame that is written
as Parquet and read again for the next.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.decontaminate import find_benchmark_copies
from sprig.llm.mixture import mix
from sprig.llm.neighbours import near_duplicates
from sprig.llm.tokenfiles import read_token_files, write_token_files
from sprig.llm.toxicity import score_toxicity
from sprig.session import work_path


def _key() -> Column:
    """Tells rows apart that have no id, or one id and different texts."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row as its id, for decisions that hold for that row alone."""
    return docs.withColumn("doc_id", _key())


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` of ``keys``."""
    return docs.withColumn("key", _key()).join(keys.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more, fitted on the labels of those at hand."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labels = docs.select("doc_id", _key().alias("key")).join(labels, "doc_id").select(F.col("key").alias("doc_id"), "toxic")
    return _without(docs, score_toxicity(_keyed(docs), labels).where("score >= 0.7"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class; one without an id only if none has one."""
    classes = near_duplicates(_keyed(docs)).select(F.col("doc_id").alias("key"), "class_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = docs.select("doc_id", _key().alias("key")).join(classes, "key").groupBy("class_id").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.key").alias("key"))
    return docs.withColumn("key", _key()).join(kept, "key", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark text or a near copy of one."""
    return _without(docs, find_benchmark_copies(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources weigh 5, 2 and 1 in turn, with one and a half times the words in all."""
    copies = mix(_keyed(docs), weights=[5, 2, 1], total_share=1.5, limit=2).groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    taken = docs.withColumn("key", _key()).join(copies, "key")
    return taken.withColumn("copy", F.explode(F.expr("array_repeat(1, int(copies))"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the mix as token files in the shared folder and lists each document's place in them.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names; id 1 ends each document.
    """
    path = work_path(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are kept in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
