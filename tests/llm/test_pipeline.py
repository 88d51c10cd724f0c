from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_and_run(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    bench = [r.text for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    kept = set(texts)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == spark.read.parquet(f"{path}/documents.parquet").columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left < kept
        kept = left
    assert len({texts[i] for i in kept}) == len(kept) and not any(b in (texts[i] or "") for i in kept for b in bench)
    assert len(kept) > 0.7 * len(set(texts.values()))
    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} <= kept
    ends = sorted((r.start, r.n_tokens) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:], strict=False))


def test_odd_and_empty_documents(spark, data_dir):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a b c d e f", None, "s", 11), (2, "x", None, None, 1)], "doc_id long, text string, lang string, source string, n_chars int")
    for start in (docs, docs.limit(0)):
        docs = start
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_dir}/sf0.001").checkpoint()


def test_decisions_hold_for_rows_without_an_id_and_with_a_repeated_one(spark, data_dir, monkeypatch):
    path = f"{data_dir}/sf0.001"
    leak = spark.read.parquet(f"{path}/benchmark.parquet").first().text
    near = " ".join(f"w{i}" for i in range(200))
    # Made up for the test; "vile" stands for a toxic text.
    rows = [(None, "vile"), (7, "vile"), (7, "a kind word"), (None, near), (3, near + " end"), (None, leak), (9, leak), (9, "a leaf in the sun")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, labels: docs.select("doc_id", (F.col("text") == "vile").cast("double").alias("score")))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, path).checkpoint()
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(7, "a kind word"), (3, near + " end"), (9, "a leaf in the sun")}
