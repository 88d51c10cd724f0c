import hashlib

import pytest
from pyspark.sql import functions as F

from sprig.llm.substrings import remove_repeated_substrings, repeated_substring_digest


def by_hand(rows, window):
    """Every window of every text against a table of the places seen before."""
    texts = sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is None, r[0]))
    seen, out = set(), {}
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - window + 1):
            if t[s : s + window] in seen:
                gone[s : s + window] = [True] * window
            seen.add(t[s : s + window])
        out[i] = bytes(b for b, g in zip(t, gone, strict=True) if not g)
    return out


def check(spark, rows, window, gram):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, tag int").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_substrings(df, window, gram).collect()}
    assert len(got) == len(rows)
    want = by_hand(rows, window)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    for i, t in rows:
        assert got[i].n_bytes == len((t or "").encode())
        assert got[i].n_bytes - sum(s.end - s.start for s in got[i].spans) == len(want[i])


def test_repeats_match_a_full_table_of_windows(spark):
    import random

    r = random.Random(3)
    words = [a + b for a in ("th", "é", "on", "ß") for b in ("an", "er", "ü")]
    shared = [" ".join(r.choices(words, k=30)) for _ in range(4)]
    rows = [(i * 7, " ".join(r.choice(shared) if r.random() < 0.3 else w for w in r.choices(words, k=r.randint(0, 60)))) for i in range(60)]
    rows += [(1, None), (2, ""), (None, shared[0]), (3, "a" * 500), (4, "ab" * 300), (5, shared[0]), (6, shared[0])]
    check(spark, rows, 20, 6)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "x" * 30), (1, "x" * 30)], "doc_id long, text string")
    assert [bytes(r.kept) for r in remove_repeated_substrings(df, 20, 6).collect()] == [b"x"] * 2
    assert remove_repeated_substrings(df.limit(0), 20, 6).count() == 0


def test_ten_thousand_equal_rows(spark):
    text = " ".join(str(i * i) for i in range(350))
    many = spark.range(10_000).select(F.lit(5).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    rows = many.unionByName(spark.createDataFrame([(9, f"new {text}")], "doc_id long, text string"))
    got = remove_repeated_substrings(rows, 100, 20).groupBy("doc_id", F.col("kept").cast("string").alias("kept")).count().collect()
    assert sorted(map(tuple, got)) == [(5, text, 10_000), (9, "new ", 1)]


@pytest.mark.parametrize("table", ["sf0.001"])
def test_digest_of_the_documents(spark, data_dir, table):
    path = f"{data_dir}/{table}"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: hashlib.sha256(t).hexdigest() for i, t in by_hand(rows, 100).items()}
    assert {r.doc_id: r.kept_sha256 for r in repeated_substring_digest(spark, path).collect()} == want
