import pytest

from sprig.llm.mixture import mix, mixture_words


def shared(sizes, weights, total, limit):
    """Rounds of sharing: what is over a source's limit goes to the others."""
    stopped = {}
    while True:
        free = [s for s in sizes if s not in stopped]
        left = total - sum(stopped.values())
        part = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s: limit * sizes[s] for s in free if part[s] > limit * sizes[s]}
        if not over:
            return stopped | part
        stopped |= over


def rows_of(n=400):
    sizes = {"a": 10, "b": 40, "c": 5, "é": 60, None: 20}
    return [(i, " ".join(["w"] * (1 + i % (2 * sizes[s]))), s, "x") for i in range(n) for s in [list(sizes)[i % 5]]]


def test_targets_and_copies(spark):
    rows = [*rows_of(), (1000, None, "a", "x"), (1001, "", "zero", "x"), (None, "one two", "b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)
    got = mix(df, [5, 2, 1], 1.5).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, t, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    full = {s: n for s, n in sizes.items() if n}
    want = shared(full, {s: [5, 2, 1][order.index(s) % 3] for s in full}, 1.5 * sum(sizes.values()), 2) | {"zero": 0}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    again = mix(df.repartition(2), [5, 2, 1], 1.5).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_likelier_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    df = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    out = mix(df, [1], 0.5, value=F.when(F.col("doc_id") < 1000, 3).otherwise(1)).groupBy(F.col("doc_id") < 1000).agg(F.sum("copies")).collect()
    n = dict((r[0], r[1]) for r in out)
    assert n[True] + n[False] == pytest.approx(1000, abs=1) and 690 < n[True] < 810


def test_empty_table_and_query(spark, data_dir):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(df, [1], 1.5).count() == 0
    rows = mixture_words(spark, f"{data_dir}/sf0.01").collect()
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) <= 20 * largest
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
