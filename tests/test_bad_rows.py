"""One bad row must not spoil those around it.  All rows are made up for these tests."""

from pyspark.sql import functions as F

from sprig.operators.extraction import _read_yaml_pair
from sprig.operators.inference import join_prompt_response, score_texts
from sprig.plans.models import pair_vectors


class Scorer:
    def score(self, queries, responses):
        return [len(q) / len(r) for q, r in zip(queries, responses)]


def test_a_failing_pair_is_the_only_error(spark):
    df = spark.createDataFrame([("ab", "a"), ("ab", ""), ("a", "a")], "q string, r string").coalesce(1)
    got = [r.scores for r in score_texts(df, "q", "r", Scorer).collect()]
    assert [s.score for s in got] == [2.0, None, 1.0] and [s.error is None for s in got] == [True, False, True]


def test_half_a_surrogate_pair_is_unparsed(spark):
    texts = ['ideal_response: "\\ud83d"\nrejected_response: b', "ideal_response: a\nrejected_response: b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    assert [r.y.parsed for r in df.select(_read_yaml_pair("t").alias("y")).collect()] == [False, True]


def test_both_replies_get_one_prompt(spark):
    ids = {"p": 500, "short": 100, "long": 600}
    df = spark.range(1).select(*(F.sequence(F.lit(1), F.lit(n)).alias(k) for k, n in ids.items()))
    longest = F.greatest(F.size("short"), F.size("long"))
    row = df.select(*(join_prompt_response(F.col("p"), F.col(k), longest=longest).alias(k) for k in ("short", "long"))).first()
    assert row.short.input_ids[:128] == row.long.input_ids[:128] == list(range(373, 501))
    assert len(row.short.input_ids) == 228 and len(row.long.input_ids) == 728


def test_pairs_without_tokens_stay(spark):
    pairs = spark.createDataFrame([("m", "x", "qa", "1", "a leaf", "leaf"), ("m", "x", "qa", "2", "", "leaf")], "method string, model string, test_set string, example_id string, prediction string, reference string")
    vectors = spark.createDataFrame([(0, [1.0])], "slot int, embedding array<double>")
    assert {r.example_id for r in pair_vectors(pairs, vectors, 1).collect()} == {"1", "2"}
