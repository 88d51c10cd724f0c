import pytest

from sprig.operators import metrics as mt


def test_cat_on_the_mat(spark):
    pairs = spark.createDataFrame(
        [("m", "x", "t", "1", "the cat sat on the mat", "the cat sat on a mat")],
        "method string, model string, test_set string, example_id string, prediction string, reference string",
    )
    r = mt.run_report(mt.pair_scores(pairs)).first()
    assert r.bleu == pytest.approx(0.537285, abs=1e-6)
    assert (r.p1, r.p2, r.p3, r.p4) == pytest.approx((5 / 6, 3 / 5, 2 / 4, 1 / 3))
    assert r.bp == 1.0
    assert r.google_bleu == pytest.approx(11 / 18)
    assert r.rouge1 == pytest.approx(0.833333, abs=1e-6)
    assert r.rouge2 == pytest.approx(0.6)
    assert r.rougeL == pytest.approx(0.833333, abs=1e-6)
    assert r.meteor == pytest.approx(0.743333, abs=1e-6)


def test_v13a_tokens(spark):
    from pyspark.sql import functions as F

    from sprig.functions.tokens import v13a_tokens

    df = spark.createDataFrame([("Hello, world! It's 3.5 and 1,000 -x 2-3 a.b",)], "t string")
    toks = df.select(v13a_tokens(F.col("t"))).first()[0]
    assert toks == ["Hello", ",", "world", "!", "It's", "3.5", "and", "1,000", "-x", "2", "-", "3", "a", ".", "b"]


def test_meteor_and_lcs_helpers():
    assert mt.meteor_exact_pair([], ["a"]) == 0.0
    assert mt.lcs_pair(list("ABCBDAB"), list("BDCABA")) == 4


def test_zero_precision_gives_zero_bleu(spark):
    pairs = spark.createDataFrame(
        [("m", "x", "t", "1", "a b c", "a b d e")],
        "method string, model string, test_set string, example_id string, prediction string, reference string",
    )
    r = mt.run_report(mt.pair_scores(pairs)).first()
    assert r.bleu == 0.0 and r.p4 is None
