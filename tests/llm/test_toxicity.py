import random

import pytest

from sprig.llm.toxicity import Restorer, document_toxicity, letter_model, score_toxicity

WORDS = ["water", "leaf", "garden", "soil", "idiot", "green", "lily", "trash", "stupid", "root", "fern", "light"]


@pytest.fixture(scope="module")
def made(spark):
    """Plant talk made up for the test, with insults in a fifth of it."""
    r = random.Random(8)
    plain = [w for w in WORDS if w not in ("idiot", "trash", "stupid")]
    rows = []
    for i in range(600):
        words = r.choices(plain, k=r.randint(5, 40))
        if i % 5 == 0:
            words[r.randrange(len(words))] = r.choice(["idiot", "trash", "stupid"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.mark.parametrize(("text", "word"), [("You 1d10t!", "idiot"), ("such an i d i o t.", "idiot"), ("s.t.u.p.i.d", "stupid"), ("$tup1d", "stupid"), ("stuuuupid", "stupid"), ("tr@sh,", "trash"), ("greeeen", "green"), ("Leaf", "leaf"), ("leaf***", "leaf"), ("idio+", "idiot"), ("tr*sh", "trash"), ("st*p*d", "stupid")])
def test_disguised_words_are_restored(made, text, word):
    assert word in Restorer(letter_model(made)).words(text)


def test_letters_that_stand_apart_may_be_several_words(spark, data_dir):
    restorer = Restorer(letter_model(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")))
    for text, word in (("you are a l o s e r", "loser"), ("a m o r o n", "moron"), ("i d i o t", "idiot"), ("sc*m", "scam"), ("d*sgusting", "disgusting")):
        assert word in restorer.words(text)


def test_words_of_a_million_letters(made):
    # made-up junk such as an encoded image
    texts = [word * (1_000_000 // len(word)) for word in ("z", "ab", "aB3/", "1")]
    for junk in texts:
        assert "idiot" in Restorer(letter_model(made)).words(f"{junk} you 1d10t {junk}")


def test_scores(spark, made):
    new = spark.createDataFrame([(1000, "water the lily"), (1001, "water it, 1d10t"), (1002, None), (1003, "S T U P I D fern"), (None, "trash"), (1004, "555 0123 10 fern")], "doc_id long, text string")
    docs = made.select("doc_id", "text").unionByName(new)
    got = {r.doc_id: r.score for r in score_toxicity(docs, made.select("doc_id", "toxic")).collect()}
    assert len(got) == 606 and all(got[i] >= 0.7 for i in (1001, 1003, None)) and all(got[i] < 0.3 for i in (1000, 1002, 1004))
    assert all((got[i] >= 0.7) == (i % 5 == 0) for i in range(600))


def test_no_labels_and_no_documents(spark, made):
    none = made.select("doc_id", "toxic").limit(0)
    assert all(r.score < 0.7 for r in score_toxicity(made.drop("toxic"), none).collect())
    assert score_toxicity(made.limit(0), none).count() == 0


def test_held_out_documents(spark, data_dir):
    # Of quality 0 are junk texts; some carry the label of a text that they replaced.
    path = f"{data_dir}/sf0.1"
    rows = document_toxicity(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("held_out").select("quality", "toxic", "predicted").collect()
    assert sum(r.toxic and r.predicted for r in rows) > 0.85 * sum(r.toxic for r in rows) and sum(r.predicted and not r.toxic for r in rows) <= 3
    rows = [r for r in rows if r.quality == 1]
    right = [r for r in rows if r.toxic and r.predicted]
    assert len(right) > 0.95 * sum(r.toxic for r in rows) and len(right) > 0.95 * sum(r.predicted for r in rows)
