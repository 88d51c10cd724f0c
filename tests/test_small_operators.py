
from sprig.operators import corpus as cp
from sprig.operators import datasets as ds
from sprig.operators import games as gm
from sprig.operators import rollouts as ro


def test_record_helpers(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, "x")], "p string, c string")
    assert ds.drop_incomplete(df, ["p", "c"]).count() == 1
    assert ds.to_preferences(df, {"p": "prompt", "c": "chosen"}).columns == ["prompt", "chosen"]
    req = spark.createDataFrame([(1,), (2,)], "id long")
    out = spark.createDataFrame([(1, "x")], "id long, text string")
    got = sorted((r.id, r.missing_output) for r in ds.attach_outputs(req, out, ["id"]).collect())
    assert got == [(1, False), (2, True)]


def test_truncate_and_match(spark):
    steps = spark.createDataFrame(
        [(1, 1, False), (1, 2, True), (1, 3, True), (2, 1, False), (2, 2, False), (2, 3, False)],
        "episode_id long, step int, success boolean",
    )
    got = sorted((r.episode_id, r.step) for r in ro.truncate_episodes(steps, "success", 2).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]
    lex = spark.createDataFrame([(1, "airplane;plane"), (2, "golf ball")], "word_id int, aliases string")
    turns = spark.createDataFrame([(1, "Is it a Plane?!"), (2, "A golf ball?")], "word_id int, question string")
    assert [r.correct for r in gm.match_guesses(turns, lex).orderBy("word_id").collect()] == [True, False]


class FlakyFetcher:
    """Made-up fetcher for the test: fails for URLs containing 'bad'."""

    def fetch(self, url):
        if "bad" in url:
            raise IOError("unreachable")
        return f"<p>{url}</p>"


def test_fetch_pages_keeps_failures(spark):
    urls = spark.createDataFrame([("http://a/1",), ("http://bad/2",)], "url string")
    got = sorted((r.url, r.html, r.error is not None) for r in cp.fetch_pages(urls, FlakyFetcher).collect())
    assert got == [("http://a/1", "<p>http://a/1</p>", False), ("http://bad/2", None, True)]


def test_clarification_prompts(spark):
    df = spark.createDataFrame([("  Why brown leaves? ",)], "opener string")
    r = cp.clarification_prompts(df).first()
    assert [m.role for m in r.messages] == ["system", "user"]
    assert r.messages[1].content.endswith('user_query: "Why brown leaves?"')
    assert r.prompt.endswith("<|start_header_id|>assistant<|end_header_id|>\n\n")


def test_distinct_prompts(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",)], "prompt string")
    assert sorted(tuple(r) for r in ds.distinct_prompts(df).collect()) == [("A", 1), ("a", 2)]
