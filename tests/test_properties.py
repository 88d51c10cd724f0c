"""Property tests: generated inputs, one Spark job per batch, compared with plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprig.functions.text import WS_CHARS, py_strip
from sprig.operators import rollouts as ro

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pieces = st.sampled_from(
    ["Q:", "A:", "q:", "a:", "Q1:", "Answer:", "Question:", "?", "\n", "\r\n", "\r", "\n\n", " ", " ", "　",
     "1.", "2.5", '"', "bacteria:", "Why", "water", "Pos:", "Neg:", "(Positive)", "User:", "helper:", "x"]
)
texts = st.lists(st.lists(pieces, max_size=25).map("".join), min_size=1, max_size=12)


def completions(spark, task, batch):
    return spark.createDataFrame(
        [(i, None, None, task, "m", t, None) for i, t in enumerate(batch)],
        "request_id long, page_id long, conv_id long, task string, model string, completion string, error string",
    )


@SETTINGS
@given(batch=st.lists(st.text(alphabet=st.sampled_from(list(WS_CHARS) + list("ab é")), max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    assert [r[0] for r in df.select(py_strip(F.col("t"))).collect()] == [t.strip() for t in batch]


@SETTINGS
@given(episodes=st.lists(st.lists(st.sampled_from([-1.0, 0.0, 1.0, 2.0, 0.5]), min_size=1, max_size=12), min_size=1, max_size=6))
def test_returns_follow_the_recurrence(spark, episodes):
    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (e, s + 1, 0, "train", "chat", "o", "a", "n", r, s + 1 == len(rs), t0)
        for e, rs in enumerate(episodes)
        for s, r in enumerate(rs)
    ]
    df = spark.createDataFrame(
        rows,
        "episode_id long, step int, iteration int, phase string, env string, observation string, action string, "
        "next_observation string, reward double, done boolean, logged_at timestamp",
    )
    got = {(r.episode_id, r.step): (r.trajectory_reward, r.mc_return) for r in ro.with_returns(df, 0.95).collect()}
    for e, rs in enumerate(episodes):
        g = None
        for s in range(len(rs), 0, -1):
            g = rs[s - 1] if g is None else rs[s - 1] + 0.95 * g
            assert got[(e, s)][1] == g
            assert abs(got[(e, s)][0] - sum(rs)) < 1e-12


actions = st.sampled_from(
    ["search[pots]", "click[B1]", "click[B9]", "click[small]", "click[Features]", "click[< Prev]", "click[Back to Search]",
     "click[Buy Now]", "click[Next >]", "think[hm]", "jump[x]", "click[other]", "search[x]\n", "click[B1", "noverb"]
)


lines = st.lists(
    st.sampled_from(["Is it alive? Yes.", "Is it a cat? No", "Plane?! yes", "Is it a golf ball? Yes.", "Big? I don't know",
                     "no mark here", "Is it a Plane? yes!", "?", ""]),
    min_size=1,
    max_size=25,
)


words = st.lists(st.sampled_from(["the", "cat", "sat", "on", "a", "mat", "The", "dog,", "1.5", "x-1", "it's", "!"]), max_size=12).map(" ".join)


@SETTINGS
@given(keys=st.sets(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=200), parts=st.integers(1, 7))
def test_positions_are_exact(spark, keys, parts):
    from sprig.functions.ordering import seeded_hash, with_ordered_positions, with_positions

    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g long").repartition(parts)
    ordered = {r.k: r.position for r in with_ordered_positions(df, ["g", "k"]).collect()}
    assert [k for k, _ in sorted(ordered.items(), key=lambda kv: kv[1])] == sorted(keys, key=lambda k: (k % 3, k))
    hashed = with_positions(df.withColumn("h", seeded_hash(7, "k")), "h", ["k"], total_col="n").collect()
    assert sorted(r.position for r in hashed) == list(range(1, len(keys) + 1))
    assert {r.n for r in hashed} == {len(keys)}
    by_hash = sorted(hashed, key=lambda r: (r.h, r.k))
    assert [r.position for r in by_hash] == list(range(1, len(keys) + 1))


@SETTINGS
@given(batch=st.lists(st.lists(st.sampled_from(["a", "b", "\n", "\n\n", "\n\n\n", " "]), max_size=8).map("".join), min_size=1, max_size=30),
       parts=st.integers(1, 6))
def test_text_dump_round_trip(spark, batch, parts):
    import tempfile

    from sprig.sources.textdump import read_text_dump, write_text_dump

    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(list(enumerate(batch)), "request_id long, completion string")
        path = write_text_dump(df, tempfile.mkdtemp(prefix="run-") + "/dump", "completion", "request_id")
        got = [r.text for r in sorted(read_text_dump(spark, path).collect())]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    want = "".join(t + "\n\n\n" for t in batch).split("\n\n\n")
    if want and want[-1] == "":
        want = want[:-1]
    assert got == want
