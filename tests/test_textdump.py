import tempfile

from sprig.sources.textdump import read_text_dump, write_text_dump


def test_dump_round_trip_equals_python_split(spark):
    # made-up completions with runs of newlines at their edges
    texts = ["a", "b\n", "", "c\n\n\n\nd", "e\n\n", "\nf", "\n\n", "g"] * 3
    df = spark.createDataFrame(list(enumerate(texts)), "request_id long, completion string").repartition(5)
    path = write_text_dump(df, tempfile.mkdtemp(prefix="run-") + "/dump", "completion", "request_id")
    got = [r.text for r in sorted(read_text_dump(spark, path).collect())]
    dump = "".join(t + "\n\n\n" for t in texts)
    want = dump.split("\n\n\n")
    if want[-1] == "":
        want = want[:-1]
    assert got == want
