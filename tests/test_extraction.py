from pyspark.sql import functions as F

from sprig.operators import extraction as ex
from sprig.functions import text as tx


def completions(spark, rows):
    return spark.createDataFrame(
        [(i, None, None, task, "m", c, None) for i, (task, c) in enumerate(rows)],
        "request_id long, page_id long, conv_id long, task string, model string, completion string, error string",
    )


def test_qa_pairs_rules(spark):
    df = completions(
        spark,
        [
            ("qa", '1. Q: Why "rot"?\nA: Wet soil.\nMore.'),
            ("qa", "Q: One?\nQ: Two?\nA: Yes."),
            ("qa", "Q: Why?\n\nA: Rain."),
            ("qa", "Q: Why? A: Rain."),
            ("qa", "Q: Cause?\nA: bacteria: many"),
            ("qa", "Q: Dose?\r\n2.5 ml"),
            ("qa", None),
            ("qa", ""),
        ],
    )
    got = {(r.request_id, r.pair_idx, r.question, r.answer) for r in ex.extract_qa_pairs(df).collect()}
    assert got == {
        (0, 0, "Why rot?", "Wet soil."),
        (1, 0, "Two?", "Yes."),
        (4, 0, "Cause?", "bacteri many"),
        (5, 0, "Dose?", "5 ml"),
    }


def test_qa_pair_index_runs_across_sections(spark):
    df = completions(spark, [("qa", "Q: A?\nx\n\n \nQ: B?\ny")])
    got = sorted((r.pair_idx, r.question) for r in ex.extract_qa_pairs(df).collect())
    assert got == [(0, "A?"), (1, "B?")]


def test_preference_rules(spark):
    df = completions(
        spark,
        [
            ("preference", "Q: Water?\nPos: Weekly (Positive)\nNeg: Never"),
            ("preference", "Q: Water?\nPos:Yes\nNeg: No"),
            ("preference", "1. Q: Water?\nPos: Yes\nNeg: No"),
            ("preference", "Q: A?\nPos: b\nNeg: c\n\nQ: D?\nPos: e\nNeg: f\nNeg: g"),
        ],
    )
    got = {(r.request_id, r.block_idx, r.prompt, r.chosen, r.rejected) for r in ex.extract_preferences(df).collect()}
    assert got == {
        (0, 0, "Water?", "Weekly", "Never"),
        (1, 0, "Water?", "es", "No"),
        (3, 0, "A?", "b", "c"),
        (3, 1, "D?", "e", "g"),
    }


def test_dialogue_rules(spark):
    df = completions(
        spark,
        [
            ("dialogue", "Intro\nUSER: Hi\nmore\nHelper: Hello\nUser:"),
            ("dialogue", "User: Hi"),
            ("dialogue", " User: padded\nUser: a\nhelper: b"),
        ],
    )
    rows = {r.request_id: [(m.role, m.content) for m in r.messages] for r in ex.extract_dialogues(df, "S").collect()}
    assert rows == {
        0: [("system", "S"), ("user", "Hi"), ("assistant", "Hello")],
        2: [("system", "S"), ("user", "a"), ("assistant", "b")],
    }


def test_clarification_yaml(spark):
    # made-up completions for the test
    df = completions(
        spark,
        [
            ("clarify", 'Sure.\nideal_response: "Which plant?"\n  rejected_response: "Rot - or pests"'),
            ("clarify", "no marker here"),
            ("clarify", "ideal_response: [unclosed\nrejected_response: x"),
            ("clarify", "ideal_response: a\nrejected_response:\nideal_response: again"),
        ],
    )
    got = {(r.request_id, r.status, r.chosen, r.rejected) for r in ex.parse_clarifications(df).collect()}
    assert got == {
        (0, "ok", "Which plant?", "Rot * or pests"),
        (1, "no_marker", None, None),
        (2, "unparsed", None, None),
        (3, "ok", "a", None),
    }


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("it’s ok", '{\n"Response": "Prune it",\n}', "\n\n\n\ngo", "Question: x\nAnswer: a Answer: b")],
        "a string, b string, c string, d string",
    )
    r = df.select(
        tx.normalize_text("a", "delete").alias("d"),
        tx.normalize_text("a", "space").alias("s"),
        tx.extract_field(F.col("b")).alias("f"),
        tx.clean_action(F.col("c"), "\n").alias("c"),
        tx.extract_answer(F.col("d"), F.lit("x")).alias("ans"),
        tx.py_strip(F.lit("　 x \x1c")).alias("strip"),
    ).first()
    assert (r.d, r.s, r.f, r.c, r.ans, r.strip) == ("it'sok", "it's ok", "Prune it,", "", "a Answer: b", "x")


def test_yes_no(spark):
    df = spark.createDataFrame([("I don't know",), ("yes and no",), ("maybe",)], "a string")
    assert [r[0] for r in df.select(tx.normalize_yes_no(F.col("a"))).collect()] == ["No.", "Yes.", "Invalid Question."]


def test_page_files_and_csv_round_trip(spark, tmp_path):
    from sprig.sources.files import read_csv, read_page_files, write_csv

    d = tmp_path / "pages" / "sub"
    d.mkdir(parents=True)
    # made-up page arrays for the test
    (d / "a.json").write_text('[{"title": "t1", "url": "u1", "html": "x"},\n {"title": "t2", "url": "u2", "html": null}]')
    (tmp_path / "pages" / "b.json").write_text('[{"title": "t3", "url": "u3", "html": "y"}]')
    got = sorted((r.title, r.html) for r in read_page_files(spark, str(tmp_path / "pages")).collect())
    assert got == [("t1", "x"), ("t2", None), ("t3", "y")]

    rows = [(" lead, comma", 'say "hi"\nnext', 1), ("", "é ", 2)]
    df = spark.createDataFrame(rows, "question string, answer string, n int")
    path = write_csv(df, str(tmp_path / "csv"))
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted(rows, key=lambda r: r[2]) or back == sorted(rows)


def test_optional_repairs(spark):
    df = completions(
        spark,
        [("qa", "Q: Cause?\nA: bacteria: many"), ("preference", "Q: Water?\nPos:Yes\nNeg: No")],
    )
    anchored = {(r.question, r.answer) for r in ex.extract_qa_pairs(df, anchored=True).collect()}
    assert anchored == {("Cause?", "bacteria: many")}
    exact = {(r.prompt, r.chosen, r.rejected) for r in ex.extract_preferences(df, exact_prefixes=True).collect()}
    assert exact == {("Water?", "Yes", "No")}


def test_group_split_keeps_groups_whole(spark):
    from sprig.operators import datasets as ds

    rows = [(f"k{i}", f"q{i % 37}" if i % 50 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "example_id string, question string").repartition(3)
    out = ds.split_by_fraction(df, "example_id", 5, group="question").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.question, set()).add(r.split)
    assert all(len(s) == 1 for s in by_group.values())
    assert {r.split for r in out} <= {"train", "validation", "test"} and len(out) == 500
