import hashlib
import random
import re

from sprig.llm import repeats
from sprig.llm.factors import remove_repeated_passages, repeated_passage_digest


def by_hand(rows, window):
    """Every window of words against those of all documents with smaller ids; one text for each id."""
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[s : s + window]) for s in range(len(words) - window + 1)]
        gone = {s + j for s, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        out[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    return out


def test_passages_match_a_full_table_of_windows(spark):
    r = random.Random(5)
    words = ["the", "of", "é x", "a", "Rain", "rain", "x\x1cy", "falls."]
    shared = [" ".join(r.choices(words, k=14)) for _ in range(5)]
    rows = [(i * 3, "".join(r.choice(shared) + r.choice(" \n\t") if r.random() < 0.2 else w + " " for w in r.choices(words, k=r.randint(0, 40)))) for i in range(80)]
    rows += [(1, None), (2, "  \n"), (None, shared[0]), (4, "the " * 60), (5, "the " * 50), (7, shared[1]), (8, shared[1])]
    df = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, n int, first int").repartition(3)
    got = {x.doc_id: x for x in remove_repeated_passages(df, 5, 2).collect()}
    want = by_hand(rows, 5)
    assert {i: x.kept for i, x in got.items()} == want and len(got) == len(rows)
    assert all(x.n_words - sum(s.end - s.start for s in x.spans) == len(want[i].split(" ") if want[i] else []) for i, x in got.items())


def test_rows_with_one_id_keep_their_words(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "x a b c d e f")], "doc_id long, text string")
    assert sorted(r.kept for r in remove_repeated_passages(df, 5, 2).collect()) == ["a b c d e f", "a b c d e f", "x a b c d e f"]
    assert remove_repeated_passages(df.limit(0), 5, 2).count() == 0


def test_digest_of_the_documents(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in by_hand(rows, 13).items()}
    assert {r.doc_id: r.kept_sha256 for r in repeated_passage_digest(spark, path).collect()} == want


def test_shuffled_texts_go_before_the_ranges_are_shuffled(spark, monkeypatch):
    plans, stored = [], repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or stored(df, name))
    remove_repeated_passages(spark.createDataFrame([(i, f"{i} a b c d e f") for i in range(4)], "doc_id long, text string"), 5, 2)
    # one plan's shuffle files stay on disk until it has run
    assert not [p for p in plans if "hashpartitioning(shard" in p and "collect_list(struct(lo, lo" in p and "first, first" in p]
    assert any("hashpartitioning(shard" in p for p in plans)
