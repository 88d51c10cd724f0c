import random

from sprig.llm import neighbours
from sprig.llm.neighbours import bands_for, near_duplicates, similar_documents


def classes(rows, n, similarity):
    """Links by comparing all pairs, joined into classes."""
    sets = {}
    for i, t in rows:
        w = (t or "").split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    seen = {i: {frozenset(s)} for i, s in sets.items()}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                for x, y in ((a, b), (b, a)):
                    links[x] += frozenset(sets[y]) not in seen[x]
                    seen[x].add(frozenset(sets[y]))
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    return label, links


def near(r, text, k):
    words = text.split()
    for _ in range(k):
        words[r.randrange(len(words))] = r.choice("pqrs")
    return " ".join(words)


def test_classes_and_links_match_all_pairs(spark):
    r = random.Random(4)
    base = [" ".join(r.choices("abcdefghijklmno", k=r.randint(60, 150))) for _ in range(40)]
    rows = list(enumerate(base + [near(r, r.choice(base), r.choice([0, 1, 1, 2, 4])) for _ in range(60)]))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "a  b\n"), (204, "a c")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int").repartition(4)
    got = {x.doc_id: x for x in near_duplicates(df, recall=0.99999).collect()}
    label, links = classes(rows, 5, 0.8)
    assert {i: x.class_id for i, x in got.items()} == label
    assert {i: x.links for i, x in got.items()} == links


def test_one_large_group_is_one_class(spark):
    r = random.Random(6)
    text = " ".join(r.choices("abcdefghijklmno", k=300))
    rows = [(i, near(r, text, 2)) for i in range(10, 210)] + [(i, " ".join(r.choices("tuvwxyz", k=80))) for i in range(300, 320)]
    got = {x.doc_id: x for x in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].class_id == 10 and got[i].links for i in range(10, 210)) and all(got[i].class_id == i for i in range(300, 320))


def test_links_of_a_large_group_match_all_pairs_in_one_block_or_many(spark, monkeypatch):
    r = random.Random(8)
    text = " ".join(r.choices("abcdefghijklmno", k=200))
    rows = [(i, near(r, text, r.randint(1, 5))) for i in range(90)] + [(i, near(r, text[:200], 1)) for i in range(90, 95)]
    label, links = classes(rows, 5, 0.8)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (neighbours._BLOCK, 20_000):
        monkeypatch.setattr(neighbours, "_BLOCK", size)
        got = {x.doc_id: x for x in near_duplicates(df, recall=0.99999).collect()}
        assert {i: x.class_id for i, x in got.items()} == label
        assert {i: x.links for i, x in got.items()} == links


def test_odd_rows_and_recall(spark, data_dir):
    assert (1 - 0.8**5) ** bands_for(0.8, 0.995, 5) <= 0.005
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y"), (2, None)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.class_id or 0) for x in near_duplicates(df).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert near_duplicates(df.limit(0)).count() == 0
    assert similar_documents(spark, f"{data_dir}/sf0.001").count() == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
