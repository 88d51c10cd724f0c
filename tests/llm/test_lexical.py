import math
import random
import re
from collections import Counter, defaultdict

from sprig.llm import lexical
from sprig.llm.lexical import benchmark_matches, search


def terms_of(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in found]


def expected(docs, items, k=10):
    """(item, rank, document, score) by scoring every document for every item."""
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = defaultdict(list)
    for i, (_, c) in enumerate(counts):
        for term in c:
            holders[term].append(i)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in set(terms_of(text)) & holders.keys():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(holders[term]) + 1)))
            for i in holders[term]:
                m = 10 + 90 * sum(counts[i][1].values()) * n_docs // length
                scores[i] += weight * (10**9 * counts[i][1][term] // (1000 * counts[i][1][term] + 8 * m))
        best = sorted((-s, counts[i][0] is None, counts[i][0] or 0) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, None if missing else key, -s) for rank, (s, missing, key) in enumerate(best, 1)]
    return sorted(rows, key=str)


def test_random_texts(spark, monkeypatch):
    draw = random.Random(4)
    words = ["Leaf", "leaf", "root", "stem-cut", "ÉTÉ", "x9", "a.b", " ", "rain\nfall", "the", "the", "of"]
    docs = [(i // 2 * 3, " ".join(draw.choices(words, k=draw.choice([1, 2, 3, 8, 60])))) for i in range(600)]
    docs += [(None, "leaf root"), (None, "leaf root"), (7, None), (8, ""), (9, "., \x00"), (11, "the " * 30_000), (12, "rare leaf")]
    items = [(1, "leaf ROOT"), (1, "leaf ROOT"), (2, "rare the of été a"), (3, None), (4, ""), (None, "x9 b nowhere"), (5, "the " * 999)]
    tables = [spark.createDataFrame([(*r, "z", 1) for r in rows], f"{key} long, text string, score string, m int").repartition(3) for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    want = expected(docs, items)
    assert sorted(map(tuple, search(*tables).collect()), key=str) == want
    monkeypatch.setattr(lexical, "_QUERY_BYTES", 12)
    assert sorted(map(tuple, search(*tables).collect()), key=str) == want
    assert search(tables[0].limit(0), tables[1]).count() == 0 and search(tables[0], tables[1].limit(0)).count() == 0


def test_benchmark_items_in_the_documents(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "benchmark")]
    docs, items = ([(r[0], r.text) for r in t.collect()] for t in tables)
    assert sorted(map(tuple, benchmark_matches(spark, f"{data_dir}/sf0.01").collect()), key=str) == expected(docs, items)
