import random
import tracemalloc

import pytest

from sprig.llm import decontaminate
from sprig.llm.decontaminate import Passages, align, find_benchmark_copies, plain


def edits(a, b):
    """Fewest edits from a to any part of b, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def changed(r, text, n):
    chars = list(text)
    for _ in range(n):
        at = r.randrange(len(chars))
        chars[at : at + r.choice([0, 1])] = r.choice(["", "x", "y"])
    return "".join(chars)


def test_alignment_against_the_full_table():
    r = random.Random(1)
    for _ in range(200):
        a = "".join(r.choices("abc", k=r.randint(1, 12)))
        b = "".join(r.choices("abc", k=r.randint(0, 16)))
        assert align(a.encode(), b.encode(), len(b), len(a))[0] == edits(a, b)


def test_copies_with_few_edits_are_found_and_others_not():
    r = random.Random(2)
    words = ["rain", "soil", "fern", "leaf", "Root", "pot", "shade", "moss", "dry", "light"]

    def prose(n):
        return " ".join(r.choices(words, k=n))

    items = [(i, prose(r.randint(15, 40))) for i in range(12)]
    texts, want = [], []
    for n in range(150):
        item, passage = r.choice(items)
        k = r.choice([0, 1, 3, 8, 40])
        texts.append(f"{prose(r.randint(0, 80))} {changed(r, passage, k)}\n {prose(r.randint(0, 80))}")
        want += [(n, i) for i, t in items if edits(plain(t), plain(texts[-1])) <= min(int(len(plain(t)) * 0.1), (len(plain(t)) - 8) // 8)]
    got = list(Passages(items, 8, 0.1).find(texts))
    assert {(n, i) for n, i, *_ in got} == set(want) and len(want) > 60
    for n, i, start, end, k in got:
        assert edits(plain(dict(items)[i]), plain(texts[n])[start:end]) == k


@pytest.mark.parametrize("unit", ["a", "ab", "so dry, "])
def test_repetitive_texts_take_bounded_memory(unit):
    passage, n = unit * (1000 // len(unit)), 200_000 // len(unit)
    index = Passages([(1, passage), (2, f"{passage}x{passage[:500]}")], 8, 0.1)
    tracemalloc.start()
    found = list(index.find([unit * n]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # one copy is looked for in each band of 101 diagonals, so the next one starts within 101 of a copy's end
    assert sum(item == 1 and not k for _, item, _, _, k in found) >= 200_000 // 1101 and any(item == 2 for _, item, *_ in found)
    assert peak < 500 << 20


def test_counting_in_steps_changes_nothing(monkeypatch):
    r = random.Random(3)
    items = [(i, "".join(r.choices("ab", k=60))) for i in range(10)]
    texts = ["".join(r.choices("ab", k=500)) + items[i][1] for i in range(10)]
    whole = sorted(Passages(items, 8, 0.1).find(texts))
    monkeypatch.setattr(decontaminate, "_PAIRS", 100)
    assert sorted(Passages(items, 8, 0.1).find(texts)) == whole and len(whole) >= 10


def test_odd_rows(spark):
    text = "keep the soil of the fern moist and the light low all year"
    docs = spark.createDataFrame([(1, f"So {text.upper()}.", "x"), (2, None, "x"), (None, text, "x"), (3, "", "x"), (4, text, "x"), (4, text, "x"), (5, "é" * 200_000 + text, "x")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, text), (7, text), (8, None), (9, "fern"), (10, "")], "item_id long, text string")
    got = find_benchmark_copies(docs, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in got) == [(0, 7, 0), (1, 7, 0), (4, 7, 0), (4, 7, 0), (5, 7, 0)]
    assert find_benchmark_copies(docs, bench.limit(0)).count() == 0 == find_benchmark_copies(docs.limit(0), bench).count()
