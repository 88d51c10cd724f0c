import random
import re
import zlib
from collections import Counter

from sprig.llm.spelling import count_words, group_variants, spelling_variants


def one_edit(word):
    """Every string one inserted, deleted or replaced letter away from ``word``."""
    letters = sorted({*"abcdefghijklmnopqrstuvwxyz", *map(chr, range(0xC0, 0x100))})
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts, ratio=5):
    rows = {}
    for word, n in counts.items():
        near = sorted(((-counts[w], w) for w in one_edit(word) if w in counts))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.insert(1, root)
    return {(word, *row) for word, row in rows.items()}


def counted(docs):
    """Words of the documents, as the job counts them."""
    total = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            word = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            checksum = zlib.crc32(f"{key}:{word}".encode())
            if checksum % 199 == 0:
                word = word[: checksum % len(word)] + word[checksum % len(word) + 1 :]
            total[word] += 1
    return {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}


def test_variants_of_random_words(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé", k=draw.randrange(1, 9))): 5 ** draw.randrange(6) + draw.randrange(2) for _ in range(2500)}
    counts |= {"x" * 70 + "".join(draw.choices("ab", k=3)): 5 for _ in range(9)} | {"w" * 300: 9, "w" * 299: 90}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    rows = group_variants(words).collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == expected(counts)


def test_counts_of_odd_rows(spark):
    # made-up texts with signs and letters of other scripts inside words
    docs = [(1, "Garden GARDEN garden\u0130garden \u00c9t\u00e9\u00c9t\u00e9"), (1, "Garden"), (None, "garden"), (2, None), (3, "")]
    rows = count_words(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, n int"), min_count=1).collect()
    assert {tuple(r) for r in rows} == {("garden", 6), ("\u00c9t\u00e9\u00c9t\u00e9", 1)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_variants(count_words(empty)).count() == 0


def test_variants_in_the_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    rows = spelling_variants(spark, f"{data_dir}/sf0.01").collect()
    want = expected(counted(docs))
    assert len(rows) == len(want) > 1000 and {tuple(r) for r in rows} == want
