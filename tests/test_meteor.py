"""METEOR with stems and synonyms against the rule followed word by word."""

import random

import pytest

from sprig.functions.tokens import v13a_tokens
from sprig.operators.metrics import meteor_exact_pair
from sprig.operators.meteor import staged_report, staged_scores
from sprig.plans import evaluation
from sprig.sources.tables import read_table

PAIR = "method string, model string, test_set string, example_id string, prediction string, reference string"
STEMS, SETS = "word string, stem string", "set_id long, words array<string>"


def by_hand(prediction, reference, stems, sets):
    """Score and matches per stage, comparing every two free words."""
    fits = [
        lambda a, b: a == b,
        lambda a, b: stems.get(a, a) == stems.get(b, b),
        lambda a, b: any(a in words and b in words for words in sets),
    ]
    free, matches, counts = set(range(len(reference))), {}, []
    for stage in fits:
        before = len(matches)
        for i in reversed(range(len(prediction))):
            found = [j for j in free if i not in matches and stage(prediction[i], reference[j])]
            if found:
                matches[i] = max(found)
                free.remove(max(found))
        counts.append(len(matches) - before)
    m = len(matches)
    if not m:
        return (0.0, *counts)
    chunks = sum(i - 1 not in matches or matches[i - 1] != j - 1 for i, j in matches.items())
    p, r = m / len(prediction), m / len(reference)
    return (p * r / (0.9 * p + 0.1 * r) * (1 - 0.5 * (chunks / m) ** 3), *counts)


def test_random_words(spark):
    draw = random.Random(2)
    stems = {"leaves": "leaf", "leafy": "leaf", "watering": "water", "watered": "water", "dies": "die"}
    sets = [["wet", "damp", "moist"], ["die", "wilt"], ["damp", "humid", "damp"], ["wilt", "droop"], ["alone"], ["Wet", "dry"]]
    words = [*stems, *{w for s in sets for w in s}, "leaf", "water", "the", "the"]
    texts = [[" ".join(draw.choices(words, k=draw.choice([0, 1, 4, 12]))) for _ in "pr"] for _ in range(400)]
    pairs = spark.createDataFrame([("m", "x", "t", str(i), *pair) for i, pair in enumerate(texts)], PAIR)
    tables = spark.createDataFrame(list(stems.items()), STEMS), spark.createDataFrame(list(enumerate(sets)), SETS)
    got = {int(r.example_id): (r.meteor, r.exact_matches, r.stem_matches, r.synonym_matches) for r in staged_scores(pairs, *tables).collect()}
    want = [by_hand(p.lower().split(), r.lower().split(), stems, sets) for p, r in texts]
    assert len(got) == 400 and all(got[i] == pytest.approx(w) for i, w in enumerate(want))
    assert min(sum(w[k] for w in want) for k in (1, 2, 3)) > 50


def test_without_word_tables_only_equal_words_match(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairs = evaluation.scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    empty = spark.createDataFrame([], STEMS), spark.createDataFrame([], SETS)
    got = {(r.method, r.model, r.test_set): (r.meteor, r.n_pairs) for r in staged_report(staged_scores(pairs, *empty)).collect()}
    want = {(r.method, r.model, r.test_set): (r.meteor, r.n_pairs) for r in evaluation.meteor_exact(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_report_of_saved_runs(spark, data_dir, part):
    folder = f"{data_dir}/{part}"
    stems = {r.word: r.stem for r in read_table(spark, folder, "word_stems").collect()}
    sets = [r.words for r in read_table(spark, folder, "synonym_sets").collect() if r.words]
    pairs = evaluation.scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    runs = {}
    for r in pairs.select("*", v13a_tokens("prediction").alias("p"), v13a_tokens("reference").alias("r")).collect():
        found = by_hand([w.lower() for w in r.p], [w.lower() for w in r.r], stems, sets)
        runs.setdefault((r.method, r.model, r.test_set), []).append(found)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in evaluation.meteor_full(spark, folder).collect()}
    assert got.keys() == runs.keys()
    for run, scores in runs.items():
        means = [sum(s[0] for s in scores) / len(scores), len(scores), *[sum(s[k] for s in scores) for k in (1, 2, 3)]]
        assert got[run] == pytest.approx(means)


def test_equal_words_match_from_the_end():
    assert meteor_exact_pair("a x b".split(), "a b".split()) == pytest.approx(0.476190, abs=1e-6)
