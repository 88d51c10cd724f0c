"""METEOR with all matching stages: equal words, equal stems, and words of one synonym set."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.tokens import v13a_tokens
from sprig.operators.metrics import RUN, meteor_score
from sprig.session import ship_package

STAGES = ("exact_matches", "stem_matches", "synonym_matches")


def word_table(stems: DataFrame, synonyms: DataFrame) -> DataFrame:
    """``word``, its ``stem`` (null: the word itself) and the ``sets`` of synonyms that hold it."""
    sets = synonyms.select("set_id", F.explode("words").alias("word")).groupBy("word").agg(F.collect_set("set_id").alias("sets"))
    return stems.groupBy("word").agg(F.min("stem").alias("stem")).join(sets, "word", "full")


def align(prediction: list, reference: list, stems: dict, sets: dict) -> tuple[list[tuple[int, int]], list[int]]:
    """Matched positions and the number of matches of each stage.

    A stage takes the free words of the prediction from last to first; each gets the last free word of the reference
    that shares a key with it: the word, its stem, or a synonym set.
    """
    free, taken, matches, counts = list(range(len(prediction)))[::-1], set(), [], []
    for keys in (lambda w: (w,), lambda w: (stems.get(w, w),), lambda w: sets.get(w, ())):
        places = defaultdict(list)
        for j, word in enumerate(reference):
            if j not in taken:
                for key in keys(word):
                    places[key].append(j)
        left = []
        for i in free:
            found = -1
            for key in keys(prediction[i]):
                while places[key] and places[key][-1] in taken:
                    places[key].pop()
                found = max(found, places[key][-1] if places[key] else -1)
            if found < 0:
                left.append(i)
            else:
                taken.add(found)
                matches.append((i, found))
        counts.append(len(free) - len(left))
        free = left
    return matches, counts


@F.pandas_udf(T.StructType([T.StructField("meteor", T.DoubleType()), *[T.StructField(c, T.LongType()) for c in STAGES]]))
def _scores(predictions: pd.Series, references: pd.Series, entries: pd.Series) -> pd.DataFrame:
    rows = []
    for prediction, reference, words in zip(predictions, references, entries):
        known = [] if words is None else words
        stems = {w["word"]: w["stem"] for w in known if w["stem"] is not None}
        sets = {w["word"]: list(w["sets"]) for w in known if w["sets"] is not None}
        matches, counts = align(list(prediction), list(reference), stems, sets)
        rows.append((meteor_score(matches, len(prediction), len(reference)), *counts))
    return pd.DataFrame(rows, columns=["meteor", *STAGES])


def staged_scores(pairs: DataFrame, stems: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Each pair's run and item with its ``meteor`` score and the matches of every stage.

    The different words of a pair look up their stems and sets by a join, which broadcasts the word tables only while
    they are small.  ``pairs`` has one row for each run and item.
    """
    ship_package(pairs.sparkSession)
    key = [*RUN, "example_id"]
    tokens = pairs.select(*key, *[F.transform(v13a_tokens(F.col(c)), F.lower).alias(c) for c in ("prediction", "reference")])
    words = tokens.select(*key, F.explode(F.array_union("prediction", "reference")).alias("word"))
    entries = words.join(word_table(stems, synonyms), "word").groupBy(*key).agg(F.collect_list(F.struct("word", "stem", "sets")).alias("entries"))
    return tokens.join(entries, key, "left").select(*key, _scores("prediction", "reference", "entries").alias("s")).select(*key, "s.*")


def staged_report(scores: DataFrame) -> DataFrame:
    """Mean score, number of pairs and the summed matches of every stage, per run and test set."""
    return scores.groupBy(*RUN).agg(F.avg("meteor").alias("meteor"), F.count("*").alias("n_pairs"), *[F.sum(c).alias(c) for c in STAGES])
