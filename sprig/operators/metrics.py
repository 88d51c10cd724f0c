"""Text metrics over (prediction, reference) pairs, aggregated per run and test set.

Tokenizing is native (regular expressions in the JVM).  The per-pair
statistics that need counting or alignment (clipped n-gram matches, the
METEOR exact alignment, the longest common subsequence) are computed by
small Arrow-batched pandas UDFs on the pair's two token arrays: that keeps
each pair's work inside its row and avoids shuffling one row per n-gram.
Corpus scores are then plain sums and means in one ``groupBy`` with partial
aggregation, so every run is scored in one pass over the pairs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.tokens import alnum_tokens, v13a_tokens
from sprig.session import ship_package

RUN = ("method", "model", "test_set")
MAX_ORDER = 4

OVERLAP = T.StructType(
    [T.StructField(f"m{n}", T.LongType()) for n in range(1, MAX_ORDER + 1)]
    + [T.StructField(f"p{n}", T.LongType()) for n in range(1, MAX_ORDER + 1)]
    + [T.StructField(f"r{n}", T.LongType()) for n in range(1, MAX_ORDER + 1)]
)


def _ngrams(tokens, n: int) -> Counter:
    return Counter(tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1))


@F.pandas_udf(OVERLAP)
def ngram_overlap(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    """Per pair and order n: clipped matches m_n, prediction n-grams p_n, reference n-grams r_n."""
    cols = {f"{k}{n}": [] for k in "mpr" for n in range(1, MAX_ORDER + 1)}
    for p, r in zip(pred, ref):
        p = list(p) if p is not None else []
        r = list(r) if r is not None else []
        for n in range(1, MAX_ORDER + 1):
            pc, rc = _ngrams(p, n), _ngrams(r, n)
            cols[f"m{n}"].append(sum(min(c, rc[g]) for g, c in pc.items()))
            cols[f"p{n}"].append(max(len(p) - n + 1, 0))
            cols[f"r{n}"].append(max(len(r) - n + 1, 0))
    return pd.DataFrame(cols)


def meteor_score(matches: list, n_pred: int, n_ref: int, alpha: float = 0.9, beta: float = 3.0, gamma: float = 0.5) -> float:
    """METEOR from matched (prediction, reference) positions; chunks are runs of matches adjacent in both texts."""
    m = len(matches)
    if m == 0:
        return 0.0
    matches = sorted(matches)
    chunks = 1 + sum((i1, j1) != (i0 + 1, j0 + 1) for (i0, j0), (i1, j1) in zip(matches, matches[1:]))
    precision, recall = m / n_pred, m / n_ref
    f = precision * recall / (alpha * precision + (1 - alpha) * recall)
    return f * (1 - gamma * (chunks / m) ** beta)


def meteor_exact_pair(p: list, r: list) -> float:
    """Sentence METEOR with exact matching only.

    Each token's k-th last occurrence in the prediction pairs with its k-th
    last occurrence in the reference.
    """
    pos_r: dict = {}
    for j, t in enumerate(r):
        pos_r.setdefault(t, []).append(j)
    pos_p: dict = {}
    for i, t in enumerate(p):
        pos_p.setdefault(t, []).append(i)
    matches = []
    for t, ps in pos_p.items():
        rs = pos_r.get(t)
        if not rs:
            continue
        k = min(len(ps), len(rs))
        matches.extend(zip(ps[-k:], rs[-k:]))
    return meteor_score(matches, len(p), len(r))


@F.pandas_udf(T.DoubleType())
def meteor_exact(pred: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series(
        [meteor_exact_pair(list(p) if p is not None else [], list(r) if r is not None else []) for p, r in zip(pred, ref)],
        dtype="float64",
    )


def lcs_pair(a: list, b: list) -> int:
    """Length of the longest common subsequence, one row of the table at a time."""
    if not a or not b:
        return 0
    index: dict = {}
    for j, t in enumerate(b):
        index.setdefault(t, []).append(j)
    prev = np.zeros(len(b) + 1, dtype=np.int32)
    for t in a:
        cur = prev.copy()
        for j in index.get(t, ()):
            cur[j + 1] = prev[j] + 1
        np.maximum.accumulate(cur, out=cur)
        prev = cur
    return int(prev[-1])


@F.pandas_udf(T.LongType())
def lcs_length(pred: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series(
        [lcs_pair(list(p) if p is not None else [], list(r) if r is not None else []) for p, r in zip(pred, ref)],
        dtype="int64",
    )


def with_tokens(pairs: DataFrame) -> DataFrame:
    """Add v13a tokens (case kept and lower-cased) and ROUGE tokens of both sides."""
    return pairs.select(
        "*",
        v13a_tokens(F.col("prediction")).alias("_pt"),
        v13a_tokens(F.col("reference")).alias("_rt"),
        alnum_tokens(F.col("prediction")).alias("_pa"),
        alnum_tokens(F.col("reference")).alias("_ra"),
    )


def bleu_from_sums(m: list[Column], p: list[Column], pred_len: Column, ref_len: Column) -> tuple[Column, list[Column], Column]:
    """(bleu, precisions, brevity penalty) from summed matches and prediction n-gram counts."""
    prec = [F.when(pi > 0, mi / pi) for mi, pi in zip(m, p)]
    bp = (
        F.when(pred_len == 0, F.lit(0.0))
        .when(pred_len > ref_len, F.lit(1.0))
        .otherwise(F.exp(1 - ref_len / pred_len))
    )
    all_positive = F.lit(True)
    for q in prec:
        all_positive = all_positive & F.coalesce(q > 0, F.lit(False))
    log_mean = sum(F.log(F.when(q > 0, q)) for q in prec) / len(prec)
    bleu = F.when(all_positive, bp * F.exp(log_mean)).otherwise(F.lit(0.0))
    return bleu, prec, bp


def f1(overlap: Column, n_pred: Column, n_ref: Column) -> Column:
    p = overlap / n_pred
    r = overlap / n_ref
    return F.when((overlap > 0) & (n_pred > 0) & (n_ref > 0), 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def pair_scores(pairs: DataFrame) -> DataFrame:
    """Per pair: BLEU sums, GLEU counts, METEOR, ROUGE-1/2/L F1 and the empty flag."""
    ship_package(pairs.sparkSession)
    # the per-pair statistics are CPU-bound Python; a fixed-width exchange keeps every core
    # busy (adaptive execution would otherwise merge the small pair table into a few tasks)
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = with_tokens(pairs.repartition(n, "example_id"))
    t = t.withColumn("_ov", ngram_overlap(F.col("_pt"), F.col("_rt"))).withColumn(
        "_ro", ngram_overlap(F.col("_pa"), F.col("_ra"))
    )
    t = t.withColumn("_met", meteor_exact(F.transform("_pt", F.lower), F.transform("_rt", F.lower)))
    t = t.withColumn("_lcs", lcs_length(F.col("_pa"), F.col("_ra")))
    gleu_m = sum(F.col(f"_ov.m{n}") for n in range(1, 5))
    gleu_p = sum(F.col(f"_ov.p{n}") for n in range(1, 5))
    gleu_r = sum(F.col(f"_ov.r{n}") for n in range(1, 5))
    n_pa, n_ra = F.size("_pa"), F.size("_ra")
    return t.select(
        *[c for c in pairs.columns],
        *[F.col(f"_ov.m{n}").alias(f"m{n}") for n in range(1, 5)],
        *[F.col(f"_ov.p{n}").alias(f"p{n}") for n in range(1, 5)],
        F.size("_pt").cast("bigint").alias("pred_len"),
        F.size("_rt").cast("bigint").alias("ref_len"),
        gleu_m.alias("gleu_matches"),
        F.greatest(gleu_p, gleu_r).alias("gleu_total"),
        F.col("_met").alias("meteor"),
        f1(F.col("_ro.m1"), F.col("_ro.p1"), F.col("_ro.r1")).alias("rouge1"),
        f1(F.col("_ro.m2"), F.col("_ro.p2"), F.col("_ro.r2")).alias("rouge2"),
        f1(F.col("_lcs"), n_pa, n_ra).alias("rougeL"),
        (F.col("prediction") == "").alias("_empty"),
    )


def run_report(scores: DataFrame, by: tuple[str, ...] = RUN) -> DataFrame:
    """All metrics per run and test set in one grouped aggregation of the pair scores."""
    agg = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[F.sum(f"m{n}").alias(f"_m{n}") for n in range(1, 5)],
        *[F.sum(f"p{n}").alias(f"_p{n}") for n in range(1, 5)],
        F.sum("pred_len").alias("pred_len"),
        F.sum("ref_len").alias("ref_len"),
        F.sum("gleu_matches").alias("matches"),
        F.sum("gleu_total").alias("total"),
        F.avg("meteor").alias("meteor"),
        F.avg("rouge1").alias("rouge1"),
        F.avg("rouge2").alias("rouge2"),
        F.avg("rougeL").alias("rougeL"),
        F.avg(F.col("_empty").cast("double")).alias("empty_share"),
    )
    bleu, prec, bp = bleu_from_sums(
        [F.col(f"_m{n}") for n in range(1, 5)], [F.col(f"_p{n}") for n in range(1, 5)], F.col("pred_len"), F.col("ref_len")
    )
    return agg.select(
        *by,
        "n_pairs",
        bleu.alias("bleu"),
        *[q.alias(f"p{n}") for n, q in enumerate(prec, 1)],
        bp.alias("bp"),
        F.col("pred_len").cast("bigint").alias("pred_len"),
        F.col("ref_len").cast("bigint").alias("ref_len"),
        F.when(F.col("total") > 0, F.col("matches") / F.col("total")).otherwise(F.lit(0.0)).alias("google_bleu"),
        F.col("matches").cast("bigint").alias("matches"),
        F.col("total").cast("bigint").alias("total"),
        "meteor",
        "rouge1",
        "rouge2",
        "rougeL",
        "empty_share",
    )
