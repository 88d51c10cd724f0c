"""Bootstrap intervals of corpus scores, drawn block by block.

A resample of a run draws as many pairs as the run has.  How many of them fall into each block of pairs is drawn
first, then the pairs within a block, so the draw is exact and a task never holds more than one block.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprig.functions.ordering import seeded_hash, with_positions
from sprig.operators.metrics import RUN, bleu_from_sums, run_report
from sprig.session import checkpoint_root, ship_package

_STATS = [*(f"m{n}" for n in range(1, 5)), *(f"p{n}" for n in range(1, 5)), "pred_len", "ref_len", "meteor"]


def draw_counts(n: int, block: int, number: int, resamples: int, seed: list[int]) -> np.ndarray:
    """How often each pair of one block is drawn (a row for each resample) when ``n`` pairs are cut into blocks."""
    sizes = np.full(-(-n // block), block)
    sizes[-1] = n - block * (len(sizes) - 1)
    share = np.random.default_rng(seed).multinomial(n, sizes / n, size=resamples)[:, number]
    return np.random.default_rng([*seed, number]).multinomial(share, np.full(sizes[number], 1 / sizes[number]))


def bootstrap_intervals(scores: DataFrame, resamples: int = 1000, level: float = 0.95, seed: int = 7, block: int = 4096) -> DataFrame:
    """BLEU and mean METEOR of each run and test set with the interval that holds ``level`` of the resampled scores.

    ``scores`` has one row for each pair, as ``pair_scores`` gives them.  The same seed and pairs give the same rows.
    """
    ship_package(scores.sparkSession)
    checkpoint_root(scores.sparkSession)
    scores = scores.withColumn("_order", seeded_hash(seed, "example_id")).checkpoint()
    numbered = with_positions(scores, "_order", ["example_id", "prediction", "reference"], "_position", "_n", group_cols=list(RUN))

    def draw(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("_position")
        counts = draw_counts(int(pairs["_n"].iloc[0]), block, int(key[-1]), resamples, [seed, crc32("\0".join(map(str, key[:-1])).encode())])
        sums = pd.DataFrame(counts @ pairs[_STATS].to_numpy(float), columns=_STATS)
        for i, name in enumerate(RUN):
            sums.insert(i, name, key[i])
        sums.insert(len(RUN), "resample", range(resamples))
        return sums

    schema = ", ".join([*(f"{c} string" for c in RUN), "resample int", *(f"{c} double" for c in _STATS)])
    blocks = numbered.select(*RUN, "_position", "_n", *_STATS, F.floor((F.col("_position") - 1) / block).alias("_block"))
    drawn = blocks.groupBy(*RUN, "_block").applyInPandas(draw, schema).groupBy(*RUN, "resample").agg(*[F.sum(c).alias(c) for c in _STATS])
    bleu, _, _ = bleu_from_sums([F.col(f"m{n}") for n in range(1, 5)], [F.col(f"p{n}") for n in range(1, 5)], F.col("pred_len"), F.col("ref_len"))
    report = run_report(scores).select(*RUN, "n_pairs", "bleu", "meteor")
    ends = [(1 - level) / 2, (1 + level) / 2]
    bounds = (
        drawn.select(*RUN, bleu.alias("_b"), F.col("meteor").alias("_m"))
        .groupBy(*RUN)
        .agg(F.percentile("_b", F.array(*map(F.lit, ends))).alias("_b"), F.percentile("_m", F.array(*map(F.lit, ends))).alias("_m"))
    )
    return report.join(bounds, list(RUN)).select(
        *RUN,
        "n_pairs",
        "bleu",
        F.col("_b")[0].alias("bleu_low"),
        F.col("_b")[1].alias("bleu_high"),
        "meteor",
        (F.col("_m")[0] / F.col("n_pairs")).alias("meteor_low"),
        (F.col("_m")[1] / F.col("n_pairs")).alias("meteor_high"),
    )
