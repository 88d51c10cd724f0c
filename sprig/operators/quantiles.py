"""Exact quantiles of everything seen so far, for every step of an order, without pairing values with later steps.

Equal values are counted first.  The counts fall into bins of about equal weight; running sums over the bins tell in
which bin the quantile of each step lies and at which place.  Only that bin's counts are then merged, step by step, so
no task holds more than a bin of the different values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprig.session import ship_package, work_path
from sprig.sources.files import read_parquet, write_parquet

BINS = 256


def _place_in_bins(fraction: float):
    """For each step: the bins that hold the two values around the quantile, and their places in them."""

    def run(counts: pd.DataFrame) -> pd.DataFrame:
        pool, rows = np.zeros(BINS + 1, np.int64), []
        for step, new in counts.groupby("step"):
            np.add.at(pool, new["bin"].to_numpy(), new["n"].to_numpy())
            ends = np.cumsum(pool)
            at = (int(ends[-1]) - 1) * (1.0 - fraction)
            for side, rank in enumerate((math.floor(at), math.ceil(at))):
                chosen = int(np.searchsorted(ends, rank, "right"))
                before = int(ends[chosen] - pool[chosen])
                rows.append((counts["grp"].iloc[0], step, chosen, side, rank - before, before, int(ends[-1]), at))
        return pd.DataFrame(rows, columns=["grp", "step", "bin", "side", "place", "before", "n", "at"])

    return run


def _values_in_bin(counts: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """The value at each place of the bin's counts up to its step, with the number of smaller ones and of those up to it."""
    values, index = np.unique(counts["value"].to_numpy(), return_inverse=True)
    order = np.argsort(counts["step"].to_numpy(), kind="stable")
    steps, index, n = counts["step"].to_numpy()[order], index[order], counts["n"].to_numpy()[order]
    places = places.sort_values("step")
    pool, merged, rows = np.zeros(len(values), np.int64), 0, []
    for step, place, before in zip(places["step"], places["place"], places["before"]):
        upto = int(np.searchsorted(steps, step, "right"))
        np.add.at(pool, index[merged:upto], n[merged:upto])
        merged = upto
        ends = np.cumsum(pool)
        i = int(np.searchsorted(ends, place, "right"))
        rows.append((values[i], before + ends[i] - pool[i], before + ends[i]))
    found = pd.DataFrame(rows, columns=["value", "smaller", "upto"], index=places.index)
    return pd.concat([places[["grp", "step", "side", "n", "at"]], found], axis=1)


def running_quantiles(rows: DataFrame, group: str, step: str, value: str, fraction: float) -> DataFrame:
    """``group``, ``step``, ``n``, ``cutoff`` and ``n_kept`` for each step that a group has.

    ``cutoff`` is the linearly interpolated quantile at ``1 - fraction`` of the group's values up to the step, ``n``
    their number, and ``n_kept`` how many reach the cutoff.  ``step`` is an integer; rows with a null are left out.
    """
    spark = rows.sparkSession
    ship_package(spark)
    named = rows.select(F.col(group).alias("grp"), F.col(step).cast("long").alias("step"), F.col(value).cast("double").alias("value")).dropna()
    counts = named.groupBy("grp", "step", "value").agg(F.count("*").alias("n"))
    grid = counts.groupBy("grp").agg(F.percentile_approx("value", [i / BINS for i in range(1, BINS)], 10 * BINS).alias("grid"))
    binned = counts.join(grid, "grp").select("grp", "step", "value", "n", F.size(F.filter("grid", lambda g: g < F.col("value"))).alias("bin"))
    # approximate bounds may differ between runs: they are used once and the bins kept
    binned = read_parquet(spark, write_parquet(binned, work_path(spark, "binned-counts")))
    per_bin = binned.groupBy("grp", "step", "bin").agg(F.sum("n").alias("n"))
    kind = named.schema["grp"].dataType.simpleString()
    places = per_bin.groupBy("grp").applyInPandas(
        _place_in_bins(fraction), f"grp {kind}, step long, bin int, side int, place long, before long, n long, at double"
    )
    found = binned.groupBy("grp", "bin").cogroup(places.groupBy("grp", "bin")).applyInPandas(
        _values_in_bin, f"grp {kind}, step long, side int, n long, at double, value double, smaller long, upto long"
    )
    sides = [F.max(F.when(F.col("side") == side, F.struct("value", "smaller", "upto"))).alias(name) for side, name in enumerate(("low", "high"))]
    low, high, at = F.col("low.value"), F.col("high.value"), F.col("at")
    cutoff = F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)
    below = F.when(F.col("cutoff") <= low, F.col("low.smaller")).when(F.col("cutoff") <= high, F.col("high.smaller")).otherwise(F.col("high.upto"))
    return (
        found.groupBy("grp", "step").agg(F.first("n").alias("n"), F.first("at").alias("at"), *sides)
        .withColumn("cutoff", cutoff)
        .select(F.col("grp").alias(group), F.col("step").cast(rows.schema[step].dataType).alias(step), "n", "cutoff", (F.col("n") - below).alias("n_kept"))
    )
