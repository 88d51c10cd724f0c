"""Positions, quantiles and logs that cover everything up to a step."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprig.functions.ordering import with_ordered_positions
from sprig.operators.quantiles import running_quantiles
from sprig.plans import rollouts
from sprig.sources.tables import read_table


def test_running_quantiles_of_many_different_values(spark):
    draw = random.Random(8)
    rows = [("ab"[i % 3 > 0], draw.randrange(30), draw.choice([draw.gauss(0, 9), 1.5, -2.0])) for i in range(9000)] + [("c", 4, 1.0), ("a", None, 1.0)]
    got = running_quantiles(spark.createDataFrame(rows, "env string, round int, total double"), "env", "round", "total", 0.1).collect()
    assert len(got) == len({r[:2] for r in rows if r[1] is not None})
    for r in got:
        pool = np.array([v for env, k, v in rows if env == r.env and k is not None and k <= r["round"]])
        assert r.n == len(pool) and r.cutoff == pytest.approx(np.quantile(pool, 0.9)) and r.n_kept == (pool >= r.cutoff).sum()


def test_positions_without_reused_exchanges(spark):
    rows = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("k"), F.repeat(F.lit("x"), 50).alias("payload")).repartition(9)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_ordered_positions(rows, ["k"]).select("k", "position", "payload").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted((r.position, r.k) for r in got) == [(i + 1, i) for i in range(50_000)]


def test_past_rows_of_the_training_log_stay(spark, data_dir):
    steps, log = read_table(spark, f"{data_dir}/sf0.001", "transitions"), f"{tempfile.mkdtemp(prefix='run-')}/log"
    # whole episodes, so that no episode grows later
    late = steps.groupBy("episode_id").agg(F.max("iteration").alias("last")).where("last > 90").select("episode_id")
    rollouts.append_training_log(steps.join(late, "episode_id", "left_anti"), log)
    before = set(map(tuple, spark.read.parquet(log).collect()))
    rollouts.append_training_log(steps, log)
    rollouts.append_training_log(steps, log)
    after = list(map(tuple, spark.read.parquet(log).collect()))
    assert 0 < len(before) < len(after) == len(set(after)) and before < set(after)
    whole = rollouts.rollout_training_log(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(repr, map(tuple, whole))) == sorted(map(repr, after))


def test_minibatches_do_not_depend_on_partitions(spark, data_dir):
    from sprig.operators.rollouts import clean_transitions, update_minibatches

    steps = clean_transitions(read_table(spark, f"{data_dir}/sf0.001", "transitions"))
    key = lambda df: sorted((r.iteration, r.draw, r.batch, r.episode_id, r.step) for r in df.collect())
    first = key(update_minibatches(steps, capacity=50, batches=3))
    assert first == key(update_minibatches(steps.repartition(7, "step"), capacity=50, batches=3))
    began = {r.episode_id: r.iteration for r in steps.where("step = 1").collect()}
    assert first and all(began.get(episode, 0) <= k for k, _, _, episode, _ in first)
