import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprig.operators import critics as cr
from sprig.operators import rollouts as ro


def steps_frame(spark, rows):
    t0 = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(e, s, it, "train", env, "o", "a", "n", float(r), d, t0 + dt.timedelta(minutes=m)) for e, s, it, env, r, d, m in rows],
        "episode_id long, step int, iteration int, phase string, env string, observation string, action string, "
        "next_observation string, reward double, done boolean, logged_at timestamp",
    )


def test_returns_example(spark):
    rows = [(1, s, 0, "chat", r, s == 5, s) for s, r in zip(range(1, 6), [-1, -1, -1, 1, 2])]
    out = sorted(ro.with_returns(steps_frame(spark, rows)).select("step", "trajectory_reward", "mc_return").collect())
    assert [r.trajectory_reward for r in out] == [0.0] * 5
    assert [r.mc_return for r in out] == pytest.approx([-0.3661125, 0.66725, 1.755, 2.9, 2.0])


def test_clean_transitions_dedupes_and_cuts(spark):
    rows = [
        (1, 1, 0, "chat", -1, False, 5),
        (1, 1, 0, "chat", -1, False, 1),
        (1, 2, 0, "chat", 2, True, 2),
        (1, 3, 0, "chat", 0, True, 3),
        (2, 1, 0, "chat", 1, False, 0),
    ]
    out = sorted((r.episode_id, r.step, r.logged_at.minute) for r in ro.clean_transitions(steps_frame(spark, rows)).collect())
    assert out == [(1, 1, 1), (1, 2, 2), (2, 1, 0)]


def test_quantile_cutoff(spark):
    rows = [(e, 1, 0, "chat", r, True, 0) for e, r in zip(range(5), [-5, -1, 0, 1, 2])]
    out = ro.top_episodes(steps_frame(spark, rows)).collect()
    assert [(r.episode_id, r.cutoff) for r in out] == [(4, pytest.approx(1.6))]


def test_retain_latest_positions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    rows = [(e, 1, e // 2, "chat", 0, True, 0) for e in range(40)]
    out = sorted((r.pos, r.episode_id) for r in ro.retain_latest(steps_frame(spark, rows), 7).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert out == [(i + 1, 33 + i) for i in range(7)]


def test_critic_formulas(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, "a", 0.8, 0.6, 0.5, 0.7, 0.2, 0.3), (1, 1, 1, "b", 0.0, 0.0, 0.0, 0.0, 0.7, 0.9), (1, 1, 2, "c", 0.0, 0.0, 0.0, 0.0, 0.7, 0.8)],
        "episode_id long, step int, idx int, action string, q1 double, q2 double, v1 double, v2 double, target_q1 double, target_q2 double",
    )
    adv = cr.with_advantage(df).where("idx = 0").first().advantage
    assert adv == pytest.approx(0.1)
    best = cr.best_of_n(df).first()
    assert (best.idx, best.n_candidates) == (1, 3)
    td = df.select(
        cr.td_target(F.lit(1.0), F.lit(False), F.lit(2.0), 0.95).alias("a"), cr.td_target(F.lit(1.0), F.lit(True), F.lit(2.0), 0.95).alias("b")
    ).first()
    assert (td.a, td.b) == (pytest.approx(2.9), 1.0)
