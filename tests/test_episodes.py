"""Openings of new episodes and the replay store's laws."""

from collections import Counter

from sprig.plans.episodes import draw_openings, offline_replay_store


def test_openings_are_uniform_and_reproducible(spark):
    # prompts made up for the test
    prompts = spark.createDataFrame([(f"q{i % 10}",) for i in range(35)] + [(None,)], "prompt string")
    rows = draw_openings(prompts, 100, 32, 5).collect()
    assert len({(r.iteration, r.episode) for r in rows}) == len(rows) == 3200
    counts = Counter(r.prompt for r in rows)
    assert len(counts) == 10 and sum((n - 320) ** 2 / 320 for n in counts.values()) < 27.9  # chi-square, 9 degrees, 0.001
    assert all(r.observation == f"Helper: Hello, how can I help you today?\nUser: {r.prompt}\n" for r in rows)
    again = draw_openings(prompts.distinct().repartition(7), 100, 32, 5).collect()
    assert sorted(rows) == sorted(again)
    assert draw_openings(prompts.limit(0)).count() == 0


def test_each_guess_observes_what_the_last_step_left(spark, sf001):
    steps = {(r.episode_id, r.step): r for r in offline_replay_store(spark, sf001).where("env = 'guess'").collect()}
    later = [(k, r) for k, r in steps.items() if k[1] > 1]
    assert later and all(r.observation == steps[e, s - 1].next_observation for (e, s), r in later)
