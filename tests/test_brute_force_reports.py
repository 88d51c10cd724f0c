"""Report and split jobs against plain-Python computations from the tables."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sprig.plans import dialogues, rollouts, synthesis


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_split_sizes_follow_the_rules(spark, folder):
    sft = synthesis.sft_splits(spark, folder).groupBy("split").count().collect()
    n = sum(r["count"] for r in sft)
    hold = -(-n // 10)
    test = -(-hold // 2)
    assert {r.split: r["count"] for r in sft if r["count"]} == {k: v for k, v in {"test": test, "validation": hold - test, "train": n - hold}.items() if v}
    pref = synthesis.preference_splits(spark, folder).groupBy("split").count().collect()
    m = sum(r["count"] for r in pref)
    t = min(m, 1573)
    v = min(m - t, 1573)
    assert {r.split: r["count"] for r in pref} == {k: x for k, x in {"test": t, "validation": v, "train": m - t - v}.items() if x}
    multi = synthesis_multi = dialogues.multiturn_sft_splits(spark, folder).collect()
    k = len(multi)
    assert sum(r.split == "test" for r in multi) == -(-3 * k // 10)
    assert all(r.n_kept % 2 == 1 and 3 <= r.n_kept == len(r.messages) for r in synthesis_multi)


def _interp(xs, q):
    xs = sorted(xs)
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_filtered_rounds(spark, folder):
    clean = sorted(rollouts.clean_transitions(spark, folder).collect(), key=lambda r: (r.episode_id, -r.step))
    totals, its, phase = defaultdict(float), {}, {}
    for r in clean:
        totals[r.episode_id] += r.reward
        its[r.episode_id] = r.iteration
        phase[r.episode_id] = r.phase
    totals = {e: t for e, t in totals.items() if phase[e] == "train"}
    want = set()
    for k in sorted({its[e] for e in totals}):
        pool = [e for e in totals if its[e] <= k]
        if not pool:
            continue
        cut = _interp([totals[e] for e in pool], 0.9)
        for e in pool:
            if totals[e] >= cut:
                want.add((k, e, round(totals[e], 9), round(cut, 9)))
    got = {(r.round, r.episode_id, round(r.trajectory_reward, 9), round(r.cutoff, 9)) for r in rollouts.filtered_bc_rounds(spark, folder).collect()}
    assert got == want


def test_approximations_within_bounds(spark, folder):
    clean = sorted(rollouts.clean_transitions(spark, folder).collect(), key=lambda r: (r.episode_id, -r.step))
    totals, env = defaultdict(float), {}
    for r in clean:
        totals[r.episode_id] += r.reward
        env[r.episode_id] = r.env
    for r in rollouts.approx_return_quantiles(spark, folder).collect():
        xs = sorted(totals[e] for e in totals if env[e] == r.env)
        assert r.n_episodes == len(xs)
        for q, phi in ((r.q50, 0.5), (r.q90, 0.9)):
            assert q in xs
            tol = math.ceil(0.01 * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert any(abs(k - phi * len(xs)) <= tol + 1 for k in ranks)
    import datetime as dt

    weeks, counts = defaultdict(set), defaultdict(int)
    for d in table(folder, "dialogues"):
        ts = d["created_at"].astimezone(dt.timezone.utc)
        monday = (ts - dt.timedelta(days=ts.weekday())).date()
        counts[monday] += 1
        firsts = [m for m in d["messages"] if (m["role"] or "") != "system"]
        if firsts and firsts[0]["content"] is not None:
            weeks[monday].add(firsts[0]["content"])
    got = {r.week: (r.n_dialogues, r.approx_openers) for r in dialogues.approx_distinct_openers(spark, folder).collect()}
    assert set(got) == set(counts)
    for w, (n, approx) in got.items():
        exact = len(weeks[w])
        assert n == counts[w]
        assert abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_split_sizes_and_length_filter(spark, folder):
    sizes = {(r.dataset, r.split): r.n_rows for r in synthesis.split_sizes(spark, folder).collect()}
    assert set(sizes) == {(d, s) for d in ("sft", "preference") for s in ("train", "validation", "test")}
    n_sft = synthesis.sft_records(spark, folder).count()
    hold = -(-n_sft // 10)
    assert (sizes[("sft", "test")], sizes[("sft", "validation")], sizes[("sft", "train")]) == (-(-hold // 2), hold - -(-hold // 2), n_sft - hold)
    prefs = synthesis.preference_splits(spark, folder).collect()
    m = len(prefs)
    assert sizes[("preference", "test")] == min(m, 1573)
    kept = {r.example_id for r in synthesis.preference_length_filter(spark, folder).collect()}
    want = {r.example_id for r in prefs if len(r.prompt) + len(r.chosen) <= 512 and len(r.prompt) + len(r.rejected) <= 512}
    assert kept == want
