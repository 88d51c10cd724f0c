"""Critic, policy and crawl jobs against Python computations, plus record laws."""

import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sprig.plans import rollouts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def clean_steps(spark, folder):
    rows = rollouts.clean_transitions(spark, folder).collect()
    by_key = {(r.episode_id, r.step): r for r in rows}
    first_it = {}
    for r in sorted(rows, key=lambda r: (r.episode_id, -r.step)):
        first_it[r.episode_id] = r.iteration
    return by_key, first_it


def r6(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def assert_close(got, want):
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            if a is None or b is None:
                assert a is None and b is None, (k, got[k], want[k])
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], want[k])


def test_critic_report(spark, folder):
    steps, first_it = clean_steps(spark, folder)
    groups = defaultdict(list)
    for c in table(folder, "critic_scores"):
        s = steps.get((c["episode_id"], c["step"]))
        if c["idx"] != 0 or s is None:
            continue
        t1 = s.reward if s.done else (None if c["next_v1"] is None else s.reward + 0.95 * c["next_v1"])
        t2 = s.reward if s.done else (None if c["next_v2"] is None else s.reward + 0.95 * c["next_v2"])
        groups[first_it[s.episode_id]].append((c, t1, t2))
    want = {}
    for it, rows in groups.items():
        def loss(a, t):
            xs = [(c[a] - tv) ** 2 for c, t1, t2 in rows for tv in [dict(t1=t1, t2=t2, q1=c["target_q1"], q2=c["target_q2"])[t]] if tv is not None]
            return sum(xs) / len(xs) if xs else None

        vals = [len(rows), loss("q1", "t1"), loss("q2", "t2"), loss("v1", "q1"), loss("v2", "q2")]
        for s in ("q1", "q2", "v1", "v2", "target_q1", "target_q2"):
            xs = [c[s] for c, _, _ in rows]
            vals += [sum(xs) / len(xs), min(xs), max(xs), statistics.stdev(xs) if len(xs) > 1 else None]
        want[it] = tuple(r6(v) for v in vals)
    got = {r.iteration: tuple(r6(v) for v in tuple(r)[1:]) for r in rollouts.critic_report(spark, folder).collect()}
    assert_close(got, want)


def test_bc_nll_and_policy(spark, folder):
    _, first_it = clean_steps(spark, folder)
    crit = table(folder, "critic_scores")

    def lp(c):
        return sum(float(a) * b for a, b in zip(c["logprobs"] or [], c["token_mask"] or []))

    nll = defaultdict(list)
    for c in crit:
        if c["idx"] == 0 and c["episode_id"] in first_it:
            nll[first_it[c["episode_id"]]].append((lp(c), sum(c["token_mask"] or [])))
    want = {it: (len(v), r6(-sum(a for a, _ in v) / len(v)), r6(sum(b for _, b in v) / len(v))) for it, v in nll.items()}
    got = {r.iteration: (r.n_actions, r6(r.nll), r6(r.mean_tokens)) for r in rollouts.bc_nll_report(spark, folder).collect()}
    assert_close(got, want)

    best = {}
    for c in crit:
        k = (c["episode_id"], c["step"])
        score = min(c["target_q1"], c["target_q2"])
        if k not in best or (score, -c["idx"]) > (min(best[k]["target_q1"], best[k]["target_q2"]), -best[k]["idx"]):
            best[k] = c
    groups = defaultdict(list)
    for c in best.values():
        if c["episode_id"] in first_it:
            groups[(first_it[c["episode_id"]], c["token_values"] is not None)].append(c)
    want = {}
    for (it, base), rows in groups.items():
        adv = [min(c["q1"], c["q2"]) - min(c["v1"], c["v2"]) for c in rows]
        if base:
            pg, sq, res, npos = [], 0.0, 0.0, 0
            for c, a in zip(rows, adv):
                tv = c["token_values"]
                lps = c["logprobs"] or []
                mk = c["token_mask"] or []
                rs = [a - float(v) for v in tv]
                pg.append(sum(r * (float(lps[p]) if p < len(lps) else 0.0) * (mk[p] if p < len(mk) else 0) for p, r in enumerate(rs)))
                sq += sum((r * (mk[p] if p < len(mk) else 0)) ** 2 for p, r in enumerate(rs))
                res += sum(rs)
                npos += len(rs)
            vals = (-sum(pg) / len(pg), sq / npos if npos else 0.0, res / npos if npos else 0.0)
        else:
            vals = (-sum(lp(c) * a for c, a in zip(rows, adv)) / len(rows), 0.0, 0.0)
        std = statistics.stdev(adv) if len(adv) > 1 else None
        want[(it, base)] = (len(rows), r6(vals[0]), r6(vals[1]), r6(sum(adv) / len(adv)), r6(min(adv)), r6(max(adv)), r6(std), r6(vals[2]))
    got = {
        (r.iteration, r.baseline): (r.n_rows, r6(r.pg_loss), r6(r.value_loss), r6(r.adv_mean), r6(r.adv_min), r6(r.adv_max), r6(r.adv_std), r6(r.residual_mean))
        for r in rollouts.policy_report(spark, folder).collect()
    }
    assert_close(got, want)


def test_replay_sample_law(spark, folder):
    buffer = {(r.episode_id, r.step) for r in rollouts.retain_latest(spark, folder).collect()}
    draws = rollouts.replay_sample(spark, folder, n=4000, seed=5).collect()
    assert sorted(r.draw for r in draws) == list(range(1, 4001))
    assert all((r.episode_id, r.step) in buffer for r in draws)
    assert all(r.batch == -(-r.draw // 8) for r in draws)
    again = {(r.draw, r.episode_id, r.step) for r in rollouts.replay_sample(spark, folder, n=4000, seed=5).collect()}
    assert again == {(r.draw, r.episode_id, r.step) for r in draws}
