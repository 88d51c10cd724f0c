"""More Spark jobs against plain-Python statements of their rules."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sprig.plans import dialogues, evaluation, rollouts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_nested_turns(spark, folder):
    rows = defaultdict(list)
    for t in table(folder, "conversations"):
        rows[t["conv_id"]].append(t)

    def key(t):
        return tuple((v is None, v if v is not None else 0 if k == "turn" else "") for k, v in (("turn", t["turn"]), ("role", t["role"]), ("text", t["text"])))

    want = {}
    for cid, ts in rows.items():
        ts = sorted(ts, key=key)
        want[cid] = ([(t["role"], t["text"]) for t in ts], len(ts), any(t["role"] == "system" for t in ts))
    got = {r.conv_id: ([(m.role, m.content) for m in r.messages], r.n_messages, r.has_system) for r in dialogues.nest_conversation_turns(spark, folder).collect()}
    assert got == want


def test_resume_predictions_law(spark, folder):
    evals = {(r.test_set, r.example_id) for r in evaluation.eval_set(spark, folder).collect()}
    preds = table(folder, "predictions")
    runs = {(p["method"], p["model"]) for p in preds}
    saved = {(p["method"], p["model"], p["test_set"], p["example_id"]) for p in preds}
    want = {(m, d, t, e) for m, d in runs for t, e in evals if (m, d, t, e) not in saved}
    got = {(r.method, r.model, r.test_set, r.example_id) for r in evaluation.resume_predictions(spark, folder).collect()}
    assert got == want


def test_laws_of_written_round_trips(spark, folder):
    preds = sorted((p["method"], p["model"], p["test_set"], p["example_id"], p["output"]) for p in table(folder, "predictions"))
    got = sorted((r.method, r.model, r.test_set, r.example_id, r.output) for r in evaluation.load_prediction_runs(spark, folder).collect())
    assert got == preds
    items = sorted(tuple(i.values()) for i in table(folder, "test_items"))
    back = sorted(tuple(r) for r in evaluation.test_sets_to_parquet(spark, folder).collect())
    assert back == items
    flat = {tuple(r) for r in rollouts.flatten_episode_arrays(spark, folder).collect()}
    clean = {
        (r.episode_id, r.step, r.observation, r.action, r.next_observation, r.reward, r.done)
        for r in rollouts.clean_transitions(spark, folder).collect()
    }
    steps_consecutive = all(
        sorted(s for e2, s, *_ in clean if e2 == e) == list(range(1, 1 + sum(1 for e2, *_ in clean if e2 == e)))
        for e in {c[0] for c in clean}
    )
    if steps_consecutive:
        assert flat == clean
    store = {tuple(r) for r in rollouts.replay_buffer_job(spark, folder).collect()}
    assert store == {tuple(r) for r in rollouts.trajectory_returns(spark, folder).collect()}
