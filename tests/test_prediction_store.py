"""Prediction runs that are completed in steps, with stops and failing calls."""

import tempfile

import pytest

from sprig.plans import models
from sprig.sources import batches

ITEMS = [(f"e{i}", "qa" if i % 2 else "preference", f"Why {i}?", None if i % 7 == 0 else f"because {i}") for i in range(60)]
SAVED = [("sft", "big", "qa", f"e{i}", f"out {i}", None) for i in range(1, 30, 4)] * 2 + [("dpo", "small", "preference", "e2", None, None)]


def model(unreadable=()):
    class Model:
        def generate(self, prompts, **params):
            if any(f" {n}?" in p for p in prompts for n in unreadable):
                raise ValueError("unreadable prompt")
            return [p.upper() for p in prompts]

    return Model


@pytest.fixture(scope="module")
def tables(spark):
    saved = spark.createDataFrame(SAVED, "method string, model string, test_set string, example_id string, output string, created_at timestamp")
    return saved, spark.createDataFrame(ITEMS, "example_id string, test_set string, question string, answer string")


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def expected():
    kept = {r[:4] for r in SAVED}
    new = [(m, d, t, e, f"QUESTION: {q.upper()}\nANSWER: ", True) for m, d in (("sft", "big"), ("dpo", "small")) for e, t, q, a in ITEMS if a and (m, d, t, e) not in kept]
    return sorted(map(repr, [*[(*r[:5], False) for r in SAVED], *new]))


@pytest.mark.parametrize("stop", range(5))
def test_a_stopped_job_goes_on(spark, tables, monkeypatch, stop):
    store, written = tempfile.mkdtemp(prefix="run-"), []

    def stopping(rows, path, name):
        if len(written) == stop:
            # rows in place, but the batch was never finished
            rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/{name}-broken")
            raise KeyboardInterrupt
        written.append(name)
        batches.append_batch(rows, path, name)

    with monkeypatch.context() as patch:
        patch.setattr(models, "append_batch", stopping)
        with pytest.raises(KeyboardInterrupt):
            models.complete_prediction_runs(*tables, model(), store)
    assert rows(models.complete_prediction_runs(*tables, model(), store)) == expected()
    assert rows(models.complete_prediction_runs(*tables, model(), store)) == expected()


def test_failed_items_are_tried_again(spark, tables):
    store = tempfile.mkdtemp(prefix="run-")
    first = rows(models.complete_prediction_runs(*tables, model(unreadable=(3, 5, 12)), store))
    assert first == [r for r in expected() if not any(f"WHY {n}?" in r for n in (3, 5, 12))]
    assert rows(models.complete_prediction_runs(*tables, model(), store)) == expected()


def test_empty_tables(spark, tables):
    saved, items = tables
    assert models.complete_prediction_runs(saved.limit(0), items, model(), tempfile.mkdtemp(prefix="run-")).count() == 0
    assert models.complete_prediction_runs(saved, items.limit(0), model(), tempfile.mkdtemp(prefix="run-")).count() == len(SAVED)
