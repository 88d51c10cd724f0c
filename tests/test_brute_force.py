"""Spark jobs against plain-Python statements of their rules, on the sf0.01 tables."""

import os

import pyarrow.parquet as pq
import pytest

from sprig.plans import games


@pytest.fixture(params=["sf0.01", "odd"])
def sf001(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(sf001, name):
    return pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()


def unique_requests(rows, task):
    seen = {}
    for r in rows:
        if r["task"] == task and r["request_id"] not in seen:
            seen[r["request_id"]] = r
    return seen.values()


def test_bc_examples(spark, sf001):
    want = set()
    for g in table(sf001, "game_transcripts"):
        for i, line in enumerate(g["lines"]):
            want.add((g["episode_id"], i, "Questions:\n" + "\n".join(g["lines"][:i]), line.split("?")[0] + "?\n"))
    got = {tuple(r) for r in games.bc_examples(spark, sf001).collect()}
    assert got == want
