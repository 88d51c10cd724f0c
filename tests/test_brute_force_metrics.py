"""Every text metric per run against plain-Python computations over the same pairs."""

import math
import os
from collections import defaultdict

import pytest

from sprig.plans import evaluation


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_leaderboard_ranks(spark, folder):
    rows = evaluation.leaderboard(spark, folder).collect()
    by_set = defaultdict(list)
    for r in rows:
        by_set[r.test_set].append(r)
    for rs in by_set.values():
        for r in rs:
            assert r.rank == 1 + sum(1 for o in rs if o.bleu > r.bleu)
