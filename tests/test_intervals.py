"""Bootstrap intervals against plain resampling of whole runs."""

import numpy as np
import pytest

from sprig.operators.intervals import bootstrap_intervals
from sprig.operators.metrics import pair_scores

SCHEMA = "method string, model string, test_set string, example_id string, prediction string, reference string"


@pytest.fixture(scope="module")
def scores(spark):
    r = np.random.default_rng(4)
    words = "water the fern once its soil feels dry and keep it in shade".split()
    rows = []
    for i in range(60):
        ref = list(r.choice(words, 12))
        pred = [w if r.random() < 0.8 else "moss" for w in ref]
        rows.append(("a", "m", "t", str(i), " ".join(pred), " ".join(ref)))
    rows += [("same", "m", "t", str(i), "keep the fern dry", "keep the fern wet") for i in range(9)]
    return pair_scores(spark.createDataFrame(rows, SCHEMA)).checkpoint()


@pytest.mark.parametrize("block", [7, 4096])
def test_bounds_lie_where_direct_resampling_puts_them(scores, block):
    got = {r.method: r for r in bootstrap_intervals(scores, block=block).collect()}
    pairs = scores.where("method = 'a'").toPandas()
    stats = pairs[[*(f"m{n}" for n in range(1, 5)), *(f"p{n}" for n in range(1, 5)), "pred_len", "ref_len", "meteor"]].to_numpy(float)
    sums = stats[np.random.default_rng(1).integers(0, 60, (20_000, 60))].sum(axis=1)
    bleu = np.exp(np.log(sums[:, :4] / sums[:, 4:8]).mean(axis=1)) * np.exp(np.minimum(0, 1 - sums[:, 9] / sums[:, 8]))
    for values, low, high in ((bleu, got["a"].bleu_low, got["a"].bleu_high), (sums[:, 10] / 60, got["a"].meteor_low, got["a"].meteor_high)):
        assert 0.005 <= (values < low).mean() <= 0.055 and 0.945 <= (values < high).mean() <= 0.995
    same = got["same"]
    assert same.bleu_low == same.bleu == same.bleu_high and same.meteor_low == pytest.approx(same.meteor) == same.meteor_high


def test_partitions_do_not_matter(scores):
    assert sorted(bootstrap_intervals(scores, 50).collect()) == sorted(bootstrap_intervals(scores.repartition(5), 50).collect())
