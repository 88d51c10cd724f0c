"""Stream results equal the batch computation over the same table, however it is stored, also after a stop."""

import tempfile
from itertools import islice

import pandas as pd
import pytest

from sprig.operators import rollouts as ro
from sprig.plans import streams
from sprig.sources.tables import read_table
from sprig.streaming import rollouts as st


@pytest.fixture(params=[1, 10])
def steps(spark, data_dir, request):
    """The steps in some files, in an order that has nothing to do with time."""
    path = tempfile.mkdtemp(prefix="run-") + "/transitions.parquet"
    read_table(spark, f"{data_dir}/sf0.001", "transitions").repartition(request.param, "step", "episode_id").write.parquet(path)
    return read_table(spark, path.removesuffix("/transitions.parquet"), "transitions")


def tidy(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@pytest.fixture
def stopping(monkeypatch):
    """Lets a job take two periods of its stream, then stops it."""

    def stop(job):
        whole = st.streams_in_time_order

        def broken(spark, path):
            yield from islice(whole(spark, path), 2)
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(st, "streams_in_time_order", broken)
            with pytest.raises(KeyboardInterrupt):
                job()

    return stop


def test_reward_windows(spark, steps, stopping):
    base = tempfile.mkdtemp(prefix="run-")
    stopping(lambda: streams.reward_windows(steps, base))
    written = tidy(spark.read.parquet(f"{base}/windows"))
    got, want = tidy(streams.reward_windows(steps, base)), tidy(st.hourly_reward_stats(steps))
    assert got == want and len({row[:3] for row in got}) == len(got)
    # closed windows were written before the stop and not again
    closed = tidy(spark.read.parquet(f"{base}/windows"))
    assert set(written) < set(closed) <= set(want) and len(set(closed)) == len(closed)


def test_episode_returns(steps, stopping):
    base = tempfile.mkdtemp(prefix="run-")
    stopping(lambda: streams.ordered_episode_returns(steps, base))
    want = tidy(st.episode_returns_batch(ro.clean_transitions(steps)))
    assert tidy(streams.ordered_episode_returns(steps, base)) == want
    assert tidy(streams.ordered_episode_returns(steps, base)) == want


class HeldState:
    """Stands in for the group state that Spark hands to a state function."""

    exists, hasTimedOut, watermark, timer = False, False, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists = False

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.timer = at


def test_one_call_holds_many_episodes():
    hour, state, fn = 3_600_000, HeldState(), st.episode_state_fn(0.5, 3_600_000)

    def call(rows, watermark=0, timed_out=False):
        state.watermark, state.hasTimedOut = watermark, timed_out
        made = pd.DataFrame(rows, columns=["episode_id", "step", "reward", "done", "logged_at"])
        made["logged_at"] = pd.to_datetime(made["logged_at"], unit="ms")
        pdfs = iter([made[:2], made[2:]])
        return sorted(tuple(r) for out in fn((0,), pdfs, state) for r in out.itertuples(index=False))

    # 1 is whole, though out of order and with a step after its end; 2 lacks its first step; 3 has no end; one step of 3 is logged twice
    first = [(1, 2, 4.0, True, 20), (3, 1, 1.0, False, 9), (2, 2, 1.0, True, 30), (1, 1, 1.0, False, 10), (1, 3, 9.0, False, 40), (3, 1, 7.0, False, 12)]
    assert call(first) == [(1, 2, 5.0, 3.0, True)]
    # a late copy of a finished episode changes nothing
    assert call([(1, 1, 8.0, False, 5), (2, 1, 2.0, False, hour)]) == [(2, 2, 3.0, 2.5, True)]
    assert state.timer == hour + 12
    # 3 has run out while another episode gets a step; the timer then waits for the latest
    assert call([(4, 1, 1.0, False, 2 * hour)], watermark=hour + 50) == [(3, 1, 1.0, 1.0, False)]
    assert state.timer == 2 * hour
    assert call([], watermark=2 * hour + 1, timed_out=True) == [] and state.timer == 3 * hour
    assert call([], watermark=3 * hour + 1, timed_out=True) == [(4, 1, 1.0, 1.0, False)] and not state.exists
