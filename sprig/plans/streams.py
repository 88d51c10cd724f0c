"""Streaming jobs over the logged step files, with their final results read back."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.operators import rollouts as ro
from sprig.session import work_path
from sprig.sources.batches import committed_batches
from sprig.sources.files import read_parquet
from sprig.sources.tables import is_directory, read_table
from sprig.streaming import rollouts as st


def _replay(steps: DataFrame, base: str, days: int) -> Iterator[DataFrame]:
    """Streams of ``steps`` in time order, from files under ``base`` that are written once."""
    spark = steps.sparkSession
    if not committed_batches(spark, base, "steps"):
        st.write_in_time_order(steps, f"{base}/steps-{uuid.uuid4().hex[:12]}", days)
    return st.streams_in_time_order(spark, committed_batches(spark, base, "steps")[0])


def reward_windows(steps: DataFrame, base: str, days: int = 30) -> DataFrame:
    """Hourly statistics of ``steps``, streamed in time order; ``base`` keeps files, progress and closed windows.

    A job that stopped goes on with the same ``base``.  Windows still open when the input ends are added to the result
    from the last steps; the sink holds closed windows only, each once.
    """
    for stream in _replay(steps, base, days):
        st.run_reward_windows(stream, f"{base}/windows", f"{base}/window-progress")
    spark = steps.sparkSession
    closed = read_parquet(spark, f"{base}/windows", st.WINDOW_OUT) if is_directory(spark, f"{base}/windows") else spark.createDataFrame([], st.WINDOW_OUT)
    return closed.unionByName(st.open_windows(steps, closed))


def stream_reward_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly reward statistics per environment and phase over the step stream (3-day watermark)."""
    return reward_windows(read_table(spark, folder, "transitions"), work_path(spark, "reward_windows"))


def episode_returns(steps: DataFrame, streams: Iterable[DataFrame], out_dir: str, checkpoint: str, gamma: float = 0.95) -> DataFrame:
    """Run the ``streams`` in turn into the sink, then close the episodes still open when the input ends.

    ``steps`` are all steps of the streams in batch.  Episodes with steps as late as those still held in state may have
    neither finished nor timed out; they are summarized in batch, as complete when their done step is there.  So are
    the few ids that the sink has twice, since an id used again after its time has run out looks like a new episode.
    """
    for stream in streams:
        st.run_episode_returns(stream, out_dir, checkpoint, gamma)
    streamed = read_parquet(steps.sparkSession, out_dir, st.EPISODE_OUT)
    held = F.expr(f"INTERVAL {st.TIMEOUT_HOURS + st.LATENESS_HOURS} HOURS")
    last = steps.agg(F.max("logged_at")).first()[0]
    recent = steps.where(F.col("logged_at") >= F.lit(last) - held).select("episode_id").distinct()
    settled = streamed.groupBy("episode_id").count().where("count = 1").join(recent, "episode_id", "left_anti").select("episode_id")
    rest = ro.clean_transitions(steps.join(settled, "episode_id", "left_anti"))
    return streamed.join(settled, "episode_id").unionByName(st.episode_returns_batch(rest, gamma))


def ordered_episode_returns(steps: DataFrame, base: str, days: int = 30, gamma: float = 0.95) -> DataFrame:
    """:func:`episode_returns` of ``steps`` streamed in time order; a job that stopped goes on with the same ``base``."""
    return episode_returns(steps, _replay(steps, base, days), f"{base}/episodes", f"{base}/episode-progress", gamma)


def stream_episode_returns(spark: SparkSession, folder: str, gamma: float = 0.95) -> DataFrame:
    """Finished and timed-out episodes with total and discounted returns, from the step stream."""
    return ordered_episode_returns(read_table(spark, folder, "transitions"), work_path(spark, "episode_stream"), gamma=gamma)


# Equivalent SQL (DuckDB): a stream's final result equals the batch aggregation.
STREAM_REWARD_WINDOWS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start, env, phase,
  count(*) AS n_steps, sum(reward) AS reward_sum, avg(reward) AS reward_mean, min(reward) AS reward_min,
  max(reward) AS reward_max, count(*) FILTER (WHERE done) AS n_done
FROM transitions GROUP BY ALL"""

def _episode_returns_sql() -> str:
    from sprig.plans.rollouts import CLEAN_STEPS_CTE

    return f"""WITH {CLEAN_STEPS_CTE}
SELECT episode_id, count(*)::INT AS n_steps, sum(reward) AS total_reward,
  sum(pow(0.95, step - 1) * reward) AS discounted_return, bool_or(done) AS complete
FROM clean GROUP BY episode_id"""


STREAM_EPISODE_RETURNS_SQL = _episode_returns_sql()
