"""Structured Streaming jobs over logged rollout steps.

Both jobs read the step files as a stream with event time ``logged_at``,
bound their state with a watermark and keep their progress in a checkpoint
folder, so a stopped job restarts where it left off without losing or
repeating rows.  A stored table isn't in time order: it is dealt out by
periods first, which then arrive one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sprig.session import ship_package
from sprig.sources.tables import SCHEMAS

#: Hours after its last step at which an unfinished episode is given up, and by which a step may come late.
TIMEOUT_HOURS, LATENESS_HOURS = 6, 72
WINDOW_OUT = "window_start timestamp, env string, phase string, n_steps long, reward_sum double, reward_mean double, reward_min double, reward_max double, n_done long"


def write_in_time_order(steps: DataFrame, path: str, days: int) -> None:
    """Logged steps in one folder for every ``days`` days, so that a stream can take them in the order of their time.

    Steps are dealt out by time in one pass; a busy period is written by several tasks.
    """
    period = F.expr(f"cast(floor(unix_micros(logged_at) / ({days} * 86400000000D)) as int)")
    steps.withColumn("period", period).repartitionByRange("logged_at").write.partitionBy("period").parquet(path)


def streams_in_time_order(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """The steps written by :func:`write_in_time_order` as a growing stream: the first period, the first two, and so on.

    A query run over each in turn with one checkpoint reads every period once, in order.  Where a run has stopped, the
    same loop goes on with the rest.
    """
    periods = [r[0] for r in spark.read.parquet(path).select("period").distinct().orderBy("period").collect()]
    for n in range(1, len(periods) + 1):
        yield spark.readStream.schema(SCHEMAS["transitions"]).parquet(f"{path}/period={{{','.join(map(str, periods[:n]))}}}")


def hourly_reward_stats(steps: DataFrame, delay: str = "3 days", size: str = "1 hour") -> DataFrame:
    """Tumbling-window reward statistics per env and phase, state bounded by the watermark."""
    return (
        steps.withWatermark("logged_at", delay)
        .groupBy(F.window("logged_at", size).alias("w"), "env", "phase")
        .agg(
            F.count(F.lit(1)).alias("n_steps"),
            F.sum("reward").alias("reward_sum"),
            F.avg("reward").alias("reward_mean"),
            F.min("reward").alias("reward_min"),
            F.max("reward").alias("reward_max"),
            F.count(F.when(F.col("done"), 1)).alias("n_done"),
        )
        .select(F.col("w.start").alias("window_start"), "env", "phase", "n_steps", "reward_sum", "reward_mean", "reward_min", "reward_max", "n_done")
    )


def run_reward_windows(steps: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run the windowed aggregation until the available input is consumed.

    A window is written once, when the watermark has passed its end.  Windows still open stay in the state, which the
    next run over the same checkpoint continues.
    """
    query = (
        hourly_reward_stats(steps)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def open_windows(steps: DataFrame, closed: DataFrame) -> DataFrame:
    """The windows of ``steps`` that no run has written, all later than those in ``closed``."""
    last = closed.agg(F.max("window_start")).first()[0]
    return hourly_reward_stats(steps if last is None else steps.where(F.col("logged_at") >= F.lit(last) + F.expr("INTERVAL 1 HOUR")))


EPISODE_OUT = T.StructType(
    [
        T.StructField("episode_id", T.LongType()),
        T.StructField("n_steps", T.IntegerType()),
        T.StructField("total_reward", T.DoubleType()),
        T.StructField("discounted_return", T.DoubleType()),
        T.StructField("complete", T.BooleanType()),
    ]
)
#: What a group of episodes keeps: each episode's id and time limit, and the steps of those that haven't finished.
EPISODE_STATE = T.StructType(
    [
        T.StructField("episodes", T.ArrayType(T.LongType())),
        T.StructField("until_ms", T.ArrayType(T.LongType())),
        T.StructField("finished", T.ArrayType(T.BooleanType())),
        T.StructField("owners", T.ArrayType(T.LongType())),
        T.StructField("steps", T.ArrayType(T.LongType())),
        T.StructField("rewards", T.ArrayType(T.DoubleType())),
        T.StructField("dones", T.ArrayType(T.BooleanType())),
        T.StructField("logged_us", T.ArrayType(T.LongType())),
    ]
)
_STEP_TYPES = ("int64", "int64", "float64", "bool", "int64")
#: Groups that episodes are dealt into.  A checkpoint goes on only with the number that it began with.
EPISODE_GROUPS = 512


def summarize_steps(owners: np.ndarray, steps: np.ndarray, rewards: np.ndarray, dones: np.ndarray, gamma: float) -> tuple[pd.DataFrame, np.ndarray]:
    """One row for each episode over its steps up to the first done step, and whether all of these are there.

    ``owners`` are the steps' episode ids; the steps are distinct and sorted by episode and step.
    """
    episodes, owner = np.unique(owners, return_inverse=True)
    never = np.iinfo(np.int64).max
    first_done = np.full(len(episodes), never)
    np.minimum.at(first_done, owner[dones], steps[dones])
    kept = steps <= first_done[owner]
    owner, steps, rewards = owner[kept], steps[kept], rewards[kept]

    def total(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(owner, values, len(episodes))

    out = pd.DataFrame(
        {
            "episode_id": episodes,
            "n_steps": total(None).astype("int32"),
            "total_reward": total(rewards),
            "discounted_return": total(gamma ** (steps - 1.0) * rewards),
            "complete": first_done < never,
        }
    )
    return out, (first_done < never) & (total(steps >= 1) >= first_done)


def _logged(pdf: pd.DataFrame) -> tuple[np.ndarray, ...]:
    # microseconds since the epoch, whatever the column's unit or zone
    stamps = pdf["logged_at"].to_numpy(dtype="datetime64[us]").astype("int64")
    return *(pdf[c].astype(t).to_numpy() for c, t in zip(("episode_id", "step", "reward", "done"), _STEP_TYPES)), stamps


def episode_state_fn(gamma: float, timeout_ms: int):
    """The state function for ``applyInPandasWithState`` over groups of episodes.

    A call costs far more than the steps of one episode, so it takes many episodes at once.
    State keeps each distinct step's (reward, done, log time) and, for every episode, the latest event
    time plus the timeout.  An episode is emitted once its done step and every step before it
    have arrived; its id then stays in state, marked finished, so late copies
    are ignored until the watermark passes that time.
    An unfinished episode is emitted as incomplete when the watermark does.
    """

    def fn(key, pdfs, state):
        stored = state.get if state.exists else [[]] * len(EPISODE_STATE)
        episodes, until, finished = (np.array(v, t) for v, t in zip(stored[:3], ("int64", "int64", "bool")))
        parts = [tuple(np.array(v, t) for v, t in zip(stored[3:], _STEP_TYPES))]
        now = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            parts += map(_logged, pdfs)
        owners, steps, rewards, dones, stamps = (np.concatenate(c) for c in zip(*parts))

        # a late row may belong to an episode whose timeout has passed already
        held = len(parts[0][0])
        limits = np.maximum(stamps[held:] // 1_000 + timeout_ms, now + 1)
        ids, at = np.unique(np.concatenate([episodes, owners[held:]]), return_inverse=True)
        latest = np.full(len(ids), np.iinfo(np.int64).min)
        np.maximum.at(latest, at, np.concatenate([until, limits]))
        over = np.zeros(len(ids), bool)
        over[at[: len(episodes)]] = finished

        # a step logged more than once counts once: its earliest log, as in the batch cleaning
        order = np.lexsort((stamps, steps, owners))
        order = order[~over[np.searchsorted(ids, owners[order])]]
        again = (owners[order][1:] == owners[order][:-1]) & (steps[order][1:] == steps[order][:-1])
        order = order[np.r_[True, ~again][: len(order)]]
        owners, steps, rewards, dones, stamps = (c[order] for c in (owners, steps, rewards, dones, stamps))

        summary, whole = summarize_steps(owners, steps, rewards, dones, gamma)
        place = np.searchsorted(ids, summary["episode_id"].to_numpy())
        late = latest < now
        over[place[whole]] = True
        out = summary[whole | late[place]]

        ids, latest, over = ids[~late], latest[~late], over[~late]
        if len(ids):
            still = np.isin(owners, ids[~over])
            state.update(tuple(c.tolist() for c in (ids, latest, over, *(c[still] for c in (owners, steps, rewards, dones, stamps)))))
            state.setTimeoutTimestamp(max(int(latest.min()), now + 1))
        elif state.exists:
            state.remove()
        if len(out):
            yield out

    return fn


def run_episode_returns(
    steps: DataFrame, out_dir: str, checkpoint: str, gamma: float = 0.95, timeout_hours: int = TIMEOUT_HOURS, lateness_hours: int = LATENESS_HOURS
) -> None:
    """Stream episodes through state held for groups of them into an append-mode Parquet sink.

    Steps may arrive up to ``lateness_hours`` after later ones.  An unfinished episode is given up ``timeout_hours``
    after its last step, once no step of that time can still arrive.  Files must come in the order of their times but
    for that lateness: sort a stored table before it is streamed in several batches.
    """
    ship_package(steps.sparkSession)
    timeout_ms = int(timeout_hours * 3600 * 1000)
    episodes = (
        steps.withWatermark("logged_at", f"{int(lateness_hours * 3600)} seconds")
        .where(F.col("episode_id").isNotNull())
        .select(F.pmod(F.hash("episode_id"), F.lit(EPISODE_GROUPS)).alias("part"), "episode_id", "step", "reward", "done", "logged_at")
        .groupBy("part")
        .applyInPandasWithState(
            episode_state_fn(gamma, timeout_ms), EPISODE_OUT, EPISODE_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    query = (
        episodes.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def episode_returns_batch(clean_steps: DataFrame, gamma: float = 0.95) -> DataFrame:
    """The same summary computed in batch over cleaned steps."""
    return clean_steps.groupBy("episode_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        F.sum("reward").alias("total_reward"),
        F.sum(F.pow(F.lit(gamma), F.col("step") - 1) * F.col("reward")).alias("discounted_return"),
        F.max(F.col("done").cast("int")).cast("boolean").alias("complete"),
    )
