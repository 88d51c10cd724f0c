"""Jobs that were stopped, or that get late rows, end with the result of one clean run."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sprig.operators import rollouts as ro
from sprig.plans import rollouts, streams
from sprig.sources.files import write_partitions
from sprig.sources.tables import SCHEMAS, read_table, read_table_stream
from sprig.streaming import rollouts as st


@pytest.mark.parametrize("kept", [[], [0], [3], [1, 3]])
def test_replay_store_is_whole_after_a_stop(spark, data_dir, kept):
    steps = read_table(spark, f"{data_dir}/sf0.001", "transitions").withColumn("iteration", (F.col("episode_id") % 4).cast("int"))
    base = tempfile.mkdtemp(prefix="run-")
    whole = spark.read.parquet(rollouts.append_replay_store(steps, f"{base}/whole"))
    write_partitions(whole.where(F.col("iteration").isin(kept)), f"{base}/stopped", ["iteration"])
    again = spark.read.parquet(rollouts.append_replay_store(steps, f"{base}/stopped"))
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_episode_returns_with_late_rows_and_a_restart(spark):
    start, rows = dt.datetime(2026, 3, 2), []
    for e in range(120):
        for step in range(1, 5):
            at = start + dt.timedelta(hours=2 * e, minutes=10 * step)
            late = dt.timedelta(days=1) if (4 * e + step) % 33 == 0 else dt.timedelta()
            rows.append((e, step, float(step), step == 4 and e % 5 > 0, at, (at + late - start).days))
    made = spark.createDataFrame(rows, "episode_id long, step int, reward double, done boolean, logged_at timestamp, day int").cache()
    columns = [F.col(f.name).cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["transitions"]]
    base = tempfile.mkdtemp(prefix="run-")
    for days in (range(6), range(6, 12)):
        for day in days:
            made.where(F.col("day") == day).select(columns).coalesce(1).write.mode("append").parquet(f"{base}/transitions.parquet")
        stream = read_table_stream(spark, base, "transitions", files_per_trigger=1)
        got = streams.episode_returns(read_table(spark, base, "transitions"), [stream], f"{base}/out", f"{base}/checkpoint")
    want = st.episode_returns_batch(ro.clean_transitions(read_table(spark, base, "transitions")))
    tidy = lambda df: sorted((r.episode_id, r.n_steps, round(r.total_reward, 6), round(r.discounted_return, 6), r.complete) for r in df.collect())
    assert tidy(got) == tidy(want)
