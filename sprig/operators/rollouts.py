"""Logged rollouts: cleaning, returns, episode statistics, filtering and replay retention.

Every per-episode computation is a window partitioned by ``episode_id``;
Spark shuffles the steps once by episode and later windows and aggregations
keyed by the episode reuse that partitioning.  An episode is bounded by its
environment's step cap, so a window partition never grows with the table.
Cutoffs over all episodes are exact quantiles computed from a histogram of
episode totals (value, count), so their memory is bounded by the number of
distinct totals rather than the number of episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprig.functions.ordering import seeded_hash, with_ordered_positions
from sprig.operators.quantiles import running_quantiles
from sprig.session import work_path
from sprig.sources.files import read_parquet, write_parquet

TRANSITION_COLUMNS = [
    "episode_id",
    "step",
    "iteration",
    "phase",
    "env",
    "observation",
    "action",
    "next_observation",
    "reward",
    "done",
    "logged_at",
]


def clean_transitions(transitions: DataFrame) -> DataFrame:
    """One row per (episode_id, step): the earliest log of each step, nothing after the first done.

    Both rules are windows over the same ``episode_id`` partition, so the
    steps are shuffled once.
    """
    episode = Window.partitionBy("episode_id")
    ordered = episode.orderBy("step", "logged_at")
    first_done = F.min(F.when(F.col("done"), F.col("step"))).over(episode)
    prev_step = F.lag("step").over(ordered)
    return (
        transitions.select(*TRANSITION_COLUMNS)
        .withColumn("_first_done", first_done)
        .withColumn("_prev", prev_step)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("step")))
        .where(F.col("_first_done").isNull() | (F.col("step") <= F.col("_first_done")))
        .drop("_first_done", "_prev")
    )


def mc_return_column(gamma: float) -> Column:
    """Discounted return ``G[t] = r[t] + gamma * G[t+1]`` over the episode's following steps.

    The following rewards are folded from the last step backwards, the same
    operations for every row, so the recurrence holds exactly.  Work is
    quadratic in episode length, which environment step caps keep small.
    """
    following = Window.partitionBy("episode_id").orderBy("step").rowsBetween(0, Window.unboundedFollowing)
    rewards = F.collect_list("reward").over(following)
    return F.aggregate(
        F.reverse(rewards), F.lit(None).cast("double"), lambda acc, r: F.when(acc.isNull(), r).otherwise(r + gamma * acc)
    )


def with_returns(steps: DataFrame, gamma: float = 0.95) -> DataFrame:
    """Add ``trajectory_reward`` (the episode's reward sum) and ``mc_return``."""
    total = F.sum("reward").over(Window.partitionBy("episode_id"))
    return steps.withColumn("trajectory_reward", total).withColumn("mc_return", mc_return_column(gamma))


def episode_totals(steps: DataFrame, keys: tuple[str, ...] = ("env", "iteration", "phase")) -> DataFrame:
    """One row per episode: its keys, total reward and number of steps.

    An episode's keys are those of its first step, so an episode whose rows
    disagree (a reused id, a step logged again in a later iteration) still
    counts once.
    """
    first = F.min_by(F.struct(*keys), F.col("step")) if keys else None
    aggs = [F.sum("reward").alias("total"), F.count(F.lit(1)).alias("n_steps")]
    if first is not None:
        aggs.append(first.alias("_k"))
    out = steps.groupBy("episode_id").agg(*aggs)
    return out.select("episode_id", *[F.col(f"_k.{k}").alias(k) for k in keys], "total", "n_steps")


def episode_stats(steps: DataFrame, by: tuple[str, ...] = ("env", "iteration", "phase")) -> DataFrame:
    """n_episodes, mean_total, max_total, min_total: one value per episode, whatever its length."""
    return (
        episode_totals(steps, by)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_episodes"),
            F.avg("total").alias("mean_total"),
            F.max("total").alias("max_total"),
            F.min("total").alias("min_total"),
        )
    )


def step_stats(steps: DataFrame, by: tuple[str, ...] = ("env", "iteration", "phase")) -> DataFrame:
    """n_steps, mean_reward, max_reward, min_reward over step rewards."""
    return steps.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg("reward").alias("mean_reward"),
        F.max("reward").alias("max_reward"),
        F.min("reward").alias("min_reward"),
    )


def quantile_cutoffs(totals: DataFrame, by: list[str], fraction: float, value: str = "total") -> DataFrame:
    """Linearly interpolated quantile at ``1 - fraction`` of ``value`` per group.

    Totals are first counted per (group, value); the exact ``percentile`` is
    then taken over that histogram with the counts as frequencies.
    """
    hist = totals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_freq"))
    return hist.groupBy(*by).agg(
        F.percentile(F.col(value), F.lit(1.0 - fraction), F.col("_freq")).alias("cutoff")
    )


def top_episodes(steps: DataFrame, fraction: float = 0.1, by: str = "env") -> DataFrame:
    """Every step of episodes whose total is at least the group's ``1 - fraction`` quantile; ties stay."""
    episode = Window.partitionBy("episode_id")
    with_total = steps.withColumn("trajectory_reward", F.sum("reward").over(episode)).withColumn(
        "_group", F.min_by(F.col(by), F.col("step")).over(episode)
    )
    totals = episode_totals(steps, (by,)).select(F.col(by).alias("_group"), "total")
    cutoffs = quantile_cutoffs(totals, ["_group"], fraction)
    # one cutoff row per group value (per environment): broadcast, so the few group
    # values never become shuffle keys of the step rows
    return (
        with_total.join(F.broadcast(cutoffs), "_group")
        .where(F.col("trajectory_reward") >= F.col("cutoff"))
        .select("episode_id", "step", by, "trajectory_reward", "cutoff")
    )


def filtered_rounds(steps: DataFrame, fraction: float = 0.1) -> DataFrame:
    """round, episode_id, trajectory_reward, cutoff: per iteration k, the top episodes of all up to k.

    The cumulative pools are formed on the histogram of (iteration, total),
    never on episodes: each histogram row is repeated for the rounds at or
    after its iteration, and the exact quantile per round is taken with the
    counts as frequencies.  The rounds table has one row per iteration, a
    bound set by the training schedule, and is broadcast to the episodes.
    """
    totals = episode_totals(steps, ("iteration", "phase")).where(F.col("phase") == "train")
    rounds = totals.select(F.col("iteration").alias("round")).distinct()
    hist = totals.groupBy("iteration", "total").agg(F.count(F.lit(1)).alias("_freq"))
    pooled = hist.join(F.broadcast(rounds), F.col("iteration") <= F.col("round"))
    cutoffs = pooled.groupBy("round").agg(
        F.percentile(F.col("total"), F.lit(1.0 - fraction), F.col("_freq")).alias("cutoff")
    )
    return totals.join(
        F.broadcast(cutoffs),
        (F.col("iteration") <= F.col("round")) & (F.col("total") >= F.col("cutoff")),
    ).select(
        F.col("round").cast("int").alias("round"),
        "episode_id",
        F.col("total").alias("trajectory_reward"),
        "cutoff",
    )


def retain_latest(steps: DataFrame, capacity: int = 100_000) -> DataFrame:
    """episode_id, step, iteration, pos: the newest ``capacity`` rows in insertion order.

    Insertion order is (iteration, episode_id, step).  Exact positions come
    from a range-partitioned sort, so no task holds more than its share.
    """
    order = ["iteration", "episode_id", "step"]
    pos = with_ordered_positions(steps.select(*order), order, "_pos", "_n")
    return (
        pos.where(F.col("_pos") > F.col("_n") - capacity)
        .select(
            "episode_id",
            "step",
            "iteration",
            (F.col("_pos") - F.greatest(F.col("_n") - capacity, F.lit(0))).cast("bigint").alias("pos"),
        )
    )


def sample_rows(buffer: DataFrame, n: int, batch_size: int, seed, size: int) -> DataFrame:
    """draw, batch, and the drawn row's columns: ``n`` uniform draws with replacement.

    ``buffer`` must carry ``pos`` numbered 1..``size``.  Each draw is a hash of
    seed and draw number, so draws do not depend on partitioning.
    """
    spark = buffer.sparkSession
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn("batch", F.ceil(F.col("draw") / F.lit(batch_size)).cast("bigint")).withColumn(
        "pos", (F.pmod(seeded_hash(seed, F.col("draw")), F.lit(size)) + 1).cast("bigint")
    )
    return draws.join(buffer, "pos").drop("pos")


def training_steps(steps: DataFrame) -> DataFrame:
    """Steps of the episodes that began in the train phase, with the iteration of their first step."""
    first = F.min_by(F.struct("phase", "iteration"), "step").over(Window.partitionBy("episode_id"))
    return steps.withColumn("_first", first).where(F.col("_first.phase") == "train").withColumn("iteration", F.col("_first.iteration")).drop("_first")


def update_minibatches(steps: DataFrame, capacity: int = 100_000, batch_size: int = 8, batches: int = 32, seed=42, gamma: float = 0.95) -> DataFrame:
    """After each iteration, ``batch_size * batches`` transitions drawn with replacement from the buffer as it then stands.

    All steps are numbered once in insertion order (iteration, episode, step).  The buffer after an iteration is the
    range of the last ``capacity`` numbers up to the iteration's own last one, so a draw is a number in that range, from
    a hash of seed, iteration and draw.  No buffer is built.  Returns cover whole episodes.  ``steps`` are cleaned.
    """
    train = training_steps(with_returns(steps, gamma))
    order = ["iteration", "episode_id", "step"]
    numbered = with_ordered_positions(train.select(*order), order, "pos")
    buffers = numbered.groupBy("iteration").agg(F.max("pos").alias("last")).withColumn("size", F.least("last", F.lit(capacity)))
    draws = buffers.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(batch_size * batches)))).select(
        "iteration",
        F.col("draw").cast("long").alias("draw"),
        F.ceil(F.col("draw") / batch_size).alias("batch"),
        (F.col("last") - F.pmod(seeded_hash(seed, F.concat_ws(":", "iteration", "draw")), F.col("size"))).alias("pos"),
    )
    rows = train.select("episode_id", "step", "observation", "action", "reward", "next_observation", "done", "mc_return")
    drawn = draws.join(numbered.select("pos", "episode_id", "step"), "pos").drop("pos")
    return drawn.join(rows, ["episode_id", "step"]).select("iteration", "draw", "batch", *rows.columns)


def training_log(steps: DataFrame, capacity: int = 100_000, fraction: float = 0.1) -> DataFrame:
    """One row per environment and iteration with training episodes: their rewards, the evaluation's, and the data so far.

    Episodes are summed up once, by environment, iteration and phase of their first step.  Buffer size, cutoff and
    episodes kept cover the training episodes up to the iteration, so later iterations don't change a row.
    """
    spark, keys = steps.sparkSession, ("env", "iteration", "phase")
    summed = steps.groupBy("episode_id").agg(
        F.min_by(F.struct(*keys), "step").alias("k"), F.sum("reward").alias("total"), F.count("*").alias("n_steps"), F.max("reward").alias("most"), F.min("reward").alias("least")
    )
    # read by two aggregations; the steps are cleaned and summed once
    episodes = read_parquet(spark, write_parquet(summed.select("k.*", "total", "n_steps", "most", "least"), work_path(spark, "episode-sums")))
    train, evals = F.col("phase") == "train", F.col("phase") == "eval"
    stats = [f(F.when(phase, F.col("total"))).alias(f"{name}_{kind}") for phase, name in ((train, "rollout"), (evals, "eval")) for f, kind in ((F.avg, "mean"), (F.max, "max"), (F.min, "min"))]
    log = episodes.groupBy("env", "iteration").agg(
        *stats,
        (F.sum(F.when(train, F.col("total"))) / F.sum(F.when(train, F.col("n_steps")))).alias("reward_mean"),
        F.max(F.when(train, F.col("most"))).alias("reward_max"),
        F.min(F.when(train, F.col("least"))).alias("reward_min"),
        F.sum(F.when(train, F.col("n_steps"))).alias("_steps"),
    ).where("_steps is not null")
    so_far = F.sum("_steps").over(Window.partitionBy("env").orderBy("iteration"))
    cutoffs = running_quantiles(episodes.where(train), "env", "iteration", "total", fraction).withColumnRenamed("n", "n_episodes")
    return log.withColumn("buffer_size", F.least(so_far, F.lit(capacity)).cast("long")).drop("_steps").join(cutoffs, ["env", "iteration"]).select(
        "env", "iteration", *[f"{name}_{kind}" for name in ("rollout", "eval", "reward") for kind in ("mean", "max", "min")], "n_episodes", "buffer_size", "cutoff", "n_kept"
    )


def nest_episodes(steps: DataFrame) -> DataFrame:
    """episode_id, steps: an array of step structs ordered by step."""
    fields = ["step", "observation", "action", "next_observation", "reward", "done"]
    return steps.groupBy("episode_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("steps"))


def flatten_episodes(nested: DataFrame) -> DataFrame:
    """One row per array element; ``step`` is the element's 1-based position."""
    return nested.select("episode_id", F.posexplode("steps").alias("_i", "s")).select(
        "episode_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        "s.observation",
        "s.action",
        "s.next_observation",
        "s.reward",
        "s.done",
    )


def truncate_episodes(steps: DataFrame, success: str = "success", max_steps: int | None = None) -> DataFrame:
    """Drop the steps after an episode's first success, and steps beyond ``max_steps``.

    For logged steps that arrive as rows: the first success is a minimum
    over the episode's window, so the steps are shuffled once by episode.
    """
    kept = steps if max_steps is None else steps.where(F.col("step") <= max_steps)
    first = F.min(F.when(F.col(success), F.col("step"))).over(Window.partitionBy("episode_id"))
    return kept.withColumn("_first", first).where(F.col("_first").isNull() | (F.col("step") <= F.col("_first"))).drop("_first")
