"""Whole rollout jobs: logged steps to cleaned transitions, returns, statistics and replay data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.operators import critics as cr
from sprig.operators import rollouts as ro
from sprig.session import checkpoint_root, work_path
from sprig.sources.files import read_parquet, write_parquet, write_partitions
from sprig.sources.tables import is_directory, read_table

GAMMA = 0.95


def clean_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per episode step: re-logged steps collapsed, steps after the first done dropped."""
    return ro.clean_transitions(read_table(spark, folder, "transitions"))


def trajectory_returns(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """Each step with its episode's total reward and its discounted Monte Carlo return."""
    return ro.with_returns(clean_transitions(spark, folder), gamma).select(
        "episode_id", "step", "env", "iteration", "reward", "trajectory_reward", "mc_return"
    )


def episode_reward_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max and min episode total per environment, iteration and phase."""
    return ro.episode_stats(clean_transitions(spark, folder))


def step_reward_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max and min step reward per environment, iteration and phase."""
    return ro.step_stats(clean_transitions(spark, folder))


def top_episodes(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Steps of the best ``fraction`` of episodes per environment (filtered behaviour cloning)."""
    return ro.top_episodes(clean_transitions(spark, folder), fraction)


def filtered_bc_rounds(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Per iteration, the top ``fraction`` of all training episodes collected so far."""
    return ro.filtered_rounds(clean_transitions(spark, folder), fraction)


def approx_return_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 0.9 quantile of episode totals per environment.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    it scales to any number of episodes; its rank error is about 1/accuracy.
    """
    totals = ro.episode_totals(clean_transitions(spark, folder), ("env",))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return totals.groupBy("env").agg(F.count(F.lit(1)).alias("n_episodes"), q.alias("_q")).select(
        "env", "n_episodes", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")
    )


def retain_latest(spark: SparkSession, folder: str, capacity: int = 100_000) -> DataFrame:
    """The replay buffer after all inserts: the newest ``capacity`` steps with their positions."""
    return ro.retain_latest(clean_transitions(spark, folder), capacity)


def replay_sample(
    spark: SparkSession, folder: str, n: int = 1024, batch_size: int = 8, seed=42, capacity: int = 100_000
) -> DataFrame:
    """``n`` reproducible uniform draws with replacement from the retained buffer, in mini-batches."""
    # the buffer holds at most ``capacity`` rows; it is checkpointed to the shared checkpoint
    # folder so its size is known without computing the retention twice
    checkpoint_root(spark)
    buffer = ro.retain_latest(clean_transitions(spark, folder), capacity).checkpoint(eager=True)
    size = buffer.count()
    if size == 0:
        return spark.createDataFrame([], "draw bigint, batch bigint, episode_id bigint, step int")
    return ro.sample_rows(buffer.select("pos", "episode_id", "step"), n, batch_size, seed, size).select(
        "draw", "batch", "episode_id", "step"
    )


def update_minibatches(spark: SparkSession, folder: str, capacity: int = 100_000, seed=42, gamma: float = GAMMA) -> DataFrame:
    """After each iteration, the update's mini-batches of whole transitions from the replay buffer as it then stands."""
    return ro.update_minibatches(clean_transitions(spark, folder), capacity, seed=seed, gamma=gamma)


def append_training_log(steps: DataFrame, log: str) -> str:
    """Append to the table ``log`` the rows of the iterations that it lacks; rows already there stay as they are."""
    rows = ro.training_log(ro.clean_transitions(steps))
    if is_directory(steps.sparkSession, log):
        rows = rows.join(read_parquet(steps.sparkSession, log).select("env", "iteration"), ["env", "iteration"], "left_anti")
    return write_parquet(rows, log, mode="append")


def rollout_training_log(spark: SparkSession, folder: str) -> DataFrame:
    """The training loop's log: rollout, evaluation and step rewards, buffer size and cloning cutoff per iteration."""
    return read_parquet(spark, append_training_log(read_table(spark, folder, "transitions"), work_path(spark, "training_log")))


def flatten_episode_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per-episode step arrays flattened back to one row per step."""
    return ro.flatten_episodes(ro.nest_episodes(clean_transitions(spark, folder)))


def _critic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "critic_scores")


def td_targets(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """One-step TD targets of both critics for each logged, cleaned step."""
    joined = cr.logged_action_scores(_critic(spark, folder), clean_transitions(spark, folder))
    return cr.with_td_targets(joined, gamma).select("episode_id", "step", "reward", "done", "target_v1", "target_v2")


def advantages(spark: SparkSession, folder: str) -> DataFrame:
    """Advantage of every scored candidate: least Q minus least V."""
    return cr.with_advantage(_critic(spark, folder)).select("episode_id", "step", "idx", "q", "v", "advantage")


def best_of_n(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate with the largest pessimistic target value per step."""
    return cr.best_of_n(_critic(spark, folder))


def sequence_log_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Masked sum of token log-probabilities per candidate action."""
    return cr.sequence_log_probs(_critic(spark, folder))


def critic_report(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """Per iteration: critic losses against TD targets and statistics of six value series."""
    joined = cr.logged_action_scores(_critic(spark, folder), clean_transitions(spark, folder)).drop("iteration")
    return cr.critic_report(cr.with_td_targets(joined, gamma).join(_episode_iterations(spark, folder), "episode_id"))


def _episode_iterations(spark: SparkSession, folder: str) -> DataFrame:
    return ro.episode_totals(clean_transitions(spark, folder), ("iteration",)).select("episode_id", "iteration")


def bc_nll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour-cloning loss per iteration over the logged actions."""
    lp = cr.sequence_log_probs(_critic(spark, folder).where(F.col("idx") == 0))
    return cr.nll_report(lp.join(_episode_iterations(spark, folder), "episode_id"))


def policy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per iteration and baseline: policy-gradient and value losses on best-of-n actions."""
    critic = _critic(spark, folder)
    best = cr.best_of_n(critic).select("episode_id", "step", "idx")
    rows = cr.with_advantage(critic).join(best, ["episode_id", "step", "idx"])
    rows = rows.withColumn("log_prob", F.coalesce(cr.masked_log_prob(F.col("logprobs"), F.col("token_mask")), F.lit(0.0)))
    return cr.policy_report(rows.join(_episode_iterations(spark, folder), "episode_id"))


def unfinished_iterations(steps: DataFrame, store: str) -> list[int | None]:
    """Iterations of ``steps`` whose rows are not all in the store; all of them for a new store."""
    spark = steps.sparkSession
    wanted = steps.groupBy("iteration").agg(F.count("*").alias("n"))
    if is_directory(spark, store):
        saved = read_parquet(spark, store, "episode_id long, iteration int").groupBy(F.col("iteration").alias("saved")).agg(F.count("*").alias("kept"))
        wanted = wanted.join(saved, F.col("iteration").eqNullSafe(F.col("saved")), "left").where(F.coalesce("kept", F.lit(0)) != F.col("n"))
    return [r.iteration for r in wanted.select("iteration").collect()]


def append_replay_store(steps: DataFrame, store: str, gamma: float = GAMMA) -> str:
    """Append return-annotated steps of the iterations that the store lacks or holds in part.

    Returns are computed on whole episodes.  The pending iterations are written in one job, and each replaces only its
    own partition.  A stopped run may leave any of them in place; a restart compares the row counts of every iteration
    and writes those that differ.
    """
    cols = ["episode_id", "step", "env", "iteration", "reward", "trajectory_reward", "mc_return"]
    annotated = ro.with_returns(ro.clean_transitions(steps), gamma).select(*cols)
    pending = unfinished_iterations(annotated, store)
    if pending:
        known = F.col("iteration").isin([i for i in pending if i is not None])
        write_partitions(annotated.where(F.col("iteration").isNull() | known if None in pending else known), store, ["iteration"])
    return store


def replay_buffer_job(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """Whole rollout-data job: cleaned, return-annotated steps appended per iteration to a replay store."""
    store = work_path(spark, "replay_store")
    append_replay_store(read_table(spark, folder, "transitions"), store, gamma)
    return read_parquet(spark, store).select(
        "episode_id", "step", "env", F.col("iteration").cast("int").alias("iteration"), "reward", "trajectory_reward", "mc_return"
    )


# Equivalent SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose results can be stated in plain SQL.
CLEAN_STEPS_CTE = """
clean AS (
  SELECT episode_id, step, iteration, phase, env, observation, action, next_observation, reward, done, logged_at
  FROM (
    SELECT *,
      row_number() OVER (PARTITION BY episode_id, step ORDER BY logged_at) AS rn,
      min(CASE WHEN done THEN step END) OVER (PARTITION BY episode_id) AS first_done
    FROM transitions
  ) WHERE rn = 1 AND (first_done IS NULL OR step <= first_done)
)"""

CLEAN_TRANSITIONS_SQL = f"WITH {CLEAN_STEPS_CTE} SELECT * FROM clean"

TRAJECTORY_RETURNS_SQL = f"""WITH {CLEAN_STEPS_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step) AS k,
         sum(reward) OVER (PARTITION BY episode_id) AS trajectory_reward
  FROM clean
)
SELECT a.episode_id, a.step, a.env, a.iteration, a.reward, a.trajectory_reward,
       sum(b.reward * pow(0.95, b.k - a.k)) AS mc_return
FROM r a JOIN r b ON a.episode_id = b.episode_id AND b.k >= a.k
GROUP BY a.episode_id, a.step, a.env, a.iteration, a.reward, a.trajectory_reward"""

EPISODE_REWARD_STATS_SQL = f"""WITH {CLEAN_STEPS_CTE},
e AS (SELECT episode_id, arg_min(env, step) AS env, arg_min(iteration, step) AS iteration,
             arg_min(phase, step) AS phase, sum(reward) AS total FROM clean GROUP BY episode_id)
SELECT env, iteration, phase, count(*) AS n_episodes, avg(total) AS mean_total,
       max(total) AS max_total, min(total) AS min_total
FROM e GROUP BY env, iteration, phase"""

STEP_REWARD_STATS_SQL = f"""WITH {CLEAN_STEPS_CTE}
SELECT env, iteration, phase, count(*) AS n_steps, avg(reward) AS mean_reward,
       max(reward) AS max_reward, min(reward) AS min_reward
FROM clean GROUP BY env, iteration, phase"""

TOP_EPISODES_SQL = f"""WITH {CLEAN_STEPS_CTE},
t AS (SELECT *, sum(reward) OVER (PARTITION BY episode_id) AS trajectory_reward,
             arg_min(env, step) OVER (PARTITION BY episode_id) AS episode_env FROM clean),
e AS (SELECT DISTINCT episode_id, episode_env, trajectory_reward FROM t),
c AS (SELECT episode_env, quantile_cont(trajectory_reward, 0.9) AS cutoff FROM e GROUP BY episode_env)
SELECT t.episode_id, t.step, t.env, t.trajectory_reward, c.cutoff
FROM t JOIN c USING (episode_env) WHERE t.trajectory_reward >= c.cutoff"""

RETAIN_LATEST_SQL = f"""WITH {CLEAN_STEPS_CTE},
p AS (SELECT episode_id, step, iteration,
             row_number() OVER (ORDER BY iteration, episode_id, step) AS p,
             count(*) OVER () AS n FROM clean)
SELECT episode_id, step, iteration, p - greatest(n - 100000, 0) AS pos FROM p WHERE p > n - 100000"""

TD_TARGETS_SQL = f"""WITH {CLEAN_STEPS_CTE}
SELECT c.episode_id, c.step, t.reward, t.done,
       CASE WHEN t.done THEN t.reward ELSE t.reward + 0.95 * c.next_v1 END AS target_v1,
       CASE WHEN t.done THEN t.reward ELSE t.reward + 0.95 * c.next_v2 END AS target_v2
FROM critic_scores c JOIN clean t USING (episode_id, step) WHERE c.idx = 0"""

ADVANTAGES_SQL = """SELECT episode_id, step, idx, least(q1, q2) AS q, least(v1, v2) AS v,
       least(q1, q2) - least(v1, v2) AS advantage FROM critic_scores"""

BEST_OF_N_SQL = """SELECT episode_id, step, idx, action, score, n_candidates FROM (
  SELECT episode_id, step, idx, action, least(target_q1, target_q2) AS score,
         count(*) OVER (PARTITION BY episode_id, step) AS n_candidates,
         row_number() OVER (PARTITION BY episode_id, step ORDER BY least(target_q1, target_q2) DESC, idx) AS rn
  FROM critic_scores) WHERE rn = 1"""

SEQUENCE_LOG_PROBS_SQL = """SELECT episode_id, step, idx,
  coalesce(list_sum(list_transform(range(1, least(len(logprobs), len(token_mask)) + 1),
                                   lambda i: logprobs[i]::DOUBLE * token_mask[i])), 0.0) AS log_prob,
  coalesce(list_sum(token_mask), 0)::BIGINT AS n_tokens
FROM critic_scores"""

FLATTEN_EPISODE_ARRAYS_SQL = f"""WITH {CLEAN_STEPS_CTE}
SELECT episode_id, row_number() OVER (PARTITION BY episode_id ORDER BY step)::INT AS step,
       observation, action, next_observation, reward, done
FROM clean"""

REPLAY_BUFFER_JOB_SQL = TRAJECTORY_RETURNS_SQL

EPISODE_KEYS_CTE = """
episodes AS (
  SELECT episode_id, arg_min(env, step) AS env, arg_min(iteration, step) AS iteration,
         arg_min(phase, step) AS phase, sum(reward) AS total
  FROM clean GROUP BY episode_id
)"""

FILTERED_BC_ROUNDS_SQL = f"""WITH {CLEAN_STEPS_CTE}, {EPISODE_KEYS_CTE},
t AS (SELECT * FROM episodes WHERE phase = 'train'),
rounds AS (SELECT DISTINCT iteration AS round FROM t),
c AS (SELECT r.round, quantile_cont(t.total, 0.9) AS cutoff FROM rounds r JOIN t ON t.iteration <= r.round GROUP BY r.round)
SELECT c.round::INT AS round, t.episode_id, t.total AS trajectory_reward, c.cutoff
FROM c JOIN t ON t.iteration <= c.round AND t.total >= c.cutoff"""

BC_NLL_REPORT_SQL = f"""WITH {CLEAN_STEPS_CTE}, {EPISODE_KEYS_CTE},
lp AS (
  SELECT episode_id,
    coalesce(list_sum(list_transform(range(1, least(len(logprobs), len(token_mask)) + 1),
                                     lambda i: logprobs[i]::DOUBLE * token_mask[i])), 0.0) AS log_prob,
    coalesce(list_sum(token_mask), 0) AS n_tokens
  FROM critic_scores WHERE idx = 0)
SELECT e.iteration, count(*) AS n_actions, -avg(lp.log_prob) AS nll, avg(lp.n_tokens) AS mean_tokens
FROM lp JOIN episodes e USING (episode_id) GROUP BY e.iteration"""

CRITIC_REPORT_SQL = f"""WITH {CLEAN_STEPS_CTE}, {EPISODE_KEYS_CTE},
j AS (
  SELECT e.iteration, c.q1, c.q2, c.v1, c.v2, c.target_q1, c.target_q2,
    CASE WHEN t.done THEN t.reward ELSE t.reward + 0.95 * c.next_v1 END AS target_v1,
    CASE WHEN t.done THEN t.reward ELSE t.reward + 0.95 * c.next_v2 END AS target_v2
  FROM critic_scores c JOIN clean t USING (episode_id, step) JOIN episodes e USING (episode_id)
  WHERE c.idx = 0)
SELECT iteration, count(*) AS n_rows,
  avg(pow(q1 - target_v1, 2)) AS q1_loss, avg(pow(q2 - target_v2, 2)) AS q2_loss,
  avg(pow(v1 - target_q1, 2)) AS v1_loss, avg(pow(v2 - target_q2, 2)) AS v2_loss,
  avg(q1) AS q1_mean, min(q1) AS q1_min, max(q1) AS q1_max, stddev_samp(q1) AS q1_std,
  avg(q2) AS q2_mean, min(q2) AS q2_min, max(q2) AS q2_max, stddev_samp(q2) AS q2_std,
  avg(v1) AS v1_mean, min(v1) AS v1_min, max(v1) AS v1_max, stddev_samp(v1) AS v1_std,
  avg(v2) AS v2_mean, min(v2) AS v2_min, max(v2) AS v2_max, stddev_samp(v2) AS v2_std,
  avg(target_q1) AS target_q1_mean, min(target_q1) AS target_q1_min, max(target_q1) AS target_q1_max,
  stddev_samp(target_q1) AS target_q1_std,
  avg(target_q2) AS target_q2_mean, min(target_q2) AS target_q2_min, max(target_q2) AS target_q2_max,
  stddev_samp(target_q2) AS target_q2_std
FROM j GROUP BY iteration"""

REPLAY_SAMPLE_SQL = f"""WITH b AS ({RETAIN_LATEST_SQL}),
n AS (SELECT count(*) AS size FROM b),
d AS (SELECT range + 1 AS draw FROM range(1024))
SELECT d.draw, ((d.draw + 7) // 8)::BIGINT AS batch, b.episode_id, b.step
FROM d CROSS JOIN n
JOIN b ON b.pos = ('0x' || substr(md5('42:' || d.draw::VARCHAR), 1, 15))::BIGINT % n.size + 1"""

UPDATE_MINIBATCHES_SQL = f"""WITH {CLEAN_STEPS_CTE}, {EPISODE_KEYS_CTE}, returns AS ({TRAJECTORY_RETURNS_SQL}),
train AS (SELECT c.* REPLACE (e.iteration AS iteration), r.mc_return
          FROM clean c JOIN episodes e USING (episode_id) JOIN returns r USING (episode_id, step) WHERE e.phase = 'train'),
numbered AS (SELECT *, row_number() OVER (ORDER BY iteration, episode_id, step) AS pos FROM train),
buffers AS (SELECT iteration, max(pos) AS last, least(max(pos), 100000) AS size FROM numbered GROUP BY iteration),
draws AS (SELECT iteration, unnest(range(1, 257)) AS draw, last, size FROM buffers)
SELECT d.iteration, d.draw, (d.draw + 7) // 8 AS batch, n.episode_id, n.step, n.observation, n.action, n.reward,
       n.next_observation, n.done, n.mc_return
FROM draws d JOIN numbered n
  ON n.pos = d.last - ('0x' || substr(md5('42:' || d.iteration || ':' || d.draw), 1, 15))::BIGINT % d.size"""

ROLLOUT_TRAINING_LOG_SQL = f"""WITH {CLEAN_STEPS_CTE}, {EPISODE_KEYS_CTE},
train AS (SELECT * FROM episodes WHERE phase = 'train'),
rollout AS (SELECT env, iteration, avg(total) AS rollout_mean, max(total) AS rollout_max, min(total) AS rollout_min
            FROM train GROUP BY ALL),
evals AS (SELECT env, iteration, avg(total) AS eval_mean, max(total) AS eval_max, min(total) AS eval_min
          FROM episodes WHERE phase = 'eval' GROUP BY ALL),
rewards AS (SELECT t.env, t.iteration, avg(c.reward) AS reward_mean, max(c.reward) AS reward_max, min(c.reward) AS reward_min,
                   count(*) AS n_steps FROM train t JOIN clean c USING (episode_id) GROUP BY ALL),
sizes AS (SELECT env, iteration, least(100000, sum(n_steps) OVER (PARTITION BY env ORDER BY iteration))::BIGINT AS buffer_size
          FROM rewards),
pools AS (SELECT r.env, r.iteration, t.total FROM rollout r JOIN train t ON t.env = r.env AND t.iteration <= r.iteration),
cutoffs AS (SELECT env, iteration, count(*) AS n_episodes, quantile_cont(total, 0.9) AS cutoff FROM pools GROUP BY ALL),
kept AS (SELECT env, iteration, count(*) AS n_kept FROM pools JOIN cutoffs USING (env, iteration) WHERE total >= cutoff GROUP BY ALL)
SELECT env, iteration, rollout_mean, rollout_max, rollout_min, eval_mean, eval_max, eval_min, reward_mean, reward_max,
       reward_min, n_episodes, buffer_size, cutoff, n_kept
FROM rollout LEFT JOIN evals USING (env, iteration) JOIN rewards USING (env, iteration) JOIN sizes USING (env, iteration)
  JOIN cutoffs USING (env, iteration) JOIN kept USING (env, iteration)"""
