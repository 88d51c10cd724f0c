"""Scores of logged critic and policy outputs: TD targets, advantages, best-of-n, losses.

All per-token work is a native array fold on the row (``zip_with`` then
``aggregate``); all reports are one ``groupBy`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprig.functions.text import let


def td_target(reward: Column, done: Column, next_value: Column, gamma: float) -> Column:
    """``reward`` when done, else ``reward + gamma * next_value`` (null when that is null)."""
    return F.when(done, reward).otherwise(reward + F.lit(gamma) * next_value)


def with_td_targets(joined: DataFrame, gamma: float = 0.95) -> DataFrame:
    """Add target_v1 and target_v2 from reward, done, next_v1 and next_v2."""
    return joined.withColumn("target_v1", td_target(F.col("reward"), F.col("done"), F.col("next_v1"), gamma)).withColumn(
        "target_v2", td_target(F.col("reward"), F.col("done"), F.col("next_v2"), gamma)
    )


def logged_action_scores(critic_scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Critic rows of the logged action (idx 0) joined to their cleaned step."""
    critic = critic_scores.where(F.col("idx") == 0).drop("action")
    return critic.join(steps.select("episode_id", "step", "iteration", "reward", "done"), ["episode_id", "step"])


def with_advantage(scores: DataFrame) -> DataFrame:
    """q = least(q1, q2), v = least(v1, v2), advantage = q - v."""
    return (
        scores.withColumn("q", F.least("q1", "q2"))
        .withColumn("v", F.least("v1", "v2"))
        .withColumn("advantage", F.col("q") - F.col("v"))
    )


def best_of_n(candidates: DataFrame, score: Column | None = None) -> DataFrame:
    """episode_id, step, idx, action, score, n_candidates: the best-scoring candidate per step.

    The score is ``least(target_q1, target_q2)`` by default; among equal
    scores the smallest idx wins.  ``max_by`` aggregates partially per task.
    """
    score = score if score is not None else F.least("target_q1", "target_q2")
    scored = candidates.withColumn("_score", score)
    best = F.max_by(
        F.struct("idx", "action", F.col("_score").alias("score")),
        F.struct(F.col("_score"), (-F.col("idx")).alias("_neg_idx")),
    )
    return (
        scored.groupBy("episode_id", "step")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("n_candidates"))
        .select("episode_id", "step", "b.idx", "b.action", "b.score", "n_candidates")
    )


def masked_log_prob(logprobs: Column, mask: Column) -> Column:
    """Sum of ``logprobs[p] * mask[p]`` over the positions both arrays have."""
    products = F.zip_with(
        logprobs, mask, lambda lp, m: F.coalesce(lp.cast("double") * m.cast("double"), F.lit(0.0))
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sequence_log_probs(critic_scores: DataFrame) -> DataFrame:
    """episode_id, step, idx, log_prob, n_tokens."""
    return critic_scores.select(
        "episode_id",
        "step",
        "idx",
        F.coalesce(masked_log_prob(F.col("logprobs"), F.col("token_mask")), F.lit(0.0)).alias("log_prob"),
        F.coalesce(
            F.aggregate("token_mask", F.lit(0).cast("bigint"), lambda acc, m: acc + F.coalesce(m, F.lit(0))),
            F.lit(0).cast("bigint"),
        ).alias("n_tokens"),
    )


def _series_stats(name: str) -> list[Column]:
    c = F.col(name)
    return [
        F.avg(c).alias(f"{name}_mean"),
        F.min(c).alias(f"{name}_min"),
        F.max(c).alias(f"{name}_max"),
        F.stddev_samp(c).alias(f"{name}_std"),
    ]


def critic_report(targets: DataFrame, by: tuple[str, ...] = ("iteration",)) -> DataFrame:
    """Per group: n_rows, the four squared-error losses and stats of six value series.

    ``targets`` holds q1, q2, v1, v2, target_q1, target_q2, target_v1, target_v2.
    Rows with a null target leave that loss only (``avg`` skips nulls).
    """
    losses = [
        F.avg(F.pow(F.col("q1") - F.col("target_v1"), 2)).alias("q1_loss"),
        F.avg(F.pow(F.col("q2") - F.col("target_v2"), 2)).alias("q2_loss"),
        F.avg(F.pow(F.col("v1") - F.col("target_q1"), 2)).alias("v1_loss"),
        F.avg(F.pow(F.col("v2") - F.col("target_q2"), 2)).alias("v2_loss"),
    ]
    stats = [s for name in ("q1", "q2", "v1", "v2", "target_q1", "target_q2") for s in _series_stats(name)]
    return targets.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *losses, *stats)


def nll_report(log_probs: DataFrame, by: tuple[str, ...] = ("iteration",)) -> DataFrame:
    """n_actions, nll = -mean(log_prob), mean_tokens per group."""
    return log_probs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_actions"),
        (-F.avg("log_prob")).alias("nll"),
        F.avg("n_tokens").alias("mean_tokens"),
    )


def policy_report(chosen: DataFrame, by: tuple[str, ...] = ("iteration",)) -> DataFrame:
    """Policy-gradient loss, value loss and residual advantage per group and baseline.

    ``chosen`` holds advantage, log_prob, logprobs, token_mask and
    token_values (null without a token baseline).  Per-row token sums are
    array folds; the report is one grouped aggregation of those sums.
    """
    baseline = F.col("token_values").isNotNull()
    n_pos = F.size("token_values")

    def at(arr: str, i: Column) -> Column:
        return F.coalesce(F.get(F.col(arr), i).cast("double"), F.lit(0.0))

    def token_sums(residuals: Column) -> Column:
        # residuals are bound once; each position is visited once per sum
        positions = F.sequence(F.lit(0), F.greatest(F.size(residuals) - 1, F.lit(0)))
        valid = F.filter(positions, lambda i: i < F.size(residuals))
        pg = F.aggregate(valid, F.lit(0.0), lambda acc, i: acc + F.get(residuals, i) * at("logprobs", i) * at("token_mask", i))
        sq = F.aggregate(valid, F.lit(0.0), lambda acc, i: acc + F.pow(F.get(residuals, i) * at("token_mask", i), 2))
        total = F.aggregate(residuals, F.lit(0.0), lambda acc, r: acc + r)
        return F.struct(pg.alias("pg"), sq.alias("sq"), total.alias("res"))

    sums = let(F.transform("token_values", lambda tv: F.col("advantage") - tv.cast("double")), token_sums)
    rows = chosen.withColumn("baseline", baseline).withColumn("_s", F.when(F.col("baseline"), sums)).select(
        *by,
        "baseline",
        "advantage",
        F.when(F.col("baseline"), F.col("_s.pg")).otherwise(F.col("log_prob") * F.col("advantage")).alias("_pg"),
        F.when(F.col("baseline"), F.col("_s.sq")).otherwise(F.lit(0.0)).alias("_sq"),
        F.when(F.col("baseline"), F.col("_s.res")).otherwise(F.lit(0.0)).alias("_res"),
        F.when(F.col("baseline"), n_pos).otherwise(F.lit(0)).cast("bigint").alias("_npos"),
    )
    agg = rows.groupBy(*by, "baseline").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (-F.avg("_pg")).alias("pg_loss"),
        F.sum("_sq").alias("_sq_sum"),
        F.sum("_res").alias("_res_sum"),
        F.sum("_npos").alias("_npos_sum"),
        F.avg("advantage").alias("adv_mean"),
        F.min("advantage").alias("adv_min"),
        F.max("advantage").alias("adv_max"),
        F.stddev_samp("advantage").alias("adv_std"),
    )

    def per_position(s: str) -> Column:
        return F.when(F.col("_npos_sum") > 0, F.col(s) / F.col("_npos_sum")).otherwise(F.lit(0.0))

    return agg.select(
        *by,
        "baseline",
        "n_rows",
        "pg_loss",
        F.when(F.col("baseline"), per_position("_sq_sum")).otherwise(F.lit(0.0)).alias("value_loss"),
        "adv_mean",
        "adv_min",
        "adv_max",
        "adv_std",
        F.when(F.col("baseline"), per_position("_res_sum")).otherwise(F.lit(0.0)).alias("residual_mean"),
    )
