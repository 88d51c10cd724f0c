"""Jobs that run caller-supplied models, tokenizers and scorers over the tables.

Every function takes a factory for the model (built once per Python worker
task) and returns a DataFrame; outputs of model calls are written before
anything reads them, because model calls are costly and not repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.ordering import seeded_hash, with_positions
from sprig.functions.text import fill_template
from sprig.operators import corpus as cp
from sprig.operators import inference as inf
from sprig.operators import metrics as mt
from sprig.plans.evaluation import EVAL_TEMPLATE, QUESTION_PLACEHOLDER, list_runs, missing_predictions, to_eval_set
from sprig.session import ship_package
from sprig.sources.batches import append_batch, committed_batches, read_batches
from sprig.sources.files import read_parquet, write_parquet, write_partitions
from sprig.sources.tables import read_table

# Sampling settings of synthetic-data generation.
GENERATION_PARAMS = {"temperature": 0.75, "top_p": 0.95, "max_new_tokens": 1024}
# Decoding settings of test-set prediction.
PREDICTION_PARAMS = {"num_beams": 5, "max_new_tokens": 64, "no_repeat_ngram_size": 2}


def generate_completions(pages: DataFrame, model_factory: Callable, out_dir: str, model_name: str, params: dict | None = None) -> DataFrame:
    """request_id, url, task, model, completion, error for every corpus page and task, saved first."""
    spark = pages.sparkSession
    corpus, _ = cp.page_corpus(pages)
    prompts = cp.generation_prompts(corpus).select(
        F.xxhash64("url", "task").alias("request_id"), "url", "task", "prompt"
    )
    prompt_path = write_parquet(prompts, f"{out_dir}/prompts")
    saved = read_parquet(spark, prompt_path)
    out = inf.generate(saved, "prompt", model_factory, params or GENERATION_PARAMS).select(
        "request_id", "url", "task", F.lit(model_name).alias("model"), "completion", "error"
    )
    return read_parquet(spark, write_parquet(out, f"{out_dir}/completions"))


def predict_test_set(
    items: DataFrame,
    model_factory: Callable,
    out_dir: str,
    method: str,
    model_name: str,
    template: str = EVAL_TEMPLATE,
    params: dict | None = None,
) -> DataFrame:
    """Raw outputs of one run (method, model) for every evaluation item, saved under the run."""
    spark = items.sparkSession
    evals = to_eval_set(items).withColumn("prompt", fill_template(template, QUESTION_PLACEHOLDER, F.col("question")))
    out = inf.generate(evals, "prompt", model_factory, params or PREDICTION_PARAMS).select(
        F.lit(method).alias("method"),
        F.lit(model_name).alias("model"),
        "test_set",
        "example_id",
        F.coalesce("completion", F.lit("")).alias("output"),
        "error",
        F.current_timestamp().alias("created_at"),
    )
    path = write_partitions(out, f"{out_dir}/runs", ["method", "model"])
    run = read_parquet(spark, path).where((F.col("method") == method) & (F.col("model") == model_name))
    return run.select("method", "model", "test_set", "example_id", "output", "error", "created_at")


SAVED_PREDICTION = T.StructType([T.StructField(c, T.StringType()) for c in ("method", "model", "test_set", "example_id", "output")] + [T.StructField("is_new", T.BooleanType())])


def complete_prediction_runs(predictions: DataFrame, items: DataFrame, model_factory: Callable, store: str, batches: int = 4, params: dict | None = None) -> DataFrame:
    """The saved runs and, for every run, a prediction for each evaluation item that it lacked.

    The saved predictions become the store's first batch.  Missing items are then predicted in ``batches`` parts by
    their id, and each part is one more batch, so a job that stopped goes on with the items still missing.  An item
    whose call fails is not saved and is missing again in the next run of the job.
    """
    spark = predictions.sparkSession
    if not committed_batches(spark, store, "saved"):
        append_batch(predictions.select(*SAVED_PREDICTION.names[:-1], F.lit(False).alias("is_new")), store, "saved")
    runs = list_runs(read_batches(spark, store, SAVED_PREDICTION))
    for part in range(batches if runs else 0):
        evals = to_eval_set(items).where(F.pmod(F.xxhash64("example_id"), F.lit(batches)) == part)
        missing = missing_predictions(evals, read_batches(spark, store, SAVED_PREDICTION), runs)
        prompts = missing.select("*", F.concat(F.lit("Question: "), "question", F.lit("\nAnswer: ")).alias("prompt"), F.lit(True).alias("is_new"))
        append_batch(inf.generate_rows(prompts, "prompt", "output", model_factory, params or PREDICTION_PARAMS).select(*SAVED_PREDICTION.names), store, "predicted")
    return read_batches(spark, store, SAVED_PREDICTION)


def reward_model_scores(steps: DataFrame, scorer_factory: Callable) -> DataFrame:
    """episode_id, step, scores: a caller-supplied scorer over (observation, action) pairs."""
    rows = steps.where(F.col("action").isNotNull()).select("episode_id", "step", "observation", "action")
    return inf.score_texts(rows, "observation", "action", scorer_factory).select("episode_id", "step", "scores")


def token_windows(records: DataFrame, text_col: str, key: str, tokenizer_factory: Callable, pad_id: int = 0) -> DataFrame:
    """key, window, input_ids, attention_mask for three windows of each text.

    ``pad64``: cut to 64 and padded on the right; ``cut128``: cut to 128;
    ``last512``: the last 512 tokens.
    """
    ids = inf.token_ids(records.select(key, text_col), text_col, tokenizer_factory)
    windows = F.array(
        F.struct(F.lit("pad64").alias("window"), inf.window_tokens(F.col("ids"), 64, "right", "right", pad_id).alias("t")),
        F.struct(F.lit("cut128").alias("window"), inf.window_tokens(F.col("ids"), 128, "right").alias("t")),
        F.struct(F.lit("last512").alias("window"), inf.window_tokens(F.col("ids"), 512, "left").alias("t")),
    )
    return ids.select(key, F.explode(windows).alias("w")).select(
        key, "w.window", F.col("w.t.input_ids").alias("input_ids"), F.col("w.t.attention_mask").alias("attention_mask")
    )


def preference_token_pairs(triples: DataFrame, key: str, tokenizer_factory: Callable) -> DataFrame:
    """key, side (chosen or rejected), input_ids, labels: prompt and reply joined to fit 1024 tokens."""
    t = inf.token_ids(triples.select(key, "prompt", "chosen", "rejected"), "prompt", tokenizer_factory, "p_ids")
    t = inf.token_ids(t, "chosen", tokenizer_factory, "c_ids")
    t = inf.token_ids(t, "rejected", tokenizer_factory, "r_ids")
    longest = F.greatest(F.size("c_ids"), F.size("r_ids"))
    sides = F.array(
        F.struct(F.lit("chosen").alias("side"), inf.join_prompt_response(F.col("p_ids"), F.col("c_ids"), longest=longest).alias("j")),
        F.struct(F.lit("rejected").alias("side"), inf.join_prompt_response(F.col("p_ids"), F.col("r_ids"), longest=longest).alias("j")),
    )
    return t.select(key, F.explode(sides).alias("s")).select(
        key, "s.side", F.col("s.j.input_ids").alias("input_ids"), F.col("s.j.labels").alias("labels")
    )


def length_grouped_batches(
    records: DataFrame, key: str, length_col: str, batch_size: int = 8, group_batches: int = 50, seed=42
) -> DataFrame:
    """key, batch, position_in_batch: shuffled chunks of ``batch_size * group_batches`` records,
    each sorted by length (longest first) and cut into batches, so a batch holds similar lengths.
    """
    chunk = batch_size * group_batches
    pos = with_positions(records.withColumn("_order", seeded_hash(seed, key)), "_order", [key], "_pos").drop("_order")
    grouped = pos.withColumn("_group", F.floor((F.col("_pos") - 1) / chunk))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(F.col(length_col).desc(), F.col("_pos")))
    ranked = grouped.withColumn("_rank", rank)
    return ranked.select(
        key,
        length_col,
        (F.col("_group") * group_batches + F.floor((F.col("_rank") - 1) / batch_size)).cast("bigint").alias("batch"),
        ((F.col("_rank") - 1) % batch_size).cast("int").alias("position_in_batch"),
    )


def learned_metric_scores(pairs: DataFrame, scorer_factory: Callable) -> DataFrame:
    """method, model, test_set, learned_score, n_pairs: the mean of a learned pair score."""
    scored = inf.score_texts(pairs, "prediction", "reference", scorer_factory)
    return scored.groupBy(*mt.RUN).agg(F.avg("scores.score").alias("learned_score"), F.count(F.lit(1)).alias("n_pairs"))


MATCH = T.StructType([T.StructField(n, T.DoubleType()) for n in ("precision", "recall", "f1")])


@F.pandas_udf(MATCH)
def _greedy_cosine(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    out = []
    for p, r in zip(pred, ref):
        p = [v for v in (p if p is not None else []) if v is not None and len(v) > 0]
        r = [v for v in (r if r is not None else []) if v is not None and len(v) > 0]
        lengths = [len(v) for v in p + r]
        dim = max(set(lengths), key=lengths.count) if lengths else 0
        # vectors of another dimension cannot be compared; they are left out
        p = [v for v in p if len(v) == dim]
        r = [v for v in r if len(v) == dim]
        if not p or not r:
            out.append((0.0, 0.0, 0.0))
            continue
        a = np.stack([np.asarray(v, dtype=np.float64) for v in p])
        b = np.stack([np.asarray(v, dtype=np.float64) for v in r])
        a /= np.maximum(np.linalg.norm(a, axis=1, keepdims=True), 1e-12)
        b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
        sim = a @ b.T
        prec, rec = float(sim.max(axis=1).mean()), float(sim.max(axis=0).mean())
        out.append((prec, rec, 0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec)))
    return pd.DataFrame(out, columns=["precision", "recall", "f1"])


def embedding_match(pairs: DataFrame) -> DataFrame:
    """BERTScore-style precision, recall and F1 per run from token vectors.

    ``pairs`` holds the run columns and ``pred_vectors`` / ``ref_vectors``,
    arrays of token vectors.  Each token is matched to its most similar
    token on the other side by cosine similarity, without IDF weights.
    """
    ship_package(pairs.sparkSession)
    scored = pairs.withColumn("_m", _greedy_cosine(F.col("pred_vectors"), F.col("ref_vectors")))
    return scored.groupBy(*mt.RUN).agg(
        F.avg("_m.precision").alias("precision"),
        F.avg("_m.recall").alias("recall"),
        F.avg("_m.f1").alias("f1"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def mean_metrics(log: DataFrame, by: list[str], metrics: list[str]) -> DataFrame:
    """by..., metric, value: each metric averaged over the logged mini-batches of the group."""
    long = log.unpivot(by, metrics, "metric", "value")
    return long.groupBy(*by, "metric").agg(F.avg("value").alias("value"), F.count("value").alias("n_batches"))


def update_metric_means(spark: SparkSession, folder: str, batch_size: int = 8) -> DataFrame:
    """Per iteration: each critic metric averaged over the update's mini-batches.

    The mini-batch log is derived from the logged critic scores of the
    logged actions: each iteration's steps are cut into mini-batches of
    ``batch_size`` in a seeded order, and each mini-batch reports the mean,
    minimum and maximum of its Q and V values.
    """
    from sprig.plans.rollouts import clean_transitions

    steps = clean_transitions(spark, folder).select("episode_id", "step", "iteration")
    rows = read_table(spark, folder, "critic_scores").where(F.col("idx") == 0).join(steps, ["episode_id", "step"])
    rows = rows.withColumn("_key", F.concat_ws(":", "episode_id", "step"))
    pos = with_positions(rows.withColumn("_order", seeded_hash(0, F.col("_key"))), "_order", ["_key"], "_pos", group_cols=["iteration"])
    batches = pos.withColumn("minibatch", F.floor((F.col("_pos") - 1) / batch_size))
    log = batches.groupBy("iteration", "minibatch").agg(
        *[f(c).alias(f"{c}_{n}") for c in ("q1", "q2", "v1", "v2") for n, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    )
    metrics = [f"{c}_{n}" for c in ("q1", "q2", "v1", "v2") for n in ("mean", "min", "max")]
    return mean_metrics(log, ["iteration"], metrics)


def run_prediction_stream(
    items_stream: DataFrame, model_factory: Callable, sink: str, checkpoint: str, method: str, model_name: str, template: str = EVAL_TEMPLATE
) -> None:
    """Predict each arriving evaluation item and append the raw output to a checkpointed Parquet sink."""
    evals = to_eval_set(items_stream).withColumn("prompt", fill_template(template, QUESTION_PLACEHOLDER, F.col("question")))
    out = inf.generate(evals, "prompt", model_factory, PREDICTION_PARAMS).select(
        F.lit(method).alias("method"),
        F.lit(model_name).alias("model"),
        "test_set",
        "example_id",
        F.coalesce("completion", F.lit("")).alias("output"),
        "error",
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def pair_vectors(pairs: DataFrame, vectors: DataFrame, n_vectors: int) -> DataFrame:
    """Attach a vector to every token of both sides by hashing the token into the vector table.

    ``vectors`` holds ``slot`` (0..n_vectors-1) and ``embedding``; it is
    joined on the slot of each token after an explode, then regrouped per
    pair in token order.
    """
    from sprig.functions.tokens import alnum_tokens

    keys = [*mt.RUN, "example_id"]

    def side(col: str, name: str) -> DataFrame:
        toks = pairs.select(*keys, F.posexplode(alnum_tokens(F.col(col))).alias("_i", "_tok"))
        slotted = toks.withColumn("slot", F.pmod(F.xxhash64("_tok"), F.lit(n_vectors)))
        joined = slotted.join(vectors, "slot")
        return joined.groupBy(*keys).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("_i", "embedding"))), lambda s: s["embedding"]).alias(name)
        )

    # a side without tokens has no vectors, and its pair still counts
    sides = side("prediction", "pred_vectors"), side("reference", "ref_vectors")
    return pairs.select(*keys).join(sides[0], keys, "left").join(sides[1], keys, "left")


def _update_metric_means_sql() -> str:
    from sprig.plans.rollouts import CLEAN_STEPS_CTE

    stats = ", ".join(
        f"{fn}({c}) AS {c}_{name}" for c in ("q1", "q2", "v1", "v2") for name, fn in (("mean", "avg"), ("min", "min"), ("max", "max"))
    )
    metrics = ", ".join(f"{c}_{name}" for c in ("q1", "q2", "v1", "v2") for name in ("mean", "min", "max"))
    return f"""WITH {CLEAN_STEPS_CTE},
r AS (
  SELECT s.iteration, c.q1, c.q2, c.v1, c.v2,
    row_number() OVER (PARTITION BY s.iteration
      ORDER BY ('0x' || substr(md5('0:' || c.episode_id::VARCHAR || ':' || c.step::VARCHAR), 1, 15))::BIGINT,
               c.episode_id::VARCHAR || ':' || c.step::VARCHAR) AS pos
  FROM critic_scores c JOIN clean s USING (episode_id, step) WHERE c.idx = 0),
b AS (SELECT iteration, (pos - 1) // 8 AS minibatch, {stats} FROM r GROUP BY iteration, (pos - 1) // 8),
l AS (UNPIVOT b ON {metrics} INTO NAME metric VALUE value)
SELECT iteration, metric, avg(value) AS value, count(value) AS n_batches FROM l GROUP BY iteration, metric"""


UPDATE_METRIC_MEANS_SQL = _update_metric_means_sql()
