"""Caller-supplied models, tokenizers, scorers and callbacks run over DataFrames.

A model is given as a picklable factory; each Python worker builds it once
per task and feeds it Arrow batches, so the expensive load is not repeated
per row.  Errors are isolated per row: a failing batch is retried row by row
and each failure becomes an ``error`` value instead of stopping the job.
Everything around the model (prompt assembly, padding, cutting, joining
and aggregation) stays in native expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.session import ship_package

GENERATED = T.StructType([T.StructField("completion", T.StringType()), T.StructField("error", T.StringType())])
SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("error", T.StringType())])


def _generate_batch(model, prompts: list, params: dict) -> tuple[list, list]:
    try:
        outs = list(model.generate(prompts, **params))
        if len(outs) != len(prompts):
            raise ValueError("model returned a different number of outputs")
        return [None if o is None else str(o) for o in outs], [None] * len(prompts)
    except Exception:
        texts, errors = [], []
        for p in prompts:
            try:
                texts.append(str(model.generate([p], **params)[0]))
                errors.append(None)
            except Exception as e:
                texts.append(None)
                errors.append(f"{type(e).__name__}: {e}")
        return texts, errors


def generate(df: DataFrame, prompt_col: str, model_factory: Callable, params: dict | None = None) -> DataFrame:
    """Add ``completion`` and ``error`` columns: one generated text or one error per row."""
    ship_package(df.sparkSession)
    params = dict(params or {})

    @F.pandas_udf(GENERATED)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for prompts in batches:
            texts, errors = _generate_batch(model, prompts.tolist(), params)
            yield pd.DataFrame({"completion": texts, "error": errors})

    return df.withColumn("_g", run(F.col(prompt_col))).select(
        "*", F.col("_g.completion").alias("completion"), F.col("_g.error").alias("error")
    ).drop("_g")


def generate_rows(df: DataFrame, prompt_col: str, output_col: str, model_factory: Callable, params: dict | None = None) -> DataFrame:
    """The rows of ``df`` with the text generated for each in ``output_col``; rows whose call fails or gives none are left out."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for rows in batches:
            texts, _ = _generate_batch(model, rows[prompt_col].tolist(), dict(params or {}))
            yield rows.assign(**{output_col: texts}).dropna(subset=[output_col])

    return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField(output_col, T.StringType())]))


def _score_batch(scorer, queries: list, responses: list) -> tuple[list, list]:
    """Scores and errors of a batch; if it fails as a whole, each pair is tried alone."""
    try:
        scores = [float(s) for s in scorer.score(queries, responses)]
        if len(scores) != len(queries):
            raise ValueError("scorer returned a different number of scores")
        return scores, [None] * len(scores)
    except Exception as e:
        if len(queries) == 1:
            return [None], [f"{type(e).__name__}: {e}"]
    pairs = [_score_batch(scorer, [q], [r]) for q, r in zip(queries, responses)]
    return [s[0] for s, _ in pairs], [e[0] for _, e in pairs]


def score_texts(df: DataFrame, query_col: str, response_col: str, scorer_factory: Callable) -> DataFrame:
    """Add ``scores`` struct(score, error) from a caller-supplied pair scorer."""
    ship_package(df.sparkSession)

    @F.pandas_udf(SCORED)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for queries, responses in batches:
            scores, errors = _score_batch(scorer, queries.tolist(), responses.tolist())
            yield pd.DataFrame({"score": scores, "error": errors})

    return df.withColumn("scores", run(F.col(query_col), F.col(response_col)))


def token_ids(df: DataFrame, text_col: str, tokenizer_factory: Callable, out_col: str = "ids") -> DataFrame:
    """Add ``out_col`` array<int> of token ids from a caller-supplied tokenizer (no cutting or padding)."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = tokenizer_factory()
        for texts in batches:
            yield pd.Series([list(tok.encode(t if t is not None else "")) for t in texts])

    return df.withColumn(out_col, run(F.col(text_col)))


def window_tokens(ids: Column, max_length: int, truncate_side: str = "right", pad_side: str | None = None, pad_id: int = 0) -> Column:
    """struct(input_ids, attention_mask): ids cut to ``max_length`` and optionally padded to it."""
    n = F.size(ids)
    if truncate_side == "left":
        cut = F.when(n > max_length, F.slice(ids, n - max_length + 1, max_length)).otherwise(ids)
    else:
        cut = F.slice(ids, 1, max_length)
    mask = F.transform(cut, lambda _: F.lit(1))
    if pad_side:
        missing = F.greatest(F.lit(max_length) - F.size(cut), F.lit(0))
        pad_ids = F.array_repeat(F.lit(pad_id), missing)
        pad_mask = F.array_repeat(F.lit(0), missing)
        if pad_side == "left":
            cut, mask = F.concat(pad_ids, cut), F.concat(pad_mask, mask)
        else:
            cut, mask = F.concat(cut, pad_ids), F.concat(mask, pad_mask)
    return F.struct(cut.alias("input_ids"), mask.alias("attention_mask"))


def join_prompt_response(
    prompt_ids: Column, response_ids: Column, max_prompt: int = 128, max_length: int = 1024, ignore: int = -100, longest: Column | None = None
) -> Column:
    """struct(input_ids, labels): prompt then response, prompt positions masked from the loss.

    A pair longer than ``max_length`` keeps the last ``max_prompt`` prompt
    tokens, then the response is cut to fit.  ``longest`` is the length of the
    longest response to the prompt (default: this one), so that all of them get
    the same prompt.
    """
    n_p, n_r = F.size(prompt_ids), F.size(response_ids) if longest is None else longest
    too_long = n_p + n_r > max_length
    p = F.when(too_long & (n_p > max_prompt), F.slice(prompt_ids, n_p - max_prompt + 1, max_prompt)).otherwise(prompt_ids)
    room = F.greatest(F.lit(max_length) - F.size(p), F.lit(0))
    r = F.when(too_long, F.slice(response_ids, 1, room)).otherwise(response_ids)
    ids = F.concat(p, r)
    labels = F.concat(F.array_repeat(F.lit(ignore), F.size(p)), r)
    return F.struct(ids.alias("input_ids"), labels.alias("labels"))


def map_episodes(steps: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema, key: str = "episode_id") -> DataFrame:
    """Apply a user function to each whole episode (a pandas frame of its steps)."""
    ship_package(steps.sparkSession)
    return steps.groupBy(key).applyInPandas(fn, schema)


def decode_column(col: Column, fn: Callable[[pd.Series], pd.Series], return_type=T.StringType()) -> Column:
    """Apply a user function to batches of a column (for example, decoding raw actions)."""

    @F.pandas_udf(return_type)
    def run(batch: pd.Series) -> pd.Series:
        return fn(batch)

    return run(col)
