"""Whole dialogue jobs: openers, nesting, rendering, agent steps, rewards and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.functions.chat import MESSAGE
from sprig.operators import corpus as cp
from sprig.operators import datasets as ds
from sprig.operators import dialogues as dlg
from sprig.operators import extraction as ex
from sprig.functions.text import is_blank
from sprig.plans.synthesis import DEFAULT_SEED, SYSTEM_MESSAGE, _strip_sql
from sprig.session import work_path
from sprig.sources.files import read_parquet, write_parquet
from sprig.sources.tables import read_table


def _dialogues(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dialogues")


def distinct_openers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct opening questions with the number of dialogues and the first conv_id of each."""
    return dlg.distinct_openers(_dialogues(spark, folder))


def clarification_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat prompts that ask the generator for an ideal and a rejected reply to each distinct opening question."""
    return cp.clarification_prompts(distinct_openers(spark, folder).where("opener is not null"))


def approx_distinct_openers(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: dialogues and an estimate of distinct openers, to size the clarification job."""
    return dlg.approx_openers_per_week(_dialogues(spark, folder))


def nest_conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form conversation turns collected into one ordered message list per conversation."""
    return dlg.nest_turns(read_table(spark, folder, "conversations"))


def first_assistant_reply(spark: SparkSession, folder: str) -> DataFrame:
    """The first assistant reply recovered from each dialogue's rendered chat text."""
    return dlg.first_assistant_reply(_dialogues(spark, folder))


def dialogue_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dialogues as agent steps: history, action, user reply and next history."""
    return dlg.dialogue_transitions(_dialogues(spark, folder))


def chat_rewards(spark: SparkSession, folder: str, success_word: str = "thank", max_steps: int = 5) -> DataFrame:
    """Chat dialogues scored step by step until the user thanks the assistant or the step cap."""
    return dlg.score_dialogues(_dialogues(spark, folder), success_word, max_steps)


def build_multiturn_splits(dialogues: DataFrame, out_dir: str, system: str = SYSTEM_MESSAGE, seed=DEFAULT_SEED) -> DataFrame:
    """Prefix-cut dialogues split 70/30 into train and test, written one dataset per split."""
    spark = dialogues.sparkSession
    first_is_system = F.coalesce(F.get(F.col("messages"), 0)["role"] == "system", F.lit(False))
    system_msg = F.array(F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")).cast(MESSAGE))
    with_system = dialogues.select(
        "conv_id",
        F.when(first_is_system, F.col("messages")).otherwise(F.concat(system_msg, F.col("messages"))).alias("messages"),
    ).where(F.size("messages") >= 3)
    cut = ds.cut_conversations(with_system, "conv_id", seed)
    split = ds.split_test_share(cut, "conv_id", seed, 3)
    path = write_parquet(split.select("conv_id", "split", "n_kept", "messages"), f"{out_dir}/splits", ["split"])
    return read_parquet(spark, path).select("conv_id", "split", "n_kept", "messages")


def multiturn_sft_splits(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Dialogues cut to a random odd-length prefix and split 70/30, reproducibly by seed."""
    return build_multiturn_splits(_dialogues(spark, folder), work_path(spark, "multiturn"), seed=seed)


def clarify_request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct opener: its clarification requests and whether any returned output."""
    dialogues = _dialogues(spark, folder)
    openers = dlg.distinct_openers(dialogues).select("opener")
    conv_opener = dlg.with_openers(dialogues).where(F.col("opener").isNotNull()).select("conv_id", "opener")
    requests = ex.unique_requests(read_table(spark, folder, "completions"), "clarify").select(
        "request_id", "conv_id", (~is_blank(F.col("completion"))).alias("_has_output")
    )
    per_opener = (
        requests.join(conv_opener, "conv_id")
        .groupBy("opener")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("_has_output"), 1)).alias("n_with_output"))
    )
    return openers.join(per_opener, "opener", "left").select(
        "opener",
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_with_output", F.lit(0)).cast("bigint").alias("n_with_output"),
        (F.coalesce("n_with_output", F.lit(0)) == 0).alias("missing_output"),
    )


# Equivalent SQL (DuckDB) for the opener summary.
DISTINCT_OPENERS_SQL = """WITH o AS (
  SELECT conv_id, list_filter(messages, lambda m: coalesce(m.role, '') <> 'system')[1].content AS opener
  FROM dialogues)
SELECT opener, count(*) AS n_dialogues, min(conv_id) AS first_conv_id
FROM o WHERE opener IS NOT NULL GROUP BY opener"""

CLARIFICATION_PROMPTS_SQL = f"""WITH o AS (
  SELECT opener, 'Give an ideal_response and a rejected_response in YAML.' || chr(10) || 'user_query: "' || {_strip_sql('opener')} || '"' AS ask
  FROM ({DISTINCT_OPENERS_SQL}))
SELECT opener, [{{'role': 'system', 'content': 'You are a helpful assistant.'}}, {{'role': 'user', 'content': ask}}] AS messages,
  '<|begin_of_text|><|start_header_id|>system<|end_header_id|>' || chr(10) || chr(10) || 'You are a helpful assistant.<|eot_id|>'
  || '<|start_header_id|>user<|end_header_id|>' || chr(10) || chr(10) || ask || '<|eot_id|>'
  || '<|start_header_id|>assistant<|end_header_id|>' || chr(10) || chr(10) AS prompt
FROM o"""

NEST_CONVERSATION_TURNS_SQL = """SELECT conv_id,
  list({'role': role, 'content': text} ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS messages,
  count(*)::INT AS n_messages, bool_or(coalesce(role = 'system', false)) AS has_system
FROM conversations GROUP BY conv_id"""

FIRST_ASSISTANT_REPLY_SQL = """WITH r AS (
  SELECT conv_id, '<|begin_of_text|>' || array_to_string(list_transform(messages, lambda m:
      '<|start_header_id|>' || m.role || '<|end_header_id|>' || chr(10) || chr(10)
      || regexp_replace(coalesce(m.content, ''), '\\A[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+\\z', '', 'g')
      || '<|eot_id|>'), '') AS t
  FROM dialogues WHERE list_contains(list_transform(messages, lambda m: m.role), 'assistant'))
SELECT conv_id,
  split_part(split_part(t, '<|start_header_id|>assistant<|end_header_id|>' || chr(10) || chr(10), 2), '<|eot_id|>', 1) AS reply
FROM r"""

DIALOGUE_STEPS_CTE = """
d AS (SELECT conv_id, list_filter(messages, lambda m: coalesce(m.role, '') <> 'system') AS t FROM dialogues),
r AS (
  SELECT conv_id, t, list_transform(t, lambda m:
      CASE WHEN m.role = 'assistant' THEN 'Helper' WHEN m.role = 'user' THEN 'User' ELSE coalesce(m.role, '') END
      || ': ' || coalesce(m.content, '') || chr(10)) AS rend
  FROM d),
s AS (SELECT conv_id, t, rend, unnest(list_filter(range(1, len(t) + 1), lambda i: t[i].role = 'assistant')) AS i FROM r),
steps AS (
  SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY i)::INT AS step,
    array_to_string(rend[1:i - 1], '') AS observation, t[i].content AS action,
    CASE WHEN t[i + 1].role = 'user' THEN t[i + 1].content END AS reply,
    array_to_string(rend[1:i - 1], '') || rend[i] || CASE WHEN t[i + 1].role = 'user' THEN rend[i + 1] ELSE '' END
      AS next_observation
  FROM s)"""

DIALOGUE_TRANSITIONS_SQL = f"WITH {DIALOGUE_STEPS_CTE} SELECT * FROM steps"

# Python's str.strip as a DuckDB (RE2) pattern.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_STRIP = f"'\\A{_WS}+|{_WS}+\\z'"

CHAT_REWARDS_SQL = f"""WITH {DIALOGUE_STEPS_CTE},
c AS (
  SELECT conv_id, step, regexp_replace(string_split(coalesce(reply, ''), '?')[-1], {_STRIP}, '', 'g') AS reply_cut
  FROM steps WHERE step <= 5),
w AS (
  SELECT conv_id, step, reply_cut,
    CASE WHEN contains(lower(reply_cut), 'thank') THEN 2.0 WHEN step BETWEEN 4 AND 6 THEN 1.0 ELSE -1.0 END AS reward,
    contains(lower(reply_cut), 'thank') OR step = 5 AS done
  FROM c),
f AS (SELECT *, min(CASE WHEN done THEN step END) OVER (PARTITION BY conv_id) AS first_done FROM w)
SELECT conv_id, step, reply_cut, reward, done FROM f WHERE first_done IS NULL OR step <= first_done"""

CLARIFY_REQUEST_COVERAGE_SQL = """WITH o AS (
  SELECT conv_id, list_filter(messages, lambda m: coalesce(m.role, '') <> 'system')[1].content AS opener FROM dialogues),
openers AS (SELECT DISTINCT opener FROM o WHERE opener IS NOT NULL),
req AS (SELECT DISTINCT request_id, conv_id, completion FROM completions WHERE task = 'clarify'),
per AS (
  SELECT o.opener, count(*) AS n_requests,
    count(*) FILTER (WHERE req.completion IS NOT NULL AND regexp_replace(req.completion,
      '\\A[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+\\z', '', 'g') <> '') AS n_with_output
  FROM req JOIN o ON req.conv_id = o.conv_id WHERE o.opener IS NOT NULL GROUP BY o.opener)
SELECT openers.opener, coalesce(n_requests, 0) AS n_requests, coalesce(n_with_output, 0) AS n_with_output,
  coalesce(n_with_output, 0) = 0 AS missing_output
FROM openers LEFT JOIN per ON openers.opener = per.opener"""


def _hash_sql(seed, key_sql: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || ({key_sql})::VARCHAR), 1, 15))::BIGINT"


MULTITURN_SFT_SPLITS_SQL = f"""WITH d AS (
  SELECT conv_id, CASE WHEN coalesce(messages[1].role = 'system', false) THEN messages
                  ELSE list_concat([{{'role': 'system', 'content': '{SYSTEM_MESSAGE}'}}], messages) END AS messages
  FROM dialogues),
k AS (
  SELECT conv_id, messages, (3 + 2 * ({_hash_sql(f"{DEFAULT_SEED}:prefix", 'conv_id')} % ((len(messages) - 1) // 2)))::INT AS n_kept
  FROM d WHERE len(messages) >= 3),
p AS (SELECT *, row_number() OVER (ORDER BY {_hash_sql(DEFAULT_SEED, 'conv_id')}, conv_id) AS pos, count(*) OVER () AS n FROM k)
SELECT conv_id, CASE WHEN pos <= (3 * n + 9) // 10 THEN 'test' ELSE 'train' END AS split, n_kept, messages[1:n_kept] AS messages
FROM p"""
