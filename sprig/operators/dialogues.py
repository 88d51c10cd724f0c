"""Dialogue operators: openers, nesting of turns, rendering, and dialogues as agent steps.

A stored dialogue is one row holding its whole message array, so every
per-dialogue computation here (openers, steps, rewards, truncation at the
first success) is an array expression on that row and needs no shuffle.
Only the cross-dialogue summaries group, and they aggregate partially on the
map side before their exchange, so a hot opener costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.chat import HEADER_STYLE, MESSAGES, ChatTemplate, render_chat
from sprig.functions.text import extract_between, let, py_strip


def opener_column(messages: Column) -> Column:
    """Content of the first message whose role is not ``system``, whatever that role."""
    first = F.try_element_at(F.filter(messages, lambda m: F.coalesce(m["role"], F.lit("")) != "system"), F.lit(1))
    return first["content"]


def with_openers(dialogues: DataFrame) -> DataFrame:
    return dialogues.withColumn("opener", opener_column(F.col("messages")))


def distinct_openers(dialogues: DataFrame) -> DataFrame:
    """opener, n_dialogues, first_conv_id; openers are compared exactly."""
    return (
        with_openers(dialogues)
        .where(F.col("opener").isNotNull())
        .groupBy("opener")
        .agg(F.count(F.lit(1)).alias("n_dialogues"), F.min("conv_id").alias("first_conv_id"))
    )


def approx_openers_per_week(dialogues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """week (Monday, UTC), exact n_dialogues and a HyperLogLog++ estimate of distinct openers."""
    # shift to UTC wall-clock time first, so the week does not depend on the session time zone
    tz = dialogues.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_wall = F.to_utc_timestamp(F.col("created_at"), tz)
    return (
        with_openers(dialogues)
        .withColumn("week", F.to_date(F.date_trunc("week", utc_wall)))
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("n_dialogues"),
            F.approx_count_distinct("opener", rsd).cast("bigint").alias("approx_openers"),
        )
    )


def nest_turns(turns: DataFrame) -> DataFrame:
    """conv_id, messages ordered by turn (nulls last, then role, text), n_messages, has_system."""

    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]

    key = F.struct(*nulls_last("turn"), *nulls_last("role"), *nulls_last("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(key)).alias("_sorted"))
    msgs = F.transform("_sorted", lambda s: F.struct(s["role"].alias("role"), s["text"].alias("content")))
    return grouped.select(
        "conv_id",
        msgs.cast(MESSAGES).alias("messages"),
        F.size("_sorted").cast("int").alias("n_messages"),
        F.exists("_sorted", lambda s: F.coalesce(s["role"] == "system", F.lit(False))).alias("has_system"),
    )


def first_assistant_reply(dialogues: DataFrame, template: ChatTemplate = HEADER_STYLE) -> DataFrame:
    """conv_id, reply: the first assistant turn recovered from the rendered chat text."""
    rendered = render_chat(F.col("messages"), template)
    start = template.header_open + "assistant" + template.header_close
    has_assistant = F.exists("messages", lambda m: F.coalesce(m["role"] == "assistant", F.lit(False)))
    return dialogues.where(has_assistant).select(
        "conv_id", extract_between(rendered, start, template.end_of_turn).alias("reply")
    )


STEP = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("observation", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("next_observation", T.StringType()),
    ]
)


def dialogue_steps_column(messages: Column, assistant: str = "Helper", user: str = "User") -> Column:
    """array<step>: one step per assistant message, with history, reply and next history."""

    def render(m: Column) -> Column:
        label = (
            F.when(m["role"] == "assistant", F.lit(assistant))
            .when(m["role"] == "user", F.lit(user))
            .otherwise(F.coalesce(m["role"], F.lit("")))
        )
        return F.concat(label, F.lit(": "), F.coalesce(m["content"], F.lit("")), F.lit("\n"))

    def steps(turns: Column, rendered: Column) -> Column:
        n = F.size(turns)
        positions = F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.coalesce(F.get(turns, i - 1)["role"] == "assistant", F.lit(False)),
        )

        def step(i: Column, k: Column) -> Column:
            nxt = F.get(turns, i)
            reply_present = F.coalesce(nxt["role"] == "user", F.lit(False))

            def build(observation: Column) -> Column:
                next_obs = F.concat(
                    observation,
                    F.get(rendered, i - 1),
                    F.when(reply_present, F.get(rendered, i)).otherwise(F.lit("")),
                )
                return F.struct(
                    (k + 1).cast("int").alias("step"),
                    observation.alias("observation"),
                    F.get(turns, i - 1)["content"].alias("action"),
                    F.when(reply_present, nxt["content"]).alias("reply"),
                    next_obs.alias("next_observation"),
                )

            # the history string is built once and reused for the next observation
            return let(F.array_join(F.slice(rendered, 1, i - 1), ""), build)

        return F.transform(positions, step)

    turns = F.filter(messages, lambda m: F.coalesce(m["role"], F.lit("")) != "system")
    return let(turns, lambda t: let(F.transform(t, render), lambda r: steps(t, r)))


def dialogue_transitions(dialogues: DataFrame, assistant: str = "Helper", user: str = "User") -> DataFrame:
    """conv_id, step, observation, action, reply, next_observation."""
    return dialogues.select("conv_id", F.inline(dialogue_steps_column(F.col("messages"), assistant, user)))


def reply_after_last_question(reply: Column) -> Column:
    """The reply after its last ``?``, stripped (the whole stripped reply without one)."""
    return py_strip(F.substring_index(F.coalesce(reply, F.lit("")), "?", -1))


def chat_reward(reply_cut: Column, step: Column, success_word: str = "thank") -> tuple[Column, Column]:
    """(success, reward): 2 on success, 1 on steps 4 to 6, else -1."""
    success = F.lower(reply_cut).contains(success_word.lower())
    reward = (
        F.when(success, F.lit(2.0)).when((step >= 4) & (step <= 6), F.lit(1.0)).otherwise(F.lit(-1.0))
    )
    return success, reward


def score_dialogues(
    dialogues: DataFrame,
    success_word: str = "thank",
    max_steps: int = 5,
    assistant: str = "Helper",
    user: str = "User",
) -> DataFrame:
    """conv_id, step, reply_cut, reward, done; steps after the first done are dropped.

    Scoring and truncation run on each dialogue's step array before it is
    exploded, so the first-done cut needs no window or shuffle.
    """
    steps = F.filter(
        dialogue_steps_column(F.col("messages"), assistant, user), lambda s: s["step"] <= max_steps
    )

    def scored(s: Column) -> Column:
        cut = reply_after_last_question(s["reply"])
        success, reward = chat_reward(cut, s["step"], success_word)
        return F.struct(
            s["step"].alias("step"),
            cut.alias("reply_cut"),
            reward.alias("reward"),
            (success | (s["step"] == max_steps)).alias("done"),
        )

    return dialogues.select("conv_id", F.inline(until_first_done(F.transform(steps, scored))))


def until_first_done(steps: Column) -> Column:
    """The steps up to and including the first one marked done (all of them when none is)."""

    def cut(ss: Column) -> Column:
        first = F.try_element_at(F.transform(F.filter(ss, lambda s: s["done"]), lambda s: s["step"]), F.lit(1))
        return let(first, lambda fd: F.filter(ss, lambda s: fd.isNull() | (s["step"] <= fd)))

    return let(steps, cut)
