"""Guessing-game transcripts and shop sessions: rewards, behaviour-cloning examples and audits.

A transcript is one row holding its lines, so scoring, truncation at the
first success and the prefix expansion are array expressions on that row.
Shop sessions arrive as one row per action; each session is gathered once
(grouped by episode) and replayed through the page-state rules with a native
``aggregate`` fold.  A session is capped at eleven kept actions, so the
folded state stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.text import let, normalize_yes_no, py_strip
from sprig.operators.dialogues import until_first_done

BIG = 2**31 - 1


def split_question(line: Column) -> tuple[Column, Column]:
    """(question up to and including the first ``?``, the stripped rest)."""
    q = F.instr(line, "?")
    question = F.when(q > 0, F.substring(line, 1, q)).otherwise(line)
    answer = F.when(q > 0, py_strip(F.substring(line, q + 1, BIG))).otherwise(F.lit(""))
    return question, answer


def guessed_word(question: Column) -> Column:
    """The last space-separated word, lower-cased, after trailing non-letters are dropped."""
    trimmed = F.regexp_replace(question, r"\P{L}+\z", "")
    return F.when(trimmed == "", F.lit(None)).otherwise(F.lower(F.substring_index(trimmed, " ", -1)))


def alias_list(aliases: Column) -> Column:
    """Lower-cased ``;``-separated aliases."""
    return F.transform(F.split(aliases, ";"), lambda a: F.lower(a))


GAME_STEP = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("question", T.StringType()),
        T.StructField("norm_answer", T.StringType()),
        T.StructField("correct", T.BooleanType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("done", T.BooleanType()),
    ]
)


def score_games(games: DataFrame, lexicon: DataFrame, max_steps: int = 20) -> DataFrame:
    """episode_id, step, question, norm_answer, correct, reward, done; nothing after the first done.

    ``lexicon`` (word_id, aliases) is the fixed target list and is broadcast.
    The answer test is a substring test, so "I don't know" counts as "no",
    and a guess is one word, so multi-word aliases never match; both are
    kept because they define the rewards that were logged.
    """
    targets = F.broadcast(lexicon.select("word_id", alias_list(F.col("aliases")).alias("_aliases")))
    joined = games.join(targets, "word_id")

    def scored(line: Column, i: Column) -> Column:
        question, answer = split_question(line)
        norm = normalize_yes_no(answer)
        guess = guessed_word(question)
        correct = F.coalesce(F.array_contains(F.col("_aliases"), guess), F.lit(False))
        success = (norm == "Yes.") & correct
        step = (i + 1).cast("int")
        return F.struct(
            step.alias("step"),
            question.alias("question"),
            norm.alias("norm_answer"),
            correct.alias("correct"),
            F.when(success, F.lit(0.0)).otherwise(F.lit(-1.0)).alias("reward"),
            (success | (step == max_steps)).alias("done"),
        )

    steps = F.transform(F.slice(F.col("lines"), 1, max_steps), scored)
    return joined.select("episode_id", F.inline(until_first_done(steps)))


def success_by_category(scored: DataFrame, games: DataFrame, lexicon: DataFrame) -> DataFrame:
    """category, n_games, n_success, success_rate, mean_steps, mean_return."""
    per_game = scored.groupBy("episode_id").agg(
        F.max_by("reward", "step").alias("_last_reward"),
        F.count(F.lit(1)).alias("_steps"),
        F.sum("reward").alias("_return"),
    )
    cats = games.select("episode_id", "word_id").join(F.broadcast(lexicon.select("word_id", "category")), "word_id")
    return (
        per_game.join(cats, "episode_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count(F.when(F.col("_last_reward") == 0, 1)).alias("n_success"),
            F.avg("_steps").alias("mean_steps"),
            F.avg("_return").alias("mean_return"),
        )
        .withColumn("success_rate", F.col("n_success") / F.col("n_games"))
        .select("category", "n_games", "n_success", "success_rate", "mean_steps", "mean_return")
    )


def expand_prefixes(games: DataFrame, header: str = "Questions:") -> DataFrame:
    """episode_id, idx, observation, action: one behaviour-cloning example per transcript line."""
    exploded = games.select("episode_id", "lines", F.posexplode("lines").alias("idx", "_line"))
    observation = F.concat(F.lit(header + "\n"), F.array_join(F.slice("lines", 1, F.col("idx")), "\n"))
    action = F.concat(F.substring_index("_line", "?", 1), F.lit("?\n"))
    return exploded.select("episode_id", F.col("idx").cast("int").alias("idx"), observation.alias("observation"), action.alias("action"))


# Buttons of an item page that open a detail sub-page.
DETAIL_BUTTONS = ["Description", "Features", "Reviews", "Attributes"]


def parse_shop_action(action: Column) -> tuple[Column, Column]:
    """(verb, arg): one trailing LF dropped; verb before the first ``[``, arg after it minus its last character."""
    a = F.regexp_replace(action, "\n\\z", "")
    br = F.instr(a, "[")
    verb = F.substring_index(a, "[", 1)
    rest = F.substring(a, br + 1, BIG)
    arg = F.when(br > 0, F.substring(rest, 1, F.greatest(F.length(rest) - 1, F.lit(0))))
    return verb, arg


def shop_transition(state: Column, verb: Column, arg: Column, asins: Column, options: Column) -> Column:
    """struct(valid, state) after one action, by the shop's page-state rules."""
    has_arg = arg.isNotNull()

    def result(valid, new_state) -> Column:
        return F.struct(F.lit(valid).alias("valid") if isinstance(valid, bool) else valid.alias("valid"), new_state.alias("state"))

    invalid = result(False, state)
    click = (
        F.when(arg == "Buy Now", F.when(state == "item", result(True, F.lit("end"))).otherwise(invalid))
        .when(
            arg == "Back to Search",
            F.when(state.isin("search", "item", "item_sub"), result(True, F.lit("init"))).otherwise(invalid),
        )
        .when(arg == "Next >", invalid)
        .when(
            arg == "< Prev",
            F.when(state == "item_sub", result(True, F.lit("item")))
            .when(state == "item", result(True, F.lit("search")))
            .otherwise(invalid),
        )
        .when(arg.isin(*DETAIL_BUTTONS), F.when(state == "item", result(True, F.lit("item_sub"))).otherwise(invalid))
        .when(
            state == "search",
            F.when(F.coalesce(F.array_contains(asins, arg), F.lit(False)), result(True, F.lit("item"))).otherwise(invalid),
        )
        .when(
            state == "item",
            F.when(F.coalesce(F.array_contains(F.map_keys(options), arg), F.lit(False)), result(True, state)).otherwise(
                invalid
            ),
        )
        .otherwise(result(True, state))
    )
    return (
        F.when(~has_arg, invalid)
        .when(verb == "think", result(True, state))
        .when(verb == "search", F.when(state == "init", result(True, F.lit("search"))).otherwise(invalid))
        .when(verb == "click", click)
        .otherwise(invalid)
    )


AUDIT_ROW = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("verb", T.StringType()),
        T.StructField("arg", T.StringType()),
        T.StructField("state_after", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("done", T.BooleanType()),
    ]
)


def audit_sessions(actions: DataFrame, max_steps: int = 10) -> DataFrame:
    """episode_id, step, verb, arg, state_after, valid, reward, done for each kept action.

    Actions are replayed in step order from ``init``.  The session ends at a
    valid purchase; after ``max_steps`` actions the next one closes it with
    reward 0 and no validity; later actions are dropped.
    """
    # only the first max_steps + 1 actions of a session can be kept; Spark applies this
    # row_number filter per task before the shuffle, so a huge session never reaches one task whole
    first = Window.partitionBy("episode_id").orderBy("step")
    actions = actions.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= max_steps + 1).drop("_n")
    rows = F.struct("step", "action", "asins", "option_types", "reward")

    def by_step(a: Column, b: Column) -> Column:
        return F.when(a["step"] < b["step"], -1).when(a["step"] > b["step"], 1).otherwise(0)

    sessions = actions.groupBy("episode_id").agg(F.array_sort(F.collect_list(rows), by_step).alias("_rows"))
    zero = F.struct(
        F.lit("init").alias("state"),
        F.lit(False).alias("finished"),
        F.lit(0).alias("count"),
        F.array().cast(T.ArrayType(AUDIT_ROW)).alias("out"),
    )

    def emit(acc: Column, r: Column, va: Column, move: Column) -> Column:
        bought = move["valid"] & (va["arg"] == "Buy Now")
        normal = F.struct(
            r["step"].alias("step"),
            va["verb"].alias("verb"),
            va["arg"].alias("arg"),
            move["state"].alias("state_after"),
            move["valid"].alias("valid"),
            F.when(bought, F.coalesce(r["reward"], F.lit(0.0))).otherwise(F.lit(0.0)).alias("reward"),
            (move["state"] == "end").alias("done"),
        )
        timeout = F.struct(
            r["step"].alias("step"),
            va["verb"].alias("verb"),
            va["arg"].alias("arg"),
            acc["state"].alias("state_after"),
            F.lit(None).cast("boolean").alias("valid"),
            F.lit(0.0).alias("reward"),
            F.lit(True).alias("done"),
        )
        at_cap = acc["count"] >= max_steps
        return let(
            F.when(at_cap, timeout).otherwise(normal),
            lambda emitted: F.struct(
                emitted["state_after"].alias("state"),
                emitted["done"].alias("finished"),
                (acc["count"] + 1).alias("count"),
                F.concat(acc["out"], F.array(emitted)).alias("out"),
            ),
        )

    def fold(acc: Column, r: Column) -> Column:
        # each intermediate value is bound once, so the per-action rule tree is evaluated once
        parsed = let(r["action"], lambda a: F.struct(*[c.alias(n) for n, c in zip(("verb", "arg"), parse_shop_action(a))]))

        def step(va: Column) -> Column:
            move = shop_transition(acc["state"], va["verb"], va["arg"], r["asins"], r["option_types"])
            return let(move, lambda m: emit(acc, r, va, m))

        return F.when(acc["finished"], acc).otherwise(let(parsed, step))

    folded = F.aggregate("_rows", zero, fold)
    return sessions.select("episode_id", F.inline(folded["out"]))


def match_guesses(turns: DataFrame, lexicon: DataFrame, question: str = "question") -> DataFrame:
    """Add ``correct``: the last word of the question (trailing non-letters dropped) is one of the target's aliases.

    ``turns`` carries ``word_id``; the fixed lexicon (word_id, aliases) is broadcast.
    """
    targets = F.broadcast(lexicon.select("word_id", alias_list(F.col("aliases")).alias("_aliases")))
    guess = guessed_word(F.col(question))
    return (
        turns.join(targets, "word_id", "left")
        .withColumn("correct", F.coalesce(F.array_contains(F.col("_aliases"), guess), F.lit(False)))
        .drop("_aliases")
    )
