"""Training records and reproducible splits.

Records are rendered with native string expressions.  Splits and shuffles
order rows by a seeded hash of their key, so an assignment depends only on
the seed and the key, never on partitioning; exact split sizes come from
global positions (see :mod:`sprig.functions.ordering`), so no step funnels
the data through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprig.functions.chat import HEADER_STYLE, ChatTemplate, message, render_chat
from sprig.functions.ordering import seeded_hash, with_positions

SPLITS = ("train", "validation", "test")


def to_sft_records(qa: DataFrame, system: str, template: ChatTemplate = HEADER_STYLE) -> DataFrame:
    """example_id, request_id, pair_idx, text, question, answer: system, user and assistant turns rendered."""
    msgs = F.array(message("system", system), message("user", F.col("question")), message("assistant", F.col("answer")))
    return qa.select(
        F.concat_ws(":", F.col("request_id").cast("string"), F.col("pair_idx").cast("string")).alias("example_id"),
        "request_id",
        "pair_idx",
        render_chat(msgs, template).alias("text"),
        "question",
        "answer",
    )


def to_instruction_records(qa: DataFrame, instruction: str, template: ChatTemplate = HEADER_STYLE) -> DataFrame:
    """request_id, pair_idx, text, instruction, input, output; text ends with an open assistant header."""
    msgs = F.array(message("user", F.col("question")), message("assistant", F.col("answer")))
    return qa.select(
        "request_id",
        "pair_idx",
        render_chat(msgs, template, add_generation_prompt=True).alias("text"),
        F.lit(instruction).alias("instruction"),
        F.col("question").alias("input"),
        F.col("answer").alias("output"),
    )


def shuffle(df: DataFrame, key: str, seed, position_col: str = "position", total_col: str | None = None) -> DataFrame:
    """Add a 1-based position in a seeded pseudo-random order of ``key``."""
    hashed = df.withColumn("_order", seeded_hash(seed, key))
    return with_positions(hashed, "_order", [key], position_col=position_col, total_col=total_col).drop("_order")


def _split_label(test_end: Column, validation_end: Column, position: Column) -> Column:
    return (
        F.when(position <= test_end, F.lit("test"))
        .when(position <= validation_end, F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def split_by_fraction(df: DataFrame, key: str, seed, holdout_tenths: int = 1, group: str | None = None) -> DataFrame:
    """Holdout ``ceil(n * tenths / 10)``, split into test ``ceil(holdout / 2)`` and validation.

    Sizes are computed in integer arithmetic from the row count carried with
    the positions, so they are exact for every n.  With ``group`` (for
    example the question text) rows are ordered by a seeded hash of the
    group first, so a group's rows are consecutive, and every row takes the
    split of its group's first row: equal questions never straddle splits,
    and sizes are then exact up to one group at each boundary.
    """
    if group is None:
        pos = shuffle(df, key, seed, "_pos", "_n")
        holdout = F.floor((F.col("_n") * holdout_tenths + 9) / 10)
        test = F.floor((holdout + 1) / 2)
        return pos.withColumn("split", _split_label(test, holdout, F.col("_pos"))).drop("_pos", "_n")
    hashed = df.withColumn("_order", seeded_hash(seed, F.coalesce(F.col(group).cast("string"), F.lit(""))))
    pos = with_positions(hashed, "_order", [group, key], "_pos", "_n").drop("_order")
    holdout = F.floor((F.col("_n") * holdout_tenths + 9) / 10)
    test = F.floor((holdout + 1) / 2)
    # a group's first position is a partial aggregate joined back, so a group holding a
    # large share of the rows is never gathered into one task
    firsts = pos.groupBy(F.col(group).alias("_g")).agg(F.min("_pos").alias("_first"))
    return (
        pos.join(firsts, pos[group].eqNullSafe(firsts["_g"]))
        .withColumn("split", _split_label(test, holdout, F.col("_first")))
        .drop("_pos", "_n", "_first", "_g")
    )


def split_by_count(df: DataFrame, key: str, seed, n_test: int = 1573, n_validation: int = 1573) -> DataFrame:
    """The first ``n_test`` shuffled rows are test, the next ``n_validation`` validation, the rest train."""
    pos = shuffle(df, key, seed, "_pos")
    return pos.withColumn("split", _split_label(F.lit(n_test), F.lit(n_test + n_validation), F.col("_pos"))).drop(
        "_pos"
    )


def split_test_share(df: DataFrame, key: str, seed, test_tenths: int = 3) -> DataFrame:
    """Test is ``ceil(n * tenths / 10)`` shuffled rows, train the rest."""
    pos = shuffle(df, key, seed, "_pos", "_n")
    test = F.floor((F.col("_n") * test_tenths + 9) / 10)
    return pos.withColumn(
        "split", F.when(F.col("_pos") <= test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_pos", "_n")


def combine(**sources: DataFrame) -> DataFrame:
    """Bag union of same-shaped frames, tagged by ``source``; duplicates stay."""
    frames = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_sizes(splits: DataFrame, dataset: str) -> DataFrame:
    """dataset, split, n_rows for train, validation and test, zero-filled.

    The count is a partial aggregate; the three split names are a literal
    frame joined to it, so empty splits still appear.
    """
    spark = splits.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(counts, "split", "left").select(
        F.lit(dataset).alias("dataset"), "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def filter_preference_length(df: DataFrame, max_length: int = 512) -> DataFrame:
    """Keep rows whose prompt + chosen and prompt + rejected both fit ``max_length`` characters."""
    p = F.length("prompt")
    return df.where((p + F.length("chosen") <= max_length) & (p + F.length("rejected") <= max_length))


def cut_conversations(convs: DataFrame, key: str, seed, messages: str = "messages") -> DataFrame:
    """Keep a pseudo-random odd-length prefix (3, 5, ... up to the size) of each message list."""
    size = F.size(messages)
    choices = F.floor((size - 1) / 2)
    k = (F.lit(3) + 2 * F.pmod(seeded_hash(f"{seed}:prefix", key), choices)).cast("int")
    return convs.withColumn("n_kept", k).withColumn(messages, F.slice(messages, 1, k))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows whose listed fields are all non-null and non-empty."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.length(c) > 0, F.lit(False))
    return df.where(cond)


def filter_min_messages(convs: DataFrame, n: int = 3, messages: str = "messages") -> DataFrame:
    """Keep dialogues with at least ``n`` messages, a system message included."""
    return convs.where(F.size(messages) >= n)


def to_preferences(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns to the preference names given by ``mapping`` (old -> new) and drop the rest."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def attach_outputs(requests: DataFrame, outputs: DataFrame, on: list[str]) -> DataFrame:
    """Left join of requests to their outputs by key, with ``missing_output`` for requests without one."""
    marked = outputs.withColumn("_has_output", F.lit(True))
    return requests.join(marked, on, "left").withColumn(
        "missing_output", F.col("_has_output").isNull()
    ).drop("_has_output")


def distinct_prompts(prefs: DataFrame, prompt: str = "prompt") -> DataFrame:
    """prompt, n_examples: each distinct prompt (compared exactly) with how many examples carry it."""
    return prefs.groupBy(prompt).agg(F.count(F.lit(1)).alias("n_examples"))
