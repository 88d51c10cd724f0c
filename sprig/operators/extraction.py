"""Record extraction from model completions.

Each extractor is a narrow, per-row job: the completion text is cut into
sections, blocks or lines with array expressions and the records come out
through one ``posexplode``/``inline``, so no extractor shuffles.  The only
Python on the path is the YAML reader of clarification completions, an
Arrow-batched pandas UDF applied after all native filtering.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.chat import MESSAGE, message
from sprig.functions.text import WS_CLASS, normalize_newlines, py_strip
from sprig.session import ship_package

BIG = 2**31 - 1

#: Labels deleted before a colon, as an expression: the last letter may repeat, and ``Q`` and ``A`` may carry a number.
QA_LABELS = "q+|a+|(?:Q+|A+)[0-9]*|Question+|Answer+"


# A blank line (LF, any white space, LF) separates QA sections.
SECTION_BREAK = "\n" + WS_CLASS + "*\n"


def unique_requests(completions: DataFrame, task: str | None = None) -> DataFrame:
    """One row per request_id (saved-twice batches are exact copies), optionally of one task.

    The de-duplication is a partial aggregate on request_id; adaptive
    execution sizes the partitions after its exchange.
    """
    df = completions if task is None else completions.where(F.col("task") == task)
    return df.dropDuplicates(["request_id"])


def _rest(c: Column, start: int) -> Column:
    """Characters from 1-based ``start`` to the end."""
    return F.substring(c, start, BIG)


def qa_pairs_column(text: Column, anchored: bool = False, labels: str = QA_LABELS) -> Column:
    """array<struct<question, answer>> in text order, by the QA extraction rules.

    Numbering such as ``1.`` at a line start, double quotes and ``labels`` with their colon are deleted.
    By default labels are removed wherever they occur, which also cuts words
    such as ``bacteria:``; ``anchored=True`` removes them only at line starts.
    """
    at = "^[ \\t]*" if anchored else ""
    markers = f'(?md)^[0-9]+[.]|{at}(?:{labels}):|"'
    sections = F.split(py_strip(normalize_newlines(text)), SECTION_BREAK)
    section_lines = F.transform(
        sections,
        lambda s: F.filter(F.transform(F.split(F.regexp_replace(s, markers, ""), "\n"), py_strip), lambda ln: ln != ""),
    )

    def section_pairs(lines: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(2), F.greatest(F.size(lines), F.lit(2))),
            lambda i: F.struct(
                F.get(lines, i - 2).alias("question"),
                F.get(lines, i - 1).alias("answer"),
            ),
        )
        return F.filter(
            candidates,
            lambda p: p["answer"].isNotNull()
            & p["question"].endswith("?")
            & ~p["answer"].endswith("?"),
        )

    return F.flatten(F.transform(section_lines, section_pairs))


def extract_qa_pairs(completions: DataFrame, anchored: bool = False, labels: str = QA_LABELS) -> DataFrame:
    """request_id, pair_idx, page_id, question, answer from QA completions."""
    src = unique_requests(completions, "qa").where(F.col("completion").isNotNull())
    return src.select(
        "request_id", "page_id", F.posexplode(qa_pairs_column(F.col("completion"), anchored, labels)).alias("pair_idx", "pair")
    ).select(
        "request_id",
        F.col("pair_idx").cast("int").alias("pair_idx"),
        "page_id",
        F.col("pair.question").alias("question"),
        F.col("pair.answer").alias("answer"),
    )


def preference_blocks_column(text: Column, exact_prefixes: bool = False) -> Column:
    """array<struct<prompt, chosen, rejected>> per ``Q:``/``Pos:``/``Neg:`` block (nulls where incomplete).

    By default ``Pos:`` and ``Neg:`` lines lose five characters, one more
    than the prefix (``Pos:Yes`` gives ``es``); ``exact_prefixes=True`` drops
    only the prefix itself.
    """
    drop = 4 if exact_prefixes else 5
    cleaned = F.replace(
        F.replace(normalize_newlines(text), F.lit("(Positive)"), F.lit("")), F.lit("(Negative)"), F.lit("")
    )
    blocks = F.split(cleaned, "\n\n")

    def last_value(lines: Column, prefix: str, drop: int) -> Column:
        hit = F.try_element_at(F.filter(lines, lambda ln: ln.startswith(prefix)), F.lit(-1))
        return py_strip(_rest(hit, drop + 1))

    def block(lines: Column) -> Column:
        return F.struct(
            last_value(lines, "Q:", 2).alias("prompt"),
            last_value(lines, "Pos:", drop).alias("chosen"),
            last_value(lines, "Neg:", drop).alias("rejected"),
        )

    return F.transform(F.transform(blocks, lambda b: F.split(b, "\n")), block)


def extract_preferences(completions: DataFrame, exact_prefixes: bool = False) -> DataFrame:
    """request_id, block_idx, prompt, chosen, rejected from preference completions."""
    src = unique_requests(completions, "preference").where(F.col("completion").isNotNull())
    exploded = src.select(
        "request_id", F.posexplode(preference_blocks_column(F.col("completion"), exact_prefixes)).alias("block_idx", "t")
    )
    ok = (F.length("t.prompt") > 0) & (F.length("t.chosen") > 0) & (F.length("t.rejected") > 0)
    return exploded.where(F.coalesce(ok, F.lit(False))).select(
        "request_id",
        F.col("block_idx").cast("int").alias("block_idx"),
        F.col("t.prompt").alias("prompt"),
        F.col("t.chosen").alias("chosen"),
        F.col("t.rejected").alias("rejected"),
    )


def dialogue_messages_column(text: Column, user: str = "User", assistant: str = "Helper") -> Column:
    """Speaker-prefixed lines to messages; other lines and empty messages are dropped."""
    lines = F.split(normalize_newlines(text), "\n")
    u, a = f"{user.lower()}:", f"{assistant.lower()}:"

    def to_message(ln: Column) -> Column:
        head_u = F.lower(F.substring(ln, 1, len(u)))
        head_a = F.lower(F.substring(ln, 1, len(a)))
        role = F.when(head_u == u, F.lit("user")).when(head_a == a, F.lit("assistant"))
        content = F.when(head_u == u, py_strip(_rest(ln, len(u) + 1))).when(
            head_a == a, py_strip(_rest(ln, len(a) + 1))
        )
        return F.struct(role.alias("role"), content.alias("content"))

    return F.filter(
        F.transform(lines, to_message), lambda m: m["role"].isNotNull() & (F.length(m["content"]) > 0)
    )


def extract_dialogues(
    completions: DataFrame,
    system: str,
    user: str = "User",
    assistant: str = "Helper",
    min_messages: int = 3,
) -> DataFrame:
    """request_id, page_id, messages (system first) of dialogues with at least ``min_messages``."""
    src = unique_requests(completions, "dialogue").where(F.col("completion").isNotNull())
    msgs = F.concat(
        F.array(message("system", system).cast(MESSAGE)),
        dialogue_messages_column(F.col("completion"), user, assistant).cast(T.ArrayType(MESSAGE)),
    )
    return (
        src.select("request_id", "page_id", msgs.alias("messages"))
        .where(F.size("messages") >= min_messages)
    )


# Keys of a clarification completion: the preferred reply and the rejected one.
IDEAL_KEY = "ideal_response"
REJECTED_KEY = "rejected_response"

YAML_RESULT = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("chosen", T.StringType()),
        T.StructField("rejected", T.StringType()),
    ]
)


def repair_loose_yaml(text: Column) -> Column:
    """Cut to the first ``ideal_response`` block and make the indentation YAML can read."""
    start = F.instr(text, IDEAL_KEY)
    from_first = _rest(text, start)
    second = F.instr(_rest(from_first, len(IDEAL_KEY) + 1), IDEAL_KEY)
    block = F.when(second > 0, F.substring(from_first, 1, second + len(IDEAL_KEY) - 1)).otherwise(from_first)
    out = block
    for old, new in (
        ("\n    ", "\n"),
        ("\n  ", "\n"),
        ("\n ", "\n"),
        ("\n", "\n    "),
        ("- ", "* "),
        (f"\n    {REJECTED_KEY}:", f"\n{REJECTED_KEY}:"),
        (f"\n    {IDEAL_KEY}:", f"\n{IDEAL_KEY}:"),
    ):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def _is_text(value: object) -> bool:
    """Null, or a string that UTF-8 can hold (an escape may name half a surrogate pair)."""
    return value is None or isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value)


@F.pandas_udf(YAML_RESULT)
def _read_yaml_pair(texts: pd.Series) -> pd.DataFrame:
    import yaml

    parsed, chosen, rejected = [], [], []
    for t in texts:
        ok, c, r = False, None, None
        if t is not None:
            try:
                row = yaml.safe_load(t)
            except Exception:
                row = None
            if isinstance(row, dict) and IDEAL_KEY in row and REJECTED_KEY in row:
                c, r = row[IDEAL_KEY], row[REJECTED_KEY]
                ok = _is_text(c) and _is_text(r)
                if not ok:
                    c, r = None, None
        parsed.append(ok)
        chosen.append(c)
        rejected.append(r)
    return pd.DataFrame({"parsed": parsed, "chosen": chosen, "rejected": rejected})


def parse_clarifications(completions: DataFrame) -> DataFrame:
    """Per clarify request with output: request_id, conv_id, status, chosen, rejected.

    ``status`` is ``ok``, ``no_marker`` (no ``ideal_response``) or ``unparsed``.
    Only requests that hold the marker reach the Python YAML reader.
    """
    ship_package(completions.sparkSession)
    src = unique_requests(completions, "clarify").where(F.col("completion").isNotNull())
    marked = F.instr(F.col("completion"), IDEAL_KEY) > 0
    with_marker = src.where(marked).select(
        "request_id", "conv_id", _read_yaml_pair(repair_loose_yaml(F.col("completion"))).alias("y")
    )
    parsed = with_marker.select(
        "request_id",
        "conv_id",
        F.when(F.col("y.parsed"), F.lit("ok")).otherwise(F.lit("unparsed")).alias("status"),
        F.col("y.chosen").alias("chosen"),
        F.col("y.rejected").alias("rejected"),
    )
    unmarked = src.where(~marked).select(
        "request_id",
        "conv_id",
        F.lit("no_marker").alias("status"),
        F.lit(None).cast("string").alias("chosen"),
        F.lit(None).cast("string").alias("rejected"),
    )
    return parsed.unionByName(unmarked)


def extract_clarifications(completions: DataFrame, openers: DataFrame) -> DataFrame:
    """request_id, conv_id, prompt, chosen, rejected; the prompt is the dialogue's opener.

    ``openers`` holds conv_id and opener per dialogue; it is joined on conv_id,
    which every request carries, so the join is an ordinary shuffle (or a
    broadcast chosen at run time by adaptive execution when it is small).
    """
    ok = parse_clarifications(completions).where(F.col("status") == "ok")
    return ok.join(openers.select("conv_id", F.col("opener").alias("prompt")), "conv_id", "left").select(
        "request_id", "conv_id", "prompt", "chosen", "rejected"
    )
