"""Page corpus operators: latest fetch per URL, text cleaning, crawl scoping and prompts.

The latest fetch of a URL is a ``max_by`` aggregate (partial per task, so a
URL fetched many times costs one partial row per task).  Crawl scoping keeps
at most ``max_pages`` rows per host with a ``row_number`` filter, which Spark
turns into a per-task top-k before the shuffle, so the host that holds a
third of all pages sends only ``max_pages`` rows per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprig.functions.chat import HEADER_STYLE, ChatTemplate, message, render_chat
from sprig.functions.text import WS_CLASS, normalize_newlines, normalize_text, py_strip


def latest_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """One row per ``key``: the fetch with the largest fetched_at, then the larger page_id."""
    cols = [c for c in pages.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return pages.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def clean_page_text(html: Column, nbsp: str = "delete") -> Column:
    """Apostrophes and no-break spaces normalized, line ends made LF, outer white space stripped."""
    return py_strip(normalize_newlines(normalize_text(html, nbsp)))


def page_corpus(pages: DataFrame, nbsp: str = "delete") -> tuple[DataFrame, DataFrame]:
    """(corpus, quarantine) from crawled pages.

    corpus: url, page_id, title, kind, fetched_at, text, n_chars for every
    url whose latest fetch has text.  quarantine: url, page_id, reason
    (``null_text`` or ``blank_text``) for the others.
    """
    latest = latest_fetch(pages.select("url", "page_id", "title", "kind", "fetched_at", "html"))
    text = clean_page_text(F.col("html"), nbsp)
    corpus = latest.where(F.col("html").isNotNull()).withColumn("text", text).where(F.col("text") != "")
    corpus = corpus.select(
        "url", "page_id", "title", "kind", "fetched_at", "text", F.length("text").cast("int").alias("n_chars")
    )
    reason = F.when(F.col("html").isNull(), F.lit("null_text")).otherwise(F.lit("blank_text"))
    quarantine = latest.where(F.col("html").isNull() | (text == "")).select("url", "page_id", reason.alias("reason"))
    return corpus, quarantine


def url_host(url: Column) -> Column:
    """Lower-cased authority between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def count_words(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), WS_CLASS + "+"), lambda t: t != "")).cast("bigint")


def scope_crawl(pages: DataFrame, match: str = ".*", max_pages: int = 50, max_tokens: int = 2_000_000) -> DataFrame:
    """page_id, host, url, rank, tokens, cum_tokens of the pages kept per host, in URL order."""
    candidates = pages.where(F.col("html").isNotNull() & F.col("url").rlike(r"\A(?:" + match + r")\z")).select(
        "page_id", "url", url_host(F.col("url")).alias("host"), count_words(F.col("html")).alias("tokens")
    )
    by_url = Window.partitionBy("host").orderBy("url", "page_id")
    ranked = candidates.withColumn("rank", F.row_number().over(by_url)).where(F.col("rank") <= max_pages)
    running = ranked.withColumn(
        "cum_tokens", F.sum("tokens").over(by_url.rowsBetween(Window.unboundedPreceding, 0))
    )
    return running.where(F.col("cum_tokens") <= max_tokens).select(
        "page_id", "host", "url", F.col("rank").cast("int").alias("rank"), "tokens", F.col("cum_tokens").cast("bigint")
    )


def clean_url_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines stripped of outer Unicode white space (a trailing CR included); blank lines dropped."""
    return lines.withColumn("url", py_strip(F.col(column))).where(F.col("url") != "")


def fetch_from_snapshot(urls: DataFrame, snapshot: DataFrame) -> DataFrame:
    """url, title, html, error: each URL fetched from an offline page snapshot.

    A URL missing from the snapshot gets ``not_found``, one whose latest
    snapshot row has no text gets ``no_text``; failures stay as rows.
    """
    latest = latest_fetch(snapshot.select("url", "page_id", "fetched_at", "html")).select(
        "url", F.lit(True).alias("_found"), "html"
    )
    joined = urls.join(latest, "url", "left")
    error = (
        F.when(F.col("_found").isNull(), F.lit("not_found"))
        .when(F.col("html").isNull(), F.lit("no_text"))
    )
    return joined.select("*", F.col("url").alias("title"), error.alias("error")).drop("_found")


# Default generation instructions, one per task, and the assistant's acknowledgement.
TASK_INSTRUCTIONS = {
    "qa": "Read the text I send next and write 20 question and answer pairs about it, "
    "each question on its own line followed by its answer.",
    "preference": "Read the text I send next and write 10 examples, each a question line starting with 'Q:', "
    "a helpful answer starting with 'Pos:' and an unhelpful answer starting with 'Neg:'.",
    "dialogue": "Read the text I send next and write a conversation about it between a user and a helper, "
    "each line starting with 'User:' or 'Helper:'.",
}
ACKNOWLEDGEMENT = "Sure. Please send the text."
DIALOGUE_SYSTEM = "You write realistic conversations between a plant owner and a plant-care helper."


def prompt_messages(task: Column, text: Column, instructions: dict, ack: str, system: str) -> Column:
    """Messages per task: instruction, acknowledgement, page; dialogues start with a system message."""
    instr = F.lit(None).cast("string")
    for name, value in instructions.items():
        instr = F.when(task == name, F.lit(value)).otherwise(instr)
    core = [message("user", instr), message("assistant", ack), message("user", text)]
    return F.when(task == "dialogue", F.array(message("system", system), *core)).otherwise(F.array(*core))


def generation_prompts(
    corpus: DataFrame,
    instructions: dict | None = None,
    ack: str = ACKNOWLEDGEMENT,
    system: str = DIALOGUE_SYSTEM,
    template: ChatTemplate = HEADER_STYLE,
) -> DataFrame:
    """url, task, messages, prompt for each corpus page and task."""
    instructions = instructions or TASK_INSTRUCTIONS
    tasks = F.array(*[F.lit(t) for t in instructions])
    rows = corpus.select("url", "text", F.explode(tasks).alias("task"))
    msgs = prompt_messages(F.col("task"), F.col("text"), instructions, ack, system)
    return rows.select("url", "task", msgs.alias("messages")).withColumn(
        "prompt", render_chat(F.col("messages"), template, add_generation_prompt=True)
    )


def read_lines(spark, path: str) -> DataFrame:
    """One row per non-blank line of the text files under ``path``, stripped (``url`` column)."""
    return clean_url_lines(spark.read.text(path)).select("url")


def fetch_pages(urls: DataFrame, fetcher_factory, partitions: int | None = None) -> DataFrame:
    """url, title, html, error: each URL fetched with a caller-supplied fetcher.

    URLs are spread over tasks by a hash of the URL (a site that holds a
    third of the URLs is not sent to one task); the fetcher is built once per
    task and its ``fetch(url)`` returns the page text.  A failure becomes an
    ``error`` value; the title is the URL.
    """
    import pandas as pd
    from pyspark.sql import types as T

    from sprig.session import ship_package

    ship_package(urls.sparkSession)
    schema = T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("html", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def run(batches):
        fetcher = fetcher_factory()
        for pdf in batches:
            html, err = [], []
            for u in pdf["url"]:
                try:
                    html.append(fetcher.fetch(u))
                    err.append(None)
                except Exception as e:
                    html.append(None)
                    err.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"url": pdf["url"], "title": pdf["url"], "html": html, "error": err})

    spread = urls.select("url").repartition(partitions, "url") if partitions else urls.select("url").repartition("url")
    return spread.mapInPandas(run, schema)


# Default system message and user template of clarification prompts; {query} is the opener.
CLARIFY_SYSTEM = "You are a helpful assistant."
CLARIFY_TEMPLATE = 'Give an ideal_response and a rejected_response in YAML.\nuser_query: "{query}"'


def clarification_prompts(
    openers: DataFrame, system: str = CLARIFY_SYSTEM, template: str = CLARIFY_TEMPLATE, chat: ChatTemplate = HEADER_STYLE
) -> DataFrame:
    """opener, messages, prompt: a system message, then the user template with the stripped opener."""
    from sprig.functions.text import fill_template

    user = fill_template(template, "{query}", py_strip(F.col("opener")))
    msgs = F.array(message("system", system), message("user", user))
    return openers.select("opener", msgs.alias("messages")).withColumn(
        "prompt", render_chat(F.col("messages"), chat, add_generation_prompt=True)
    )
