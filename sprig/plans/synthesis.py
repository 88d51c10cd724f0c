"""Whole synthesis jobs: completions to supervised, preference and dialogue datasets.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.  Jobs that persist data write it
under the session's checkpoint folder (``spark.checkpoint.dir``), one new
folder per run, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.operators import datasets as ds
from sprig.operators import dialogues as dlg
from sprig.operators import extraction as ex
from sprig.functions.text import is_blank
from sprig.plans.evaluation import to_eval_set
from sprig.session import checkpoint_root, spread, work_path
from sprig.sources.files import read_json_records, read_parquet, write_json_records, write_parquet
from sprig.sources.tables import read_table

# Default system message of supervised records and generated dialogues.
SYSTEM_MESSAGE = "You are a careful, friendly assistant who answers questions about caring for plants."
# Default instruction of instruction-tuning records.
INSTRUCTION = "Answer the plant-care question below."
DEFAULT_SEED = 42


def _completions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "completions")


def _dialogue_openers(spark: SparkSession, folder: str) -> DataFrame:
    return dlg.with_openers(read_table(spark, folder, "dialogues")).select("conv_id", "opener")


def qa_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Question-answer pairs extracted from QA completions."""
    return ex.extract_qa_pairs(_completions(spark, folder))


def preference_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt, chosen and rejected triples from Q/Pos/Neg completions."""
    return ex.extract_preferences(_completions(spark, folder))


def dialogue_records(spark: SparkSession, folder: str, system: str = SYSTEM_MESSAGE) -> DataFrame:
    """Dialogues with a system message from speaker-prefixed completions, saved as JSON records."""
    out = ex.extract_dialogues(_completions(spark, folder), system)
    path = write_json_records(out, work_path(spark, "dialogue_records"))
    return read_json_records(spark, path, out.schema)


def clarification_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Preference triples from loose-YAML clarification completions, prompted by the dialogue opener."""
    return ex.extract_clarifications(_completions(spark, folder), _dialogue_openers(spark, folder))


def sft_records(spark: SparkSession, folder: str, system: str = SYSTEM_MESSAGE) -> DataFrame:
    """QA pairs rendered as chat-format supervised records."""
    return ds.to_sft_records(qa_pairs(spark, folder), system)


def instruction_records(spark: SparkSession, folder: str, instruction: str = INSTRUCTION) -> DataFrame:
    """QA pairs as instruction, input, output records with a rendered chat text."""
    return ds.to_instruction_records(qa_pairs(spark, folder), instruction)


def build_sft_splits(completions: DataFrame, out_dir: str, system: str = SYSTEM_MESSAGE, seed=DEFAULT_SEED) -> DataFrame:
    """Save QA completions, extract and render records, split 90/5/5 and write one dataset per split.

    The completions are written before extraction so that everything
    downstream reads saved model output instead of recomputing it.
    """
    spark = completions.sparkSession
    saved = write_parquet(
        ex.unique_requests(completions, "qa").where(F.col("completion").isNotNull()), f"{out_dir}/completions"
    )
    records = ds.to_sft_records(ex.extract_qa_pairs(spread(read_parquet(spark, saved), "request_id")), system)
    # the split reads the records twice (bucket sizes, then rows); a checkpoint in the shared
    # checkpoint folder keeps the extraction to one pass and cuts the lineage
    checkpoint_root(spark)
    splits = ds.split_by_fraction(records.checkpoint(eager=True), "example_id", seed)
    path = write_parquet(splits.select("example_id", "split", "text", "question", "answer"), f"{out_dir}/splits", ["split"])
    return read_parquet(spark, path).select("example_id", "split", "text", "question", "answer")


def sft_splits(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Reproducible 90/5/5 train, validation and test splits of the supervised records."""
    return build_sft_splits(_completions(spark, folder), work_path(spark, "sft"), seed=seed)


def shuffle_records(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """A seeded permutation of the supervised records: example_id and position 1..n."""
    return ds.shuffle(sft_records(spark, folder).select("example_id"), "example_id", seed)


def preference_examples(completions: DataFrame, openers: DataFrame) -> DataFrame:
    """Page and clarification triples as one bag with source and example_id."""
    page = ex.extract_preferences(completions).select(
        F.concat_ws(":", F.lit("page"), F.col("request_id").cast("string"), F.col("block_idx").cast("string")).alias(
            "example_id"
        ),
        "prompt",
        "chosen",
        "rejected",
    )
    clarify = (
        ex.extract_clarifications(completions, openers)
        .where(F.col("chosen").isNotNull() & F.col("rejected").isNotNull())
        .select(
            F.concat_ws(":", F.lit("clarify"), F.col("request_id").cast("string"), F.lit("0")).alias("example_id"),
            "prompt",
            "chosen",
            "rejected",
        )
    )
    return ds.combine(page=page, clarify=clarify)


def build_preference_splits(
    completions: DataFrame, openers: DataFrame, out_dir: str, seed=DEFAULT_SEED, n_test: int = 1573, n_validation: int = 1573
) -> DataFrame:
    """Combine, shuffle and cut fixed-size test and validation sets; write each split.

    Train and validation are written as JSON records; test is written as
    JSON and converted to Parquet.  Returns the splits as read back.
    """
    spark = completions.sparkSession
    cols = ["example_id", "source", "split", "prompt", "chosen", "rejected"]
    checkpoint_root(spark)
    examples = preference_examples(completions, openers).checkpoint(eager=True)
    splits = ds.split_by_count(examples, "example_id", seed, n_test, n_validation)
    json_path = write_json_records(splits.select(*cols), f"{out_dir}/json", ["split"])
    schema = splits.select(*cols).schema
    json_back = read_json_records(spark, json_path, schema)
    test_path = write_parquet(json_back.where(F.col("split") == "test"), f"{out_dir}/test_parquet")
    test = read_parquet(spark, test_path).select(*cols)
    rest = json_back.where(F.col("split") != "test").select(*cols)
    return rest.unionByName(test)


def preference_splits(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Whole preference-data job: combined triples split into 1573 test, 1573 validation and train."""
    return build_preference_splits(
        _completions(spark, folder), _dialogue_openers(spark, folder), work_path(spark, "preference"), seed
    )


def distinct_prompts(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Distinct preference prompts with the number of their examples, in all and in each split."""
    in_split = [F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "validation", "test")]
    return preference_splits(spark, folder, seed).groupBy("prompt").agg(F.count("*").alias("n_examples"), *in_split)


def preference_eval_set(spark: SparkSession, folder: str, seed=DEFAULT_SEED) -> DataFrame:
    """Evaluation items from the held-out preference examples: the prompt as question, the chosen reply as reference."""
    held_out = preference_splits(spark, folder, seed).where(F.col("split") == "test").withColumnRenamed("split", "test_set")
    return to_eval_set(held_out, "prompt", "chosen").drop("test_set")


def preference_length_filter(spark: SparkSession, folder: str, max_length: int = 512) -> DataFrame:
    """Preference examples whose prompt plus either reply fits ``max_length`` characters."""
    return ds.filter_preference_length(preference_splits(spark, folder), max_length)


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split of the written supervised and preference datasets."""
    return ds.split_sizes(sft_splits(spark, folder), "sft").unionByName(
        ds.split_sizes(preference_splits(spark, folder), "preference")
    )


def records_per_request(requests: DataFrame, system: str = SYSTEM_MESSAGE, parsed: DataFrame | None = None) -> DataFrame:
    """request_id, n_records over all four extraction jobs (each request belongs to one task).

    ``requests`` should already hold one row per request_id: every extractor
    then reuses that one exchange.  ``parsed`` (from
    :func:`~sprig.operators.extraction.parse_clarifications`) avoids parsing
    the clarification YAML a second time when the caller already has it.
    """
    qa = ex.extract_qa_pairs(requests).select("request_id")
    pref = ex.extract_preferences(requests).select("request_id")
    dia = ex.extract_dialogues(requests, system).select("request_id")
    parsed = parsed if parsed is not None else ex.parse_clarifications(requests)
    cla = parsed.where(F.col("status") == "ok").select("request_id")
    return qa.unionByName(pref).unionByName(dia).unionByName(cla).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def rejects(completions: DataFrame, system: str = SYSTEM_MESSAGE) -> DataFrame:
    """request_id, task, model, reason for every request that yielded no record."""
    requests = ex.unique_requests(completions)
    parsed = ex.parse_clarifications(requests)
    counts = records_per_request(requests, system, parsed)
    reason = (
        F.when(F.col("completion").isNull(), F.lit("error"))
        .when(is_blank(F.col("completion")), F.lit("empty"))
        .when((F.col("task") == "clarify") & (F.col("status") != "ok"), F.col("status"))
        .otherwise(F.lit("no_records"))
    )
    return (
        requests.select("request_id", "task", "model", "completion")
        .join(counts, "request_id", "left_anti")
        .join(parsed.select("request_id", "status"), "request_id", "left")
        .select("request_id", "task", "model", reason.alias("reason"))
    )


def extraction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that produced no usable record, with its reason, written as a quarantine table."""
    out = rejects(_completions(spark, folder))
    path = write_parquet(out, work_path(spark, "quarantine"))
    return read_parquet(spark, path)


def completion_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and task: stored rows, requests, repeats, errors, empties and yield."""
    completions = _completions(spark, folder)
    counts = records_per_request(ex.unique_requests(completions))
    per_request = completions.groupBy("request_id", "model", "task").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("completion", ignorenulls=True).alias("completion")
    )
    joined = per_request.join(counts, "request_id", "left")
    n_records = F.coalesce(F.col("n_records"), F.lit(0))
    return (
        joined.groupBy("model", "task")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("_copies") > 1, 1)).alias("n_repeated"),
            F.count(F.when(F.col("completion").isNull(), 1)).alias("n_error"),
            F.count(F.when(F.col("completion").isNotNull() & is_blank(F.col("completion")), 1)).alias("n_empty"),
            F.count(F.when(n_records > 0, 1)).alias("n_yielding"),
            F.sum(n_records).cast("bigint").alias("n_records"),
        )
        .withColumn("records_per_request", F.col("n_records") / F.col("n_requests"))
        .withColumn("n_rows", F.col("n_rows").cast("bigint"))
    )


def page_yield_report(spark: SparkSession, folder: str, system: str = SYSTEM_MESSAGE) -> DataFrame:
    """Per crawled page: requests and the QA pairs, triples and dialogues they yielded.

    Counts are aggregated per page_id (partially, per task, so one hot page
    costs one partial row per task) before the join to the page table.
    """
    completions = ex.unique_requests(_completions(spark, folder))
    pages = read_table(spark, folder, "crawled_pages").select("page_id", "url", "kind")
    req_page = completions.select("request_id", "page_id")
    n_req = req_page.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_requests"))
    pairs = ex.extract_qa_pairs(completions).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    triples = (
        ex.extract_preferences(completions)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(req_page, "request_id")
        .groupBy("page_id")
        .agg(F.sum("_n").alias("n_triples"))
    )
    dias = ex.extract_dialogues(completions, system).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_dialogues"))
    out = pages
    for t in (n_req, pairs, triples, dias):
        out = out.join(t, "page_id", "left")
    return out.select(
        "page_id",
        "url",
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_requests", "n_pairs", "n_triples", "n_dialogues")],
    )


def yield_by_source(completions: DataFrame, sources: DataFrame, out_dir: str, seed=DEFAULT_SEED) -> DataFrame:
    """source, split, n_examples: supervised examples per source of the completions and split.

    ``completions`` are QA completions keyed by request_id; ``sources`` maps
    request_id to source.  The splits are those of :func:`build_sft_splits`.
    """
    splits = build_sft_splits(completions, out_dir, seed=seed)
    rid = F.split(F.col("example_id"), ":").getItem(0).cast("bigint")
    return (
        splits.select(rid.alias("request_id"), "split")
        .join(sources, "request_id")
        .groupBy("source", "split")
        .agg(F.count(F.lit(1)).alias("n_examples"))
    )


# Equivalent SQL (DuckDB) for the extraction and record jobs.  _WS is the set of
# code points Python's str.isspace() accepts, as an RE2 class.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def _lf_sql(expr: str) -> str:
    return f"replace(replace({expr}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"


def _unique_sql(task: str) -> str:
    return f"SELECT DISTINCT request_id, page_id, completion FROM completions WHERE task = '{task}' AND completion IS NOT NULL"


QA_PAIRS_SQL = f"""WITH c AS ({_unique_sql('qa')}),
s AS (
  SELECT request_id, page_id,
    regexp_split_to_array({_strip_sql(_lf_sql('completion'))}, '\\n{_WS}*\\n') AS sections
  FROM c),
p AS (
  SELECT request_id, page_id,
    flatten(list_transform(sections, lambda sec: list_transform(
      [list_filter(list_transform(string_split(
          regexp_replace(sec, '(?m)^[0-9]+[.]|(?:{ex.QA_LABELS}):|"', '', 'g'),
          chr(10)), lambda x: {_strip_sql('x')}), lambda x: x <> '')],
      lambda lines: list_filter(
        list_transform(range(2, len(lines) + 1), lambda i: {{'question': lines[i - 1], 'answer': lines[i]}}),
        lambda pr: ends_with(pr.question, '?') AND NOT ends_with(pr.answer, '?')))[1])) AS pairs
  FROM s),
u AS (SELECT request_id, page_id, unnest(pairs) AS pr, generate_subscripts(pairs, 1) AS k FROM p)
SELECT request_id, (k - 1)::INT AS pair_idx, page_id, pr.question AS question, pr.answer AS answer FROM u"""

PREFERENCE_TRIPLES_SQL = f"""WITH c AS ({_unique_sql('preference')}),
b AS (
  SELECT request_id, string_split(replace(replace({_lf_sql('completion')}, '(Positive)', ''), '(Negative)', ''),
                                  chr(10) || chr(10)) AS blocks
  FROM c),
v AS (SELECT request_id, unnest(blocks) AS blk, generate_subscripts(blocks, 1) AS k FROM b),
t AS (
  SELECT request_id, (k - 1)::INT AS block_idx,
    {_strip_sql("substr(list_filter(string_split(blk, chr(10)), lambda l: starts_with(l, 'Q:'))[-1], 3)")} AS prompt,
    {_strip_sql("substr(list_filter(string_split(blk, chr(10)), lambda l: starts_with(l, 'Pos:'))[-1], 6)")} AS chosen,
    {_strip_sql("substr(list_filter(string_split(blk, chr(10)), lambda l: starts_with(l, 'Neg:'))[-1], 6)")} AS rejected
  FROM v)
SELECT * FROM t WHERE prompt <> '' AND chosen <> '' AND rejected <> ''"""

DIALOGUE_RECORDS_SQL = f"""WITH c AS ({_unique_sql('dialogue')}),
m AS (
  SELECT request_id, page_id, list_filter(list_transform(string_split({_lf_sql('completion')}, chr(10)), lambda l:
      CASE WHEN lower(substr(l, 1, 5)) = 'user:' THEN {{'role': 'user', 'content': {_strip_sql('substr(l, 6)')}}}
           WHEN lower(substr(l, 1, 7)) = 'helper:' THEN {{'role': 'assistant', 'content': {_strip_sql('substr(l, 8)')}}}
      END), lambda x: x IS NOT NULL AND x.content <> '') AS msgs
  FROM c)
SELECT request_id, page_id, list_concat([{{'role': 'system', 'content': '{SYSTEM_MESSAGE}'}}], msgs) AS messages
FROM m WHERE len(msgs) + 1 >= 3"""


def _turn_sql(role: str, content: str) -> str:
    return (
        f"'<|start_header_id|>{role}<|end_header_id|>' || chr(10) || chr(10) || {_strip_sql(content)} || '<|eot_id|>'"
    )


SFT_RECORDS_SQL = f"""WITH q AS ({QA_PAIRS_SQL})
SELECT request_id::VARCHAR || ':' || pair_idx::VARCHAR AS example_id, request_id, pair_idx,
  '<|begin_of_text|>' || {_turn_sql('system', "'" + SYSTEM_MESSAGE + "'")} || {_turn_sql('user', 'question')}
    || {_turn_sql('assistant', 'answer')} AS text,
  question, answer
FROM q"""

INSTRUCTION_RECORDS_SQL = f"""WITH q AS ({QA_PAIRS_SQL})
SELECT request_id, pair_idx,
  '<|begin_of_text|>' || {_turn_sql('user', 'question')} || {_turn_sql('assistant', 'answer')}
    || '<|start_header_id|>assistant<|end_header_id|>' || chr(10) || chr(10) AS text,
  '{INSTRUCTION}' AS instruction, question AS input, answer AS output
FROM q"""


def _hash_sql(seed, key_sql: str) -> str:
    """The seeded order key of :func:`sprig.functions.ordering.seeded_hash` in DuckDB."""
    return f"('0x' || substr(md5('{seed}:' || ({key_sql})::VARCHAR), 1, 15))::BIGINT"


SHUFFLE_RECORDS_SQL = f"""WITH r AS ({SFT_RECORDS_SQL})
SELECT example_id, row_number() OVER (ORDER BY {_hash_sql(DEFAULT_SEED, 'example_id')}, example_id) AS position FROM r"""

SFT_SPLITS_SQL = f"""WITH r AS ({SFT_RECORDS_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY {_hash_sql(DEFAULT_SEED, 'example_id')}, example_id) AS pos,
             count(*) OVER () AS n FROM r),
s AS (SELECT *, (n + 9) // 10 AS holdout FROM p)
SELECT example_id,
  CASE WHEN pos <= (holdout + 1) // 2 THEN 'test' WHEN pos <= holdout THEN 'validation' ELSE 'train' END AS split,
  text, question, answer
FROM s"""

PAGE_YIELD_REPORT_SQL = f"""WITH q AS ({QA_PAIRS_SQL}),
p AS ({PREFERENCE_TRIPLES_SQL}),
d AS ({DIALOGUE_RECORDS_SQL}),
req AS (SELECT DISTINCT request_id, page_id FROM completions),
n_req AS (SELECT page_id, count(*) AS n FROM req WHERE page_id IS NOT NULL GROUP BY page_id),
n_pairs AS (SELECT page_id, count(*) AS n FROM q GROUP BY page_id),
n_triples AS (SELECT r.page_id, count(*) AS n FROM p JOIN req r USING (request_id) GROUP BY r.page_id),
n_dialogues AS (SELECT page_id, count(*) AS n FROM d GROUP BY page_id)
SELECT c.page_id, c.url, c.kind,
  coalesce(a.n, 0) AS n_requests, coalesce(b.n, 0) AS n_pairs, coalesce(t.n, 0) AS n_triples, coalesce(g.n, 0) AS n_dialogues
FROM crawled_pages c
LEFT JOIN n_req a ON a.page_id = c.page_id
LEFT JOIN n_pairs b ON b.page_id = c.page_id
LEFT JOIN n_triples t ON t.page_id = c.page_id
LEFT JOIN n_dialogues g ON g.page_id = c.page_id"""
