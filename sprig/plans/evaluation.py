"""Whole evaluation jobs: test items to evaluation sets, saved predictions to answers and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprig.functions.text import extract_answer, fill_template, is_blank, py_strip
from sprig.functions.tokens import v13a_tokens
from sprig.operators import metrics as mt
from sprig.operators.intervals import bootstrap_intervals
from sprig.operators.meteor import staged_report, staged_scores
from sprig.session import ship_package, work_path
from sprig.sources.files import (
    read_json_records,
    read_parquet,
    rename_single_parts,
    write_json_records,
    write_parquet,
)
from sprig.sources.tables import SCHEMAS, read_table

# Default evaluation prompt; ``{question}`` is replaced by the question text.
EVAL_TEMPLATE = "Answer the following plant-care question in one or two sentences.\nQuestion: {question}\nAnswer: "
QUESTION_PLACEHOLDER = "{question}"
ANSWER_MARKER = "Answer: "


def to_eval_set(items: DataFrame, question: str = "question", answer: str = "answer") -> DataFrame:
    """example_id, test_set, question, reference: items with a non-blank answer, stripped.

    The question and answer columns are named by the caller, since test sets
    built from preference data call them differently (prompt and chosen).
    """
    return items.where(~is_blank(F.col(answer))).select(
        "example_id", "test_set", F.col(question).alias("question"), py_strip(F.col(answer)).alias("reference")
    )


def eval_set(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation set: question and stripped reference of every answerable test item."""
    return to_eval_set(read_table(spark, folder, "test_items"))


def fill_eval_prompts(spark: SparkSession, folder: str, template: str = EVAL_TEMPLATE) -> DataFrame:
    """Each evaluation question substituted literally into the prompt template."""
    return eval_set(spark, folder).select(
        "example_id", "test_set", fill_template(template, QUESTION_PLACEHOLDER, F.col("question")).alias("prompt")
    )


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per run and item: latest created_at, then the greater output."""
    keys = ["method", "model", "test_set", "example_id"]
    return predictions.groupBy(*keys).agg(
        F.max_by("output", F.struct("created_at", "output")).alias("output")
    )


def to_predicted_answers(predictions: DataFrame, items: DataFrame, marker: str = ANSWER_MARKER) -> DataFrame:
    """method, model, test_set, example_id, prediction: the answer text of the latest output."""
    latest = latest_predictions(predictions)
    q = items.select("test_set", "example_id", "question")
    return latest.join(q, ["test_set", "example_id"]).select(
        "method", "model", "test_set", "example_id", extract_answer(F.col("output"), F.col("question"), marker).alias("prediction")
    )


def predicted_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The extracted answer of the latest saved prediction per run and item."""
    return to_predicted_answers(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))


def scored_pairs(predictions: DataFrame, items: DataFrame) -> DataFrame:
    """Prediction against reference, for items present on both sides."""
    answers = to_predicted_answers(predictions, items)
    return answers.join(to_eval_set(items).select("test_set", "example_id", "reference"), ["test_set", "example_id"])


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    pairs = scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    return mt.run_report(mt.pair_scores(pairs))


def corpus_bleu(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus BLEU, n-gram precisions and brevity penalty per run and test set."""
    return _scores(spark, folder).select(*mt.RUN, "bleu", "p1", "p2", "p3", "p4", "bp", "pred_len", "ref_len")


def score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """BLEU and METEOR of each run and test set with 95% bootstrap intervals, to tell differences from chance."""
    pairs = scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    return bootstrap_intervals(mt.pair_scores(pairs))


def google_bleu(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus Google-BLEU over orders 1 to 4 per run and test set."""
    return _scores(spark, folder).select(*mt.RUN, "google_bleu", "matches", "total")


def meteor_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentence METEOR, exact-match stage only, per run and test set."""
    return _scores(spark, folder).select(*mt.RUN, "meteor", "n_pairs")


def meteor_full(spark: SparkSession, folder: str) -> DataFrame:
    """Mean METEOR over equal words, stems and synonyms, with the matches of each stage, per run and test set."""
    pairs = scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    return staged_report(staged_scores(pairs, read_table(spark, folder, "word_stems"), read_table(spark, folder, "synonym_sets")))


def rouge_n_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ROUGE-1 and ROUGE-2 F1 per run and test set."""
    return _scores(spark, folder).select(*mt.RUN, "rouge1", "rouge2", "n_pairs")


def rouge_l_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ROUGE-L F1 per run and test set."""
    return _scores(spark, folder).select(*mt.RUN, "rougeL", "n_pairs")


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus BLEU and mean METEOR of every run, ranked by BLEU within each test set."""
    scores = _scores(spark, folder).select(*mt.RUN, "n_pairs", "bleu", "meteor")
    rank = F.rank().over(Window.partitionBy("test_set").orderBy(F.col("bleu").desc()))
    return scores.withColumn("rank", rank.cast("int"))


def head_to_head(pairs: DataFrame, margin: float = 1e-9) -> DataFrame:
    """For each model and test set, every two methods compared over the items that both answered, by exact METEOR.

    An item's scores meet in one row, which holds one score per method; a score is computed once.
    """
    tokens = [F.transform(v13a_tokens(F.col(c)), F.lower) for c in ("prediction", "reference")]
    ship_package(pairs.sparkSession)
    scored = pairs.select("model", "test_set", "example_id", F.struct("method", mt.meteor_exact(*tokens).alias("score")).alias("s"))
    items = scored.groupBy("model", "test_set", "example_id").agg(F.sort_array(F.collect_list("s")).alias("all"))
    later = lambda a, i: F.transform(F.slice("all", i + 2, F.size("all")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    met = items.select("model", "test_set", F.explode(F.flatten(F.transform("all", later))).alias("p"))
    gain = F.col("p.b.score") - F.col("p.a.score")
    return met.groupBy("model", "test_set", F.col("p.a.method").alias("method_a"), F.col("p.b.method").alias("method_b")).agg(
        F.count("*").alias("n_items"),
        F.count_if(gain < -margin).alias("wins_a"),
        F.count_if(gain > margin).alias("wins_b"),
        F.count_if(F.abs(gain) <= margin).alias("ties"),
        F.avg(gain).alias("mean_gain"),
    )


def method_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """How often one tuning method's answer beats another's for the same model and item, and by how much."""
    return head_to_head(scored_pairs(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items")))


def comparison_report(predictions: DataFrame, items: DataFrame) -> DataFrame:
    """Every metric per run and test set, with the number of evaluation items left unpredicted."""
    scores = mt.run_report(mt.pair_scores(scored_pairs(predictions, items)))
    n_items = to_eval_set(items).groupBy("test_set").agg(F.count(F.lit(1)).alias("_n_items"))
    return scores.join(n_items, "test_set").select(
        *mt.RUN,
        "n_pairs",
        (F.col("_n_items") - F.col("n_pairs")).cast("bigint").alias("missing"),
        "bleu",
        "google_bleu",
        "meteor",
        "rouge1",
        "rouge2",
        "rougeL",
        "empty_share",
    )


def model_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole evaluation job: raw predictions to every text metric per run, written as a report table."""
    report = comparison_report(read_table(spark, folder, "predictions"), read_table(spark, folder, "test_items"))
    return read_parquet(spark, write_parquet(report, work_path(spark, "model_report")))


def missing_predictions(evals: DataFrame, predictions: DataFrame, runs: list[tuple[str, str]]) -> DataFrame:
    """method, model, test_set, example_id, question for each run's items without a saved prediction.

    ``runs`` is the short list of (method, model) names; each evaluation item
    is repeated once per run with an ``explode`` of that literal list, and
    the saved keys are removed with an anti join.
    """
    run_array = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(d).alias("model")) for m, d in runs])
    wanted = evals.select("test_set", "example_id", "question", F.explode(run_array).alias("_run")).select(
        "_run.method", "_run.model", "test_set", "example_id", "question"
    )
    saved = predictions.select("method", "model", "test_set", "example_id")
    return wanted.join(saved, ["method", "model", "test_set", "example_id"], "left_anti")


def list_runs(predictions: DataFrame) -> list[tuple[str, str]]:
    """Distinct (method, model) names; one small row per run reaches the driver."""
    return [(r[0], r[1]) for r in predictions.select("method", "model").distinct().orderBy("method", "model").collect()]


def resume_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the evaluation items that still lack a saved prediction."""
    predictions = read_table(spark, folder, "predictions")
    runs = list_runs(predictions)
    if not runs:
        return spark.createDataFrame([], "method string, model string, test_set string, example_id string, question string")
    return missing_predictions(eval_set(spark, folder), predictions, runs)


PREDICTION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
RUN_FILE_PATTERN = r"^(.*)_([^_]*)_predictions_(.*)\.json$"


def write_prediction_runs(predictions: DataFrame, dest: str) -> str:
    """One JSON-records file per run, named ``METHOD_MODEL_predictions_TESTSET.json``."""
    spark = predictions.sparkSession
    staged = f"{dest.rstrip('/')}/_staging"
    run = F.concat_ws("_", "method", "model", F.lit("predictions"), "test_set")
    write_json_records(
        predictions.withColumn("_run", run).repartition("_run").select("_run", "example_id", "output", "created_at"),
        staged,
        ["_run"],
    )
    def file_name(run: str, part: int | None = None) -> str:
        return f"{run}.json" if part is None else f"{run}.{part}.json"

    rename_single_parts(spark, staged, f"{dest.rstrip('/')}/runs", file_name)
    return f"{dest.rstrip('/')}/runs"


def read_prediction_runs(spark: SparkSession, path: str) -> DataFrame:
    """Every run file in one scan; method, model and test set come from each file name."""
    df = read_json_records(spark, path, PREDICTION_FILE_SCHEMA).withColumn("_file", F.col("_metadata.file_name"))
    name = F.regexp_replace(F.col("_file"), r"\.[0-9]+\.json$", ".json")
    return df.select(
        F.regexp_extract(name, RUN_FILE_PATTERN, 1).alias("method"),
        F.regexp_extract(name, RUN_FILE_PATTERN, 2).alias("model"),
        F.regexp_extract(name, RUN_FILE_PATTERN, 3).alias("test_set"),
        "example_id",
        "output",
        "created_at",
    )


def load_prediction_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved predictions written one file per run and read back with run identity from the names."""
    path = write_prediction_runs(read_table(spark, folder, "predictions"), work_path(spark, "prediction_runs"))
    return read_prediction_runs(spark, path)


def convert_test_sets(spark: SparkSession, json_path: str, dest: str) -> DataFrame:
    """Read JSON test sets with the explicit item schema and write Parquet partitioned by test set."""
    items = read_json_records(spark, json_path, SCHEMAS["test_items"])
    write_parquet(items, dest, ["test_set"])
    return read_parquet(spark, dest).select("example_id", "test_set", "question", "answer")


def test_sets_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out test sets as JSON records per test set, converted to Parquet per test set."""
    base = work_path(spark, "test_sets")
    json_path = write_json_records(read_table(spark, folder, "test_items"), f"{base}/json", ["test_set"])
    return convert_test_sets(spark, json_path, f"{base}/parquet")


# Python's str.strip as a DuckDB (RE2) pattern: every code point str.isspace() accepts.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_STRIP = f"'\\A{_WS}+|{_WS}+\\z'"

EVAL_SET_SQL = f"""SELECT example_id, test_set, question, regexp_replace(answer, {_STRIP}, '', 'g') AS reference
FROM test_items WHERE answer IS NOT NULL AND regexp_replace(answer, {_STRIP}, '', 'g') <> ''"""

PREDICTED_ANSWERS_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY method, model, test_set, example_id
                                 ORDER BY created_at DESC, output DESC) AS rn
    FROM predictions) WHERE rn = 1)
SELECT l.method, l.model, l.test_set, l.example_id,
  CASE WHEN position('Answer: ' IN l.output) > 0
       THEN regexp_replace(substr(l.output, position('Answer: ' IN l.output) + 8), {_STRIP}, '', 'g')
       ELSE regexp_replace(replace(l.output, t.question, ''), {_STRIP}, '', 'g') END AS prediction
FROM latest l JOIN test_items t USING (test_set, example_id)"""

RESUME_PREDICTIONS_SQL = f"""WITH e AS ({EVAL_SET_SQL}),
runs AS (SELECT DISTINCT method, model FROM predictions)
SELECT r.method, r.model, e.test_set, e.example_id, e.question FROM runs r CROSS JOIN e
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.method = r.method AND p.model = r.model
                  AND p.test_set = e.test_set AND p.example_id = e.example_id)"""

PARSE_AGENT_RESPONSES_SQL = f"""SELECT episode_id, step, logged_at,
  replace(regexp_replace(split_part(
    CASE WHEN position('"Response":' IN action) > 0 THEN string_split(action, '"Response":')[-1] ELSE action END,
    '}}', 1), {_STRIP}, '', 'g'), '"', '') AS response
FROM transitions WHERE env = 'chat' AND action IS NOT NULL"""

FILL_EVAL_PROMPTS_SQL = f"""WITH e AS ({EVAL_SET_SQL})
SELECT example_id, test_set, replace({"'" + EVAL_TEMPLATE.replace("'", "''").replace(chr(10), "' || chr(10) || '") + "'"},
                                     '{QUESTION_PLACEHOLDER}', question) AS prompt
FROM e"""

TEST_SETS_TO_PARQUET_SQL = "SELECT example_id, test_set, question, answer FROM test_items"

LOAD_PREDICTION_RUNS_SQL = "SELECT method, model, test_set, example_id, output, created_at FROM predictions"
