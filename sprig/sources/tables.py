"""Explicit schemas of the input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a file whose columns
drift from the declared types fails at the scan instead of deep inside a job,
and Parquet column pruning and filter pushdown stay intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sprig.functions.chat import MESSAGES

S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "crawled_pages": _schema(
        ("page_id", L), ("url", S), ("title", S), ("html", S), ("kind", S), ("fetched_at", TS)
    ),
    "seed_urls": _schema(("url", S), ("list_name", S), ("line_no", I)),
    "completions": _schema(
        ("request_id", L),
        ("page_id", L),
        ("conv_id", L),
        ("task", S),
        ("model", S),
        ("completion", S),
        ("error", S),
        ("created_at", TS),
    ),
    "dialogues": _schema(("conv_id", L), ("page_id", L), ("messages", MESSAGES), ("created_at", TS)),
    "transitions": _schema(
        ("episode_id", L),
        ("step", I),
        ("iteration", I),
        ("phase", S),
        ("env", S),
        ("observation", S),
        ("action", S),
        ("next_observation", S),
        ("reward", D),
        ("done", B),
        ("logged_at", TS),
    ),
    "critic_scores": _schema(
        ("episode_id", L),
        ("step", I),
        ("idx", I),
        ("action", S),
        ("q1", D),
        ("q2", D),
        ("v1", D),
        ("v2", D),
        ("target_q1", D),
        ("target_q2", D),
        ("next_v1", D),
        ("next_v2", D),
        ("logprobs", T.ArrayType(T.FloatType())),
        ("token_mask", T.ArrayType(I)),
        ("token_values", T.ArrayType(T.FloatType())),
        ("scored_at", TS),
    ),
    "shop_actions": _schema(
        ("episode_id", L),
        ("step", I),
        ("action", S),
        ("asins", T.ArrayType(S)),
        ("option_types", T.MapType(S, S)),
        ("reward", D),
        ("logged_at", TS),
    ),
    "game_transcripts": _schema(("episode_id", L), ("word_id", I), ("lines", T.ArrayType(S)), ("logged_at", TS)),
    "guess_words": _schema(("word_id", I), ("category", S), ("aliases", S)),
    "test_items": _schema(("example_id", S), ("test_set", S), ("question", S), ("answer", S)),
    "predictions": _schema(
        ("method", S), ("model", S), ("test_set", S), ("example_id", S), ("output", S), ("created_at", TS)
    ),
    "pdf_files": _schema(("file_id", L), ("file_name", S), ("content", T.BinaryType())),
    "word_stems": _schema(("word", S), ("stem", S)),
    "synonym_sets": _schema(("set_id", L), ("words", T.ArrayType(S))),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (when it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (a table written as part files) rather than one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream with its declared schema.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as a single file is streamed from its parent folder with
    a file-name filter, since a file stream source watches folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
