"""Readers and writers for the file formats the jobs exchange.

Every writer writes a folder of part files from the executors in parallel;
nothing is collected to the driver.  Readers take an explicit schema wherever
the format would otherwise infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Parquet files under ``path`` (one folder per value of ``partition_by``); returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Overwrite only the partitions present in ``df``; other partitions of ``path`` stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet files under ``path``, with ``schema`` when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# Timestamps keep their microseconds in JSON records.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_records(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """JSON Lines files; nulls are written as explicit nulls so they read back as nulls."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """JSON Lines or JSON arrays (``multiLine=True``) with an explicit schema."""
    opts = {"mode": "PERMISSIVE", "timestampFormat": JSON_TIMESTAMP_FORMAT, **options}
    return spark.read.schema(schema).options(**opts).json(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header; fields holding commas, quotes or newlines are quoted, inner quotes doubled."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`; empty strings stay empty, only ``\\N`` is null."""
    opts = dict(CSV_OPTIONS, emptyValue="")
    return spark.read.schema(schema).options(**opts).csv(path)


def rename_single_parts(spark: SparkSession, root: str, dest: str, name_of) -> list[str]:
    """Move the one part file of each ``key=value`` folder under ``root`` to ``dest/name_of(value)``.

    Used by sinks whose consumers expect one named file per key.  Only the
    part files this run wrote are moved; ``root`` keeps its bookkeeping files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_root = jvm.org.apache.hadoop.fs.Path(root)
    fs = src_root.getFileSystem(conf)
    dest_path = jvm.org.apache.hadoop.fs.Path(dest)
    fs.mkdirs(dest_path)
    moved = []
    for folder in fs.listStatus(src_root):
        name = folder.getPath().getName()
        if not folder.isDirectory() or "=" not in name:
            continue
        value = _unescape(name.split("=", 1)[1])
        parts = [s.getPath() for s in fs.listStatus(folder.getPath()) if s.getPath().getName().startswith("part-")]
        for i, part in enumerate(parts):
            target = name_of(value) if len(parts) == 1 else name_of(value, i)
            moved_to = jvm.org.apache.hadoop.fs.Path(dest_path, target)
            fs.mkdirs(moved_to.getParent())
            fs.rename(part, moved_to)
            moved.append(f"{dest.rstrip('/')}/{target}")
    return moved


def _unescape(s: str) -> str:
    """Undo the %XX escaping Spark applies to partition values in folder names."""
    from urllib.parse import unquote

    return unquote(s)


PAGE_FILE_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)


def read_page_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Pages stored as JSON arrays of {title, url, html}, one or more ``*.json`` files per folder."""
    return (
        spark.read.schema(PAGE_FILE_SCHEMA)
        .option("multiLine", "true")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", str(recursive).lower())
        .json(path)
    )


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> str:
    """One Parquet dataset per split value (``split=train`` and so on), replacing earlier output."""
    return write_parquet(df, path, [split_col])


def read_splits(spark: SparkSession, path: str, splits: list[str] | None = None) -> DataFrame:
    """Read the split datasets; naming splits prunes the other folders at the scan."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    return df if not splits else df.where(F.col("split").isin(*splits))
