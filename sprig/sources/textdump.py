"""Text dumps: records written one after another, each followed by a separator.

The writer range-partitions the records on their order key, so part files
hold consecutive runs of records in key order and the part number orders
the files.  The reader loads each part file whole and splits it on the
separator.  A separator made of one repeated character (three LF) can be cut
differently when a run of that character crosses a file boundary, so the
reader carries the unfinished tail of each run (its length modulo the
separator length) into the next file, one small row per file, and every
piece comes out exactly as a split of the whole concatenated dump would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATOR = "\n\n\n"


def write_text_dump(df: DataFrame, path: str, text_col: str, order_col: str, separator: str = SEPARATOR) -> str:
    """Write ``text_col`` values in ``order_col`` order, each followed by ``separator``."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, order_col).sortWithinPartitions(order_col)
    last = separator[-1]
    body = F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit(separator[:-1]))
    ordered.select(body.alias("value")).write.mode("overwrite").option("lineSep", last).text(path)
    return path


def read_text_dump(spark: SparkSession, path: str, separator: str = SEPARATOR) -> DataFrame:
    """seq, text: the dump's pieces in order (1-based), the final empty piece dropped.

    Each part file is one row; the carried tails and the piece offsets are
    computed on a table of one small row per file (no text), broadcast back.
    """
    if len(set(separator)) != 1:
        raise ValueError("the separator must repeat one character")
    ch, k = separator[0], len(separator)
    # the text column must come before the metadata column, or each line becomes a row
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("t"), F.col("_metadata.file_name").alias("file")
    )
    run_len = F.length(F.regexp_extract("t", f"({ch}*)\\z", 1))
    stats = files.select(
        "file",
        (F.length("t") == run_len).alias("all_sep"),
        F.pmod(run_len, F.lit(k)).alias("tail"),
        F.pmod(F.length("t"), F.lit(k)).alias("len_mod"),
    )
    order = Window.orderBy("file")
    before = F.collect_list(F.struct("all_sep", "tail", "len_mod")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    carry_in = F.aggregate(
        before,
        F.lit(0),
        lambda c, f: F.when(f["all_sep"], F.pmod(c + f["len_mod"], F.lit(k))).otherwise(f["tail"]),
    )
    carries = stats.select("file", carry_in.alias("carry"), F.lead("file").over(order).isNull().alias("is_last"))
    joined = files.join(F.broadcast(carries), "file")
    text = F.concat(F.repeat(F.lit(ch), F.col("carry")), F.col("t"))
    out_tail = F.pmod(F.length(F.regexp_extract(text, f"({ch}*)\\z", 1)), F.lit(k))
    body = F.when(F.col("is_last"), text).otherwise(F.substring(text, 1, F.length(text) - out_tail))
    pieces = F.split(body, separator.replace("\n", "\\n"))
    keep = F.when(F.col("is_last") & (F.element_at(pieces, -1) != ""), F.size(pieces)).otherwise(F.size(pieces) - 1)
    per_file = joined.select("file", F.slice(pieces, 1, F.greatest(keep, F.lit(0))).alias("pieces"))
    counts = per_file.select("file", F.size("pieces").alias("n"))
    offsets = counts.select(
        "file", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset")
    )
    return (
        per_file.join(F.broadcast(offsets), "file")
        .select("offset", F.posexplode("pieces").alias("i", "text"))
        .select((F.col("offset") + F.col("i") + 1).cast("bigint").alias("seq"), "text")
    )
