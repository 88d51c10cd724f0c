"""Document quality by hierarchical empirical Bayes.

Labelled documents show how each band of a few text measures speaks for good or
bad text.  That evidence gives every document a probability.  Sums of these by
host, and by path within the host, become beta posteriors: a path is shrunk
toward its host and a host toward the whole corpus, the more the fewer documents
it has.  How hard is read from the data: the less the rates of well-filled groups
differ, the harder.  A document's score joins its evidence with its path's rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.session import checkpoint_root

_WORD = r"[^\x20\x09-\x0D]+"


def measures(text: Column) -> dict[str, Column]:
    """Measures of a text as small whole numbers, so that equal numbers form a band."""
    words = F.regexp_extract_all(F.lower(text), F.lit(f"({_WORD})"))
    n, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.char_length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.floor(F.sqrt(F.regexp_count(text, F.lit(pattern)) / chars) * 20).cast("int")

    return {
        "distinct": F.floor(F.size(F.array_distinct(words)) / F.sqrt(n.cast("double")) * 2).cast("int"),
        "length": F.floor(F.log2(n.cast("double"))).cast("int"),
        "word": F.floor(chars / n).cast("int"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "signs": share(r"[^\p{L}\p{N}\s.,;:'\"()-]"),
    }


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, good: str, n: str, prior: Column) -> DataFrame:
    """One row: the number of documents that a prior counts as, from how far the groups' rates spread (method of moments)."""
    noise = F.sum(prior * (1 - prior))
    spread = F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - prior, 2))
    extra = F.greatest((spread - noise) / F.sum(n), F.lit(1e-6))
    return groups.agg(F.least(F.greatest(F.coalesce(F.sum(prior * (1 - prior) * F.col(n)) / F.sum(n) / extra, F.lit(1.0)), F.lit(1.0)), F.lit(1e6)).alias("strength"))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, smooth: float = 2.0) -> DataFrame:
    """``doc_id``, ``host_rate``, ``path_rate`` and ``score`` (probability of good text) for each document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows don't count).  ``host`` and ``path`` are columns of ``docs``; null
    is a host or path of its own.  ``smooth`` is added to each count of a band.  A null text counts as empty.
    Without labels every score is about one half.  Repeated rows are scored alike.
    """
    checkpoint_root(docs.sparkSession)
    found = measures(F.coalesce("text", F.lit("")))
    names = list(found)
    measured = docs.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"), *(c.alias(k) for k, c in found.items())).checkpoint()
    marks = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    bands = F.explode(F.array(*(F.struct(F.lit(k).alias("measure"), F.col(k).alias("band")) for k in names)))
    counts = measured.join(marks, "doc_id").select("good", bands.alias("b")).groupBy("b.measure", "b.band").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    totals = counts.where(F.col("measure") == names[0]).agg(F.coalesce(F.sum("good"), F.lit(0)).alias("all_good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("all_bad")).first()
    base = (totals.all_good + smooth) / (totals.all_good + totals.all_bad + 2 * smooth)
    weight = F.log((F.col("good") + smooth * base) / (F.col("bad") + smooth * (1 - base)) / (base / (1 - base)))
    # A map of the bands: each measure has at most a few hundred, whatever the number of documents.
    evidence = counts.agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "measure", "band"), weight))).alias("table"))
    spoken = reduce(Column.__add__, (F.coalesce(F.element_at("table", F.concat_ws(":", F.lit(k), F.col(k))), F.lit(0.0)) for k in names))
    judged = measured.join(F.broadcast(evidence)).select("doc_id", "host", "path", spoken.alias("evidence"))
    judged = judged.withColumn("p", 1 / (1 + F.exp(-F.col("evidence") - F.log(F.lit(base / (1 - base))))))

    paths = judged.groupBy("host", "path").agg(F.sum("p").alias("path_good"), F.count("*").alias("path_n")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("path_good").alias("host_good"), F.sum("path_n").alias("host_n"))
    whole = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("rate")).first().rate
    rate = F.lit(0.5 if whole is None else min(max(whole, 1e-6), 1 - 1e-6))
    strength = F.lit(_strength(hosts, "host_good", "host_n", rate).first().strength)
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("host_good") + strength * rate) / (F.col("host_n") + strength)).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    strength = F.lit(_strength(paths, "path_good", "path_n", F.col("host_rate")).first().strength)
    paths = paths.select(F.col("host").alias("of"), F.col("path").alias("at"), "host_rate", ((F.col("path_good") + strength * F.col("host_rate")) / (F.col("path_n") + strength)).alias("path_rate"))
    joined = judged.join(paths, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at")))
    return joined.select("doc_id", "host_rate", "path_rate", (1 / (1 + F.exp(-F.col("evidence") - _log_odds(F.col("path_rate"))))).alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, from labels, its source and its language within the source; ``keep`` marks scores of one half and more.

    Rows whose crc32(doc_id) mod 3 is 1 are held out: their labels are not used.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("keep"))
