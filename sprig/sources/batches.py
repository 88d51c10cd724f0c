"""Tables that grow by whole batches, so that a writer can stop anywhere and start again.

A batch is a Parquet folder of its own.  Spark marks it with a ``_SUCCESS`` file once all its rows are in place; readers
take marked batches only.  What a stopped writer left behind is never read and stays on disk.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_batch(rows: DataFrame, store: str, name: str) -> None:
    """Add ``rows`` to ``store`` as one batch; several batches may have one name."""
    rows.write.parquet(f"{store.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")


def committed_batches(spark: SparkSession, store: str, name: str = "*") -> list[str]:
    """Folders of the whole batches called ``name``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{name}-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_batches(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Rows of all whole batches."""
    paths = committed_batches(spark, store)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
