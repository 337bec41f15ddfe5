"""Micro-batches written as folders of their own, each exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a micro-batch to ``folder/batch=<id>``, unless it is there already.

    The files appear together, by a rename, once all are written. A micro-batch that
    is retried after a failure therefore changes nothing. As with Spark's own file
    sink, a query that starts anew without its checkpoint needs a new folder.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target = path(f"{folder.rstrip('/')}/batch={batch_id}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    # Readers pass over names that start with an underscore.
    attempt = path(target.getParent(), f"_attempt-{uuid.uuid4().hex}")
    df.write.format(fmt).save(attempt.toString())
    if not files.rename(attempt, target):
        raise OSError(f"could not move {attempt} to {target}")
