"""Intermediate results in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from keyflow.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return a scan of it.

    This cuts the lineage: later steps read the files, so a lost executor costs
    no recomputation, and whatever the rows were dealt by stays fixed.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, with the rows in buckets of ``key``.

    Joins on ``key`` then read a bucket where they need it and move only the other
    side. ``df`` should come dealt by ``key``, so that each bucket is one file.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    table = f"keyflow_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table, format="parquet")
    found = spark.table(table)
    # The frame knows its files and buckets; the catalog keeps no trace of them.
    spark.sql(f"DROP TABLE {table}")
    return found
