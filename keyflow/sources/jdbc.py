"""The address dimension read from a relational database over JDBC.

The table is read as a partitioned scan on ``id``: Spark splits the id range
into ``num_partitions`` stripes and issues one bounded query per stripe, so
the dimension is read in parallel and each task holds one stripe. The bounds
only shape the stripes; rows outside them are still read (by the first and
last stripe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str = "id") -> tuple[int, int]:
    """Smallest and largest ``column`` value, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_addresses_jdbc(spark: SparkSession, url: str, table: str = "student3",
                        properties: dict[str, str] | None = None, num_partitions: int = 8,
                        bounds: tuple[int, int] | None = None, column: str = "id") -> DataFrame:
    """``id, address`` rows of a JDBC table, partitioned on ``column``."""
    lo, hi = bounds or id_bounds(spark, url, table, properties, column)
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                         numPartitions=num_partitions, properties=properties or {})
    return df.select(F.col(column).cast("long").alias("id"), F.col("address").cast("string").alias("address"))
