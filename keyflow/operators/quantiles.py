"""Exact quantiles per key from counts of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, key: str, value: str, percent: int, name: str, width: int = 1000) -> DataFrame:
    """Per ``key`` the smallest ``value`` that at least ``percent`` % of its rows don't exceed.

    Whole-number values are counted in steps of ``width`` first. Only the step that holds the quantile
    is then looked at value by value, so no task gets all values of a key.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_step", F.floor(F.col(value) / width))
    steps = counts.groupBy(key, "_step").agg(F.sum("_n").alias("_in"))
    of_key = Window.partitionBy(key)
    upto = F.sum("_in").over(of_key.orderBy("_step"))
    steps = steps.withColumns({"_upto": upto, "_all": F.sum("_in").over(of_key)})
    needed = F.col("_all") * percent
    holds = (F.col("_upto") * 100 >= needed) & ((F.col("_upto") - F.col("_in")) * 100 < needed)
    inside = counts.join(steps.where(holds), [key, "_step"])
    so_far = F.col("_upto") - F.col("_in") + F.sum("_n").over(of_key.orderBy(value))
    found = inside.withColumn("_so_far", so_far).where(F.col("_so_far") * 100 >= needed)
    return found.groupBy(key).agg(F.min(value).alias(name))
