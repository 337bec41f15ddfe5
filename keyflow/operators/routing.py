"""Labelling rows and writing each label to its own output in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Route labels of the three-way person split.
ROUTE_MAIN = "main"
ROUTE_FU = "fu"
ROUTE_OTHER = "suTag"

# Parity labels: even and odd.
EVEN = "偶数"
ODD = "奇数"


def route_by_sex(sex: Column | str = "sex") -> Column:
    """``main`` for exactly ``women``, ``fu`` for exactly ``man``, else ``suTag``."""
    sex = F.col(sex) if isinstance(sex, str) else sex
    return (F.when(sex == "women", F.lit(ROUTE_MAIN))
             .when(sex == "man", F.lit(ROUTE_FU))
             .otherwise(F.lit(ROUTE_OTHER)))


def parity(value: Column | str) -> Column:
    """``偶数`` when divisible by 2 (negative even values included), else ``奇数``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value % 2 == 0, F.lit(EVEN)).otherwise(F.lit(ODD))


def write_routes(df: DataFrame, route: str, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write every route to its own folder (``route=<label>``) in one pass."""
    df.write.mode(mode).partitionBy(route).format(fmt).save(path)
