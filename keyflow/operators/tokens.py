"""Tokenising line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import split_stripped, strip_trailing


def tokenize(lines: DataFrame, delimiter: str, keep: tuple[str, ...] = ("line_id",),
             token: str = "token", positions: bool = True) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based, int) and the token.

    Tokens are exactly as written (no trimming or case folding); trailing empty
    tokens are dropped, leading and interior ones kept. Without ``positions``
    the ``pos`` column is left out.
    """
    stripped = lines.select(*keep, "line", strip_trailing("line", delimiter).alias("_stripped"))
    fields = split_stripped("line", "_stripped", delimiter)
    if not positions:
        return stripped.select(*keep, F.explode(fields).alias(token))
    exploded = stripped.select(*keep, F.posexplode(fields).alias("_p", token))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), token)


def text_lines(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut each text at every line feed into lines, keeping empty pieces.

    A text ending in a line feed has a final empty line; carriage returns stay
    in the line; a null text has no lines.
    """
    return documents.select(*keep, F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
