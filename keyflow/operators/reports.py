"""Formatted reports over calls, people and birthdays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.functions.times import in_year_range
from keyflow.operators.windows import CALL_FIELDS

NO_CALLEE = "n"


def with_callee(calls: DataFrame) -> DataFrame:
    """Drop calls whose callee is exactly the sentinel ``n`` (case-sensitive)."""
    return calls.where(~F.col("call_in").eqNullSafe(NO_CALLEE))


def call_reports(calls: DataFrame, id_col: str = "call_id", strict_range: bool = False) -> DataFrame:
    """``id, call_out, call_in, start_ms, end_ms, message`` for calls with a callee.

    ``end_ms = call_time + duration * 1000``; rows without a duration are
    dropped. With ``strict_range`` the start and end must lie in years
    0001-9999 (overflowing ends included), otherwise the row is dropped.
    """
    end = F.try_add(F.col("call_time"), F.try_multiply(F.col("duration"), F.lit(1000)))
    kept = with_callee(calls).where(F.col("duration").isNotNull()).withColumn("end_ms", end)
    if strict_range:
        kept = kept.where(in_year_range("call_time") & in_year_range("end_ms"))
    return kept.select(
        id_col, "call_out", "call_in", F.col("call_time").alias("start_ms"), "end_ms",
        messages.call_report("call_out", "call_in", "call_time", "end_ms").alias("message"))


def person_descriptions(people: DataFrame, id_col: str = "event_id") -> DataFrame:
    return people.select(id_col, messages.person_description("id", "name", "sex").alias("message"))


def export_lines(calls: DataFrame, fields=CALL_FIELDS, delimiter: str = ",") -> DataFrame:
    """``call_id, line``: the call's fields joined by ``delimiter``, nulls as ``null``."""
    return calls.select("call_id", F.concat_ws(delimiter, *[messages.text(f) for f in fields]).alias("line"))


def birthday_reports(people: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``id, name, birthday, message`` from a frame with ``name`` and ``birthday_ms``."""
    return people.select(id_col, "name", F.timestamp_millis("birthday_ms").alias("birthday"),
                         messages.birthday_report("name", "birthday_ms").alias("message"))
