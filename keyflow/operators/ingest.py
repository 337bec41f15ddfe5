"""Parsing line feeds into typed records, with a quarantine of bad lines.

Each feed has a rule: its delimiter, the number of fields a line needs, the
fields that must be integers of a given width, and (for birthdays) a field
that must be an instant in years 0001-9999. A line is checked once, in one
row-level expression that names the first failed check; valid lines are then
projected to typed columns and the others go to the quarantine. Because the
check reads every field it tests, column pruning cannot skip validation.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import field, parse_integer, split_fields, with_fields
from keyflow.functions.times import epoch_ms, in_year_range


@dataclass(frozen=True)
class FeedRule:
    feed: str
    delimiter: str
    min_fields: int
    integers: dict[int, int] = dc_field(default_factory=dict)   # 1-based field -> bits
    instant: int | None = None                                 # field holding epoch ms


# Feed name, delimiter, required fields, integer fields (position: bits) and
# the epoch-ms instant field, as the feeds are specified.
FEED_RULES = {
    "calls": FeedRule("calls", " ", 6, {5: 64, 6: 64}),
    "calls_csv": FeedRule("calls_csv", ",", 6, {5: 64, 6: 64}),
    "people": FeedRule("people", " ", 3, {1: 64}),
    "birthdays": FeedRule("birthdays", ",", 4, {1: 64, 4: 64}, instant=4),
    "logins": FeedRule("logins", ",", 3, {1: 32}),
    "arrivals": FeedRule("arrivals", " ", 2, {1: 32}),
    "keyed": FeedRule("keyed", " ", 2),
}


def rejection_reason(rule: FeedRule, fields: Column) -> Column:
    """Null for a valid line, else a short text naming the first failed check."""
    def parsed(pos: int, bits: int) -> Column:
        return parse_integer(field(fields, pos), bits)

    checks: list[tuple[Column, str]] = [
        (F.size(fields) < rule.min_fields, f"fewer than {rule.min_fields} fields")]
    for pos, bits in sorted(rule.integers.items()):
        checks.append((parsed(pos, bits).isNull(), f"field {pos} is not a {bits}-bit integer"))
    if rule.instant is not None:
        checks.append((~in_year_range(parsed(rule.instant, 64)),
                       f"field {rule.instant} is not an instant in years 0001-9999"))
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def checked(lines: DataFrame, rule: FeedRule) -> DataFrame:
    """Lines of ``rule.feed`` with ``_fields`` (the split line) and ``reason``."""
    mine = lines.where(F.col("feed") == rule.feed) if "feed" in lines.columns else lines
    return (with_fields(mine, split_fields("line", rule.delimiter))
            .withColumn("reason", rejection_reason(rule, F.col("_fields"))))


def rejected(checked_lines: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, feed, line, reason`` of lines that failed."""
    return checked_lines.where(F.col("reason").isNotNull()).select("line_id", "feed", "line", "reason")


def _f(pos: int) -> Column:
    return field(F.col("_fields"), pos)


def _int(pos: int, bits: int) -> Column:
    return parse_integer(_f(pos), bits)


# Typed columns of valid lines, per feed (line_id comes first in every table).
def _calls() -> list[Column]:
    return [_f(1).alias("sid"), _f(2).alias("call_out"), _f(3).alias("call_in"),
            _f(4).alias("call_type"), _int(5, 64).alias("call_time"), _int(6, 64).alias("duration")]


def _people() -> list[Column]:
    return [_int(1, 64).alias("id"), _f(2).alias("name"), _f(3).alias("sex")]


def _birthdays() -> list[Column]:
    return [_int(1, 64).alias("id"), _f(2).alias("name"), _f(3).alias("sex"),
            F.timestamp_millis(_int(4, 64)).alias("birthday")]


def _logins() -> list[Column]:
    return [_int(1, 32).alias("id"), _f(2).alias("state"), _f(3).alias("name")]


def _arrivals() -> list[Column]:
    return [_int(1, 32).alias("id"), _f(2).alias("name"), epoch_ms("received_at").alias("arrival_ms")]


def _keyed() -> list[Column]:
    return [_f(2).alias("key")]


PROJECTIONS = {
    "calls": _calls, "calls_csv": _calls, "people": _people, "birthdays": _birthdays,
    "logins": _logins, "arrivals": _arrivals, "keyed": _keyed,
}


def valid_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Valid lines of ``feed`` with all landing columns and ``_fields`` kept."""
    return checked(lines, FEED_RULES[feed]).where(F.col("reason").isNull()).drop("reason")


def typed(valid: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project checked-valid lines to the feed's typed columns (plus ``keep``)."""
    return valid.select("line_id", *PROJECTIONS[feed](), *keep)


def parse_feed(lines: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of the valid lines of ``feed`` (plus any ``keep`` columns)."""
    return typed(valid_lines(lines, feed), feed, keep)


def _rule_table() -> Column:
    """The feed rules as a map column: feed -> (min_fields, integer checks, instant field)."""
    entries = []
    for rule in FEED_RULES.values():
        checks = F.array(*[F.struct(F.lit(pos).alias("pos"), F.lit(bits).alias("bits"))
                           for pos, bits in sorted(rule.integers.items())]) if rule.integers else \
            F.array().cast("array<struct<pos:int,bits:int>>")
        entries += [F.lit(rule.feed),
                    F.struct(F.lit(rule.min_fields).alias("min_fields"), checks.alias("checks"),
                             F.lit(rule.instant).cast("int").alias("instant"))]
    return F.create_map(*entries)


def _fails(value: Column, bits: Column) -> Column:
    parsed = F.when(bits == 32, parse_integer(value, 32).cast("long")).otherwise(parse_integer(value, 64))
    return parsed.isNull()


def with_reasons(lines: DataFrame) -> DataFrame:
    """Lines of any feeds with the ``reason`` why their feed's rule rejects them, or null.

    Each line is split once on its feed's delimiter and checked against its
    feed's entry in one rule table, so the check is the same small expression
    for every feed. Lines of other feeds (free text such as ``words``) are
    never rejected.
    """
    rules = list(FEED_RULES.values())
    split = None
    for delimiter in sorted({r.delimiter for r in rules}):
        feeds = [r.feed for r in rules if r.delimiter == delimiter]
        branch = split_fields("line", delimiter)
        split = (F.when(F.col("feed").isin(feeds), branch) if split is None
                 else split.when(F.col("feed").isin(feeds), branch))
    rule = F.col("_rule")
    fields = F.col("_fields")
    failed_ints = F.filter(rule["checks"], lambda c: _fails(F.get(fields, c["pos"] - 1), c["bits"]))
    first_failed = F.get(failed_ints, 0)
    instant = parse_integer(F.get(fields, rule["instant"] - 1), 64)
    reason = (F.when(F.size(fields) < rule["min_fields"],
                     F.format_string("fewer than %d fields", rule["min_fields"]))
               .when(first_failed.isNotNull(),
                     F.format_string("field %d is not a %d-bit integer", first_failed["pos"], first_failed["bits"]))
               .when(rule["instant"].isNotNull() & ~in_year_range(instant),
                     F.format_string("field %d is not an instant in years 0001-9999", rule["instant"])))
    return with_fields(lines, split).withColumn("_rule", _rule_table()[F.col("feed")]).withColumn("reason", reason)


def all_rejected(lines: DataFrame) -> DataFrame:
    """Every structured line that its feed's rule rejects, in one pass over the lines."""
    return rejected(with_reasons(lines.where(F.col("feed").isin(list(FEED_RULES)))))


def write_ingest(lines: DataFrame, feed: str, typed_path: str, quarantine_path: str,
                 mode: str = "append") -> None:
    """Write typed rows and quarantined lines of one feed from one checked pass."""
    rows = checked(lines, FEED_RULES[feed]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed(rows.where(F.col("reason").isNull()), feed).write.mode(mode).parquet(typed_path)
        rejected(rows).write.mode(mode).parquet(quarantine_path)
    finally:
        rows.unpersist()
