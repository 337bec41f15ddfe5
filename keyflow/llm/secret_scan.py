"""Secrets in whole texts, found through an inverted index of trigrams.

A regular expression that must contain certain letters can only match a text
that has all their trigrams. Each rule's pattern is turned into such a condition;
an index from trigram to documents gives the candidates, and only these are
searched with the pattern. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` must read alike in Python and Java. Matches whose ``group`` is
    shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published token formats: PEM headers, code-host and chat tokens, map keys, JSON web tokens.
FORMAT_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

RULES = BASE_RULES + FORMAT_RULES
MOST_STRINGS = 32


def _strings(items) -> set[str] | None:
    """Every string that a part of a parsed pattern matches, or None if they are many."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg)}
        elif name == "SUBPATTERN":
            part = _strings(arg[-1])
        elif name == "BRANCH":
            parts = [_strings(x) for x in arg[1]]
            part = None if None in parts else set().union(*parts)
        elif name == "IN" and all(str(x) == "LITERAL" for x, _ in arg):
            part = {chr(x) for _, x in arg}
        elif name == "MAX_REPEAT" and arg[1] == 1:
            inner = _strings(arg[2])
            part = None if inner is None else inner | ({""} if arg[0] == 0 else set())
        elif name == "MAX_REPEAT" and arg[0] == arg[1] and arg[0] < 16:
            part = _strings(list(arg[2]) * arg[0])
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The condition that a text must meet for ``pattern`` to match it.

    All clauses must hold; a clause holds if the text has all trigrams of one of
    its sets. Trigrams are in lower case. No clause: any text may match.
    """
    clauses, run = [], []

    def close() -> None:
        strings = _strings(run) or {""}
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((x for x in sets if not any(y < x for y in sets)), key=sorted))
        run.clear()

    for item in re._parser.parse(pattern):
        if _strings([item]) is None or _strings([*run, item]) is None:
            close()
        if _strings([item]) is not None:
            run.append(item)
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``doc_id``) for each document that has it;
    a document without any has one row with a null."""
    found = F.array_compact(F.array(*[F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams]))
    return (docs.select("doc_id", F.lower("text").alias("lowered")).select("doc_id", found.alias("found"))
            .select("doc_id", F.explode_outer("found").alias("trigram")))


def _candidates(docs: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``doc_id`` and the kinds whose trigram query the document's postings meet."""
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    has_all = lambda s: reduce(Column.__and__, [F.array_contains("trigrams", t) for t in sorted(s)])
    holds = {kind: reduce(Column.__and__, [reduce(Column.__or__, map(has_all, clause)) for clause in q])
             for kind, q in queries.items()}
    kinds = F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in holds.items()]))
    return (trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select(F.col("doc_id").alias("candidate_id"), kinds.alias("kinds")).where(F.size("kinds") > 0))


SPAN = "struct<start:int,rank:int,kind:string,end:int>"
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(values: Column) -> Column:
    """``values`` in arrays of ``BLOCK``. A step through an array copies what it has gathered so far,
    so long arrays are gone through block by block."""
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * BLOCK + 1, BLOCK))


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` what ``join`` (a sum or maximum) makes of 0 and all values before it."""

    def along(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda acc, x: F.concat(acc, F.array(join(F.element_at(acc, -1), x))))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), join))
        starts = F.slice(along(totals, F.lit(0)), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.slice(along(b, start), F.lit(1), F.size(b))))

    return _with(_blocks(values), joined)


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _spans(rule: Rule, rank: int) -> Column:
    """The rule's matches in ``text``: places follow from the lengths of the parts between them."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    parts = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)

    def span(x: Column, before: Column) -> Column:
        start = before + x["gap"]
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + x["hit"]).alias("end"))
        return F.when(x["part"] >= rule.least, found)

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda x: x["gap"] + F.coalesce(x["hit"], F.lit(0)))
        return F.array_compact(F.zip_with(found, _with(lengths, lambda x: _before(x, Column.__add__)), span))

    return _with(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), parts.alias("part")), placed).cast(f"array<{SPAN}>")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """All matches of ``rules`` in each document, leftmost and not overlapping within a kind.

    Takes ``doc_id`` and ``text``; returns them with ``spans``, an array of
    (start, rank, kind, end) in code points, end exclusive, sorted by start and then by
    the rules' order, and with the columns named in ``carry``. A null or empty text has no spans; repeated rows each get theirs.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carry)
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    none = F.array().cast(f"array<{SPAN}>")
    if queries:
        found = _candidates(docs, queries)
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    spans = []
    for rank, rule in enumerate(rules):
        may = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        spans.append(F.when(may, _spans(rule, rank)).otherwise(none))
    return docs.select("doc_id", "text", F.array_sort(F.concat(*spans)).alias("spans"), *carry)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""

    def cut(block: Column) -> Column:
        # Places are counted from the start of a text, so each block first gets its part of the text.
        first = F.get(block, 0)["from"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        pieces = lambda p: F.transform(block, lambda g: F.concat(F.substring(p, g["from"] - first + 1, g["to"] - g["from"]), F.lit(mark)))
        return F.when(F.size(block) > 0, F.array_join(_with(part, pieces), "")).otherwise("")

    ends = F.transform(spans, lambda x: x["end"])
    gaps = F.zip_with(spans, _with(ends, lambda x: _before(x, _larger)), lambda x, end: F.struct(end.alias("from"), x["start"].alias("to")))
    kept = _with(F.filter(gaps, lambda g: g["to"] >= g["from"]), lambda g: F.array_join(F.transform(_blocks(g), cut), ""))
    last = F.aggregate(ends, F.lit(0), _larger)
    return F.concat(kept, F.substring(text, last + 1, F.length(text)))
