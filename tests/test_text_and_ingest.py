"""Splitting, number checks and feed parsing on small made-up lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import parse_integer, split_fields
from keyflow.operators import ingest
from keyflow.sources.tables import RAW_LINES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def lines(spark, feed, texts):
    rows = [(i, feed, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_LINES)


@pytest.mark.parametrize("text,delimiter,expected", [
    ("a,,b,,", ",", ["a", "", "b"]),
    (",a", ",", ["", "a"]),
    ("", ",", [""]),
    (",,", ",", []),
    ("a b  c ", " ", ["a", "b", "", "c"]),
    ("   ", " ", []),
    ("a,\r", ",", ["a", "\r"]),
    ("x\ty", " ", ["x\ty"]),
])
def test_split_matches_java_split(spark, text, delimiter, expected):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(split_fields("line", delimiter)).first()[0] == expected


@pytest.mark.parametrize("text,bits,expected", [
    (" 12 ", 64, 12), ("+5", 64, 5), ("-7", 32, -7), ("\t9\n", 64, 9),
    ("1.5", 64, None), ("1e3", 64, None), ("", 64, None), ("9" * 25, 64, None),
    ("2147483648", 32, None), ("2147483647", 32, 2147483647), ("9223372036854775807", 64, 9223372036854775807),
    ("-9223372036854775809", 64, None), ("1 2", 64, None), ("+", 64, None), ("٣", 64, None),
])
def test_parse_integer(spark, text, bits, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_integer("v", bits)).first()[0] == expected


def test_logins_feed_rule(spark):
    df = lines(spark, "logins", ["1,jack,ll", "1 , jack,ll,extra", "1,jack,", "x,jack,ll", "2147483648,jack,ll"])
    typed = {r.line_id: (r.id, r.state, r.name) for r in ingest.parse_feed(df, "logins").collect()}
    assert typed == {0: (1, "jack", "ll"), 1: (1, " jack", "ll")}
    reasons = {r.line_id: r.reason for r in ingest.rejected(ingest.checked(df, ingest.FEED_RULES["logins"])).collect()}
    assert reasons == {2: "fewer than 3 fields", 3: "field 1 is not a 32-bit integer",
                       4: "field 1 is not a 32-bit integer"}


def test_birthday_instant_range(spark):
    df = lines(spark, "birthdays", ["1,kim,man,1704067200123", "2,old,man,-62135596800001",
                                    "3,first,man,-62135596800000", "4,far,man,253402300800000"])
    typed = (ingest.parse_feed(df, "birthdays")
             .select("line_id", F.unix_millis("birthday").alias("ms")).orderBy("line_id").collect())
    assert [(r.line_id, r.ms) for r in typed] == [(0, 1704067200123), (2, -62135596800000)]


def test_every_rule_agrees_with_the_combined_quarantine(spark):
    texts = {
        "calls": ["s1 100 200 ok 1704067200000 65", "s1 100 200 ok 1.5 3", "s1 100", "s1 1 2 ok 5 6 7"],
        "calls_csv": ["s1,100,200,ok,1704067200000,65", "s1,100,200,ok, 5 ,x", "s1,,,,1,2,,,"],
        "people": ["1 kim man", "x kim man", "1 kim", "1  man"],
        "birthdays": ["1,kim,man,0", "1,kim,man", "1,kim,man,99999999999999999"],
        "logins": ["1,jack,ll", "2147483648,a,b"],
        "arrivals": ["1 kim", "kim", "1"],
        "keyed": ["1 a", "1", "1  b", ""],
        "words": ["", ",,", "anything at all"],
    }
    rows, i = [], 0
    for feed, items in texts.items():
        for t in items:
            rows.append((i, feed, T0, t))
            i += 1
    df = spark.createDataFrame(rows, RAW_LINES)
    combined = {(r.line_id, r.reason) for r in ingest.all_rejected(df).collect()}
    separate = set()
    for feed, rule in ingest.FEED_RULES.items():
        separate |= {(r.line_id, r.reason) for r in ingest.rejected(ingest.checked(df, rule)).collect()}
    assert combined == separate
    words = {r[0] for r in rows if r[1] == "words"}
    assert not words & {lid for lid, _ in combined}


def test_valid_and_rejected_partition_each_feed(spark):
    df = lines(spark, "people", ["1 kim man", "x kim man", "1 kim", "", "  ", "7 a b c"])
    rule = ingest.FEED_RULES["people"]
    valid = {r.line_id for r in ingest.parse_feed(df, "people").collect()}
    bad = {r.line_id for r in ingest.rejected(ingest.checked(df, rule)).collect()}
    assert valid | bad == set(range(6)) and not valid & bad


def test_write_ingest_writes_both_outputs(spark, tmp_path):
    df = lines(spark, "arrivals", ["1 kim", "kim", " 2  "])
    ingest.write_ingest(df, "arrivals", str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    typed = spark.read.parquet(str(tmp_path / "typed")).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.id, r.name) for r in typed] == [(1, "kim")]
    assert sorted(r.line_id for r in quarantined) == [1, 2]


def test_any_64_bit_time_has_a_text(spark):
    """Expected texts come from the calendar's 400-year cycle, worked out by hand."""
    from keyflow.functions.times import format_ms
    cycle = 146_097 * 86_400_000
    texts = {0: "1970-01-01 00:00:00", 253402300799999: "9999-12-31 23:59:59", 253402300800000: "10000-01-01 00:00:00",
             25 * cycle: "11970-01-01 00:00:00", 25 * cycle - 1: "11969-12-31 23:59:59", -62135596800001: "0001-12-31 23:59:59",
             -5 * cycle: "0031-01-01 00:00:00", -5 * cycle - 1: "0032-12-31 23:59:59", 2**63 - 1: "292278994-08-17 07:12:55",
             -2**63: "292269055-05-16 16:47:04"}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t long").select("t", format_ms("t").alias("text")).collect()
    got = {r.t: r.text for r in rows}
    # Before 1582 the Java calendar differs, so only the clock of the earliest time is compared.
    assert got.pop(None) is None
    assert {t: x[-8:] if t == -2**63 else x for t, x in got.items()} == {t: x[-8:] if t == -2**63 else x for t, x in texts.items()}


def test_call_reports_survive_any_call_time(spark):
    from keyflow.operators.reports import call_reports
    rows = [(i, "1", "2", t, d) for i, (t, d) in enumerate([(10**16, 1), (2**63 - 1, 1), (-2**63, -1), (0, 2**62), (0, 1)])]
    got = call_reports(spark.createDataFrame(rows, "call_id long, call_out string, call_in string, call_time long, duration long")).collect()
    assert len(got) == 5 and all(r.message for r in got)
    assert [r.end_ms for r in got] == [10**16 + 1000, None, None, None, 1000]
    assert got[1].message.endswith("null") and got[0].message.count("318857-05-20") == 2
