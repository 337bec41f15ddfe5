"""The report texts the jobs render.

The templates are fixed texts: they mix the ASCII colon with the full-width
one, and the call report has a space inside its start-time label. A null
value is written as the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.times import BIRTHDAY_FORMAT, format_ms

# Template pieces, in the order they appear in each message.
CALL_CALLER = "主叫号码:"
CALL_CALLEE = ",被叫号码:"
CALL_START = ",呼叫起始时 间:"
CALL_END = ",呼叫结束时间:"
PERSON_ID = "id:"
PERSON_NAME = "名字:"
PERSON_SEX = "性别:"
PERSON_ADDRESS = "地址:"
BIRTHDAY_NAME = "名字:"
BIRTHDAY_DATE = "生日："
ACCOUNT_PREFIX = "账号："
ACCOUNT_SUFFIX = "违规"
ALERT_TIME = "触发时间:"
ALERT_KEY = "key值"
WINDOW_RANGE = "窗口范围是： "
WINDOW_DASHES = "----"
WINDOW_RECORD = "\n通话日志:StationLog("
ELAPSED_BEFORE = "前："
ELAPSED_AFTER = "后："


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: Column | str) -> Column:
    """A value as text, with null written as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def _concat(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def call_report(call_out, call_in, start_ms, end_ms) -> Column:
    """Caller, callee and the call's start and end as UTC clock text; an end that no 64-bit time holds is ``null``."""
    return _concat(CALL_CALLER, text(call_out), CALL_CALLEE, text(call_in),
                   CALL_START, text(format_ms(start_ms)), CALL_END, text(format_ms(end_ms)))


def person_description(person_id, name, sex) -> Column:
    """``id:{id}名字:{name}性别:{sex}`` without separators."""
    return _concat(PERSON_ID, text(person_id), PERSON_NAME, text(name), PERSON_SEX, text(sex))


def address_suffix(matched, address) -> Column:
    """``地址:`` then the address; ``null`` when matched without one, empty when unmatched."""
    return _concat(PERSON_ADDRESS,
                   F.when(_col(matched), text(address)).otherwise(F.lit("")))


def birthday_report(name, birthday_ms) -> Column:
    return _concat(BIRTHDAY_NAME, text(name), BIRTHDAY_DATE, format_ms(birthday_ms, BIRTHDAY_FORMAT))


def login_violation(account) -> Column:
    return _concat(ACCOUNT_PREFIX, text(account), ACCOUNT_SUFFIX)


def timer_alert(fire_ms, key) -> Column:
    return _concat(ALERT_TIME, format_ms(fire_ms), ALERT_KEY, text(key))


def elapsed_label(prefix: str, ms) -> Column:
    return _concat(prefix, format_ms(ms))


def station_log(*fields) -> Column:
    """The fields of a call joined by commas, as ``StationLog(...)`` prints them."""
    return F.concat_ws(",", *[text(f) for f in fields])


def window_report(start_ms, end_ms, *call_fields) -> Column:
    """Window bounds in epoch ms, a newline, then the winning call."""
    return _concat(WINDOW_RANGE, text(start_ms), WINDOW_DASHES, text(end_ms),
                   WINDOW_RECORD, station_log(*call_fields), ")")
