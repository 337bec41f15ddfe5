"""Splitting delimited lines and validating numeric fields.

Feeds are split the way ``java.lang.String.split`` splits on a literal
delimiter: every delimiter separates two fields, trailing empty fields are
dropped, leading and interior empty fields are kept, an empty line is one
empty field and a line made only of delimiters has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters at or below U+0020 are stripped around numbers before parsing.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

_INT_TYPES = {64: "bigint", 32: "int"}


_REGEX_META = set(".$|()[]{}^?*+\\")


def _quoted(delimiter: str) -> str:
    return r"\Q" + delimiter + r"\E"


def _split_pattern(delimiter: str) -> str:
    # A single ordinary character takes the JDK's split fast path (no regex).
    if len(delimiter) == 1 and delimiter not in _REGEX_META:
        return delimiter
    return _quoted(delimiter)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(line: Column | str, delimiter: str) -> Column:
    """``line`` without its trailing run of ``delimiter``."""
    if len(delimiter) == 1:
        return F.rtrim(_col(line), F.lit(delimiter))
    # \z is the absolute end of input; $ would also match before a final \r.
    return F.regexp_replace(_col(line), _quoted(delimiter) + r"+\z", "")


def split_stripped(line: Column | str, stripped: Column | str, delimiter: str) -> Column:
    """The fields of ``line`` given ``stripped = strip_trailing(line, delimiter)``.

    Jobs that project ``stripped`` as its own column first compute the
    regular expression once per line.
    """
    line, stripped = _col(line), _col(stripped)
    return (F.when(line == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, _split_pattern(delimiter), -1)))


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split ``line`` on each ``delimiter``, dropping trailing empty fields."""
    return split_stripped(line, strip_trailing(line, delimiter), delimiter)


def with_fields(lines: DataFrame, fields: Column, name: str = "_fields") -> DataFrame:
    """Add the split line as a column that is computed once per row.

    Filters are not pushed below ``inline``, so they read the column and do not
    repeat the expression behind it.
    """
    return lines.select("*", F.inline(F.array(F.struct(fields.alias(name)))))


def field(fields: Column | str, position: int) -> Column:
    """1-based field of a split line; null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def strip_controls(text: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends (Java ``trim``)."""
    return F.regexp_replace(_col(text), _CONTROL_EDGES, "")


def parse_integer(text: Column | str, bits: int = 64) -> Column:
    """Parse an optional sign and ASCII digits that fit ``bits``; null otherwise.

    Surrounding characters at or below U+0020 are ignored. Decimals, exponents,
    empty text and values out of range give null.
    """
    stripped = strip_controls(text)
    return F.when(stripped.rlike(_SIGNED_DIGITS), stripped.try_cast(_INT_TYPES[bits]))
