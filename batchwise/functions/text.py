"""Column expressions for cutting raw text lines.

The tokenizer follows the rules of Java's ``String.split(" ")``:

* a line is cut at every single space, so doubled or leading spaces give empty tokens;
* trailing empty tokens are dropped, so trailing spaces give no token and a line of spaces none;
* an empty line gives one empty token.

Spark's ``split`` keeps trailing empty tokens, so the line's trailing spaces are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_FIELD = r"^ *-?[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line) -> Column:
    """Array of the tokens of ``line`` cut at single spaces, with Java's trailing-empty rule."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def drop_one_cr(line) -> Column:
    """``line`` without one trailing carriage return, if it has one."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def request_fields(line) -> Column:
    """Fields of a ``date page`` request line: one trailing CR and trailing spaces dropped,
    then cut at single spaces with Java's trailing-empty rule."""
    return space_tokens(drop_one_cr(line))


def tab_fields(line) -> Column:
    """Fields of a tab-separated log line: one trailing CR and all trailing tabs dropped."""
    cleaned = F.regexp_replace(drop_one_cr(line), r"\t+\z", "")
    return F.split(cleaned, "\t", -1)


def integer_field(field) -> Column:
    """The field as BIGINT when it is a decimal integer (optional minus, surrounding spaces
    allowed), else null. Values outside the 64-bit range are null too."""
    field = _col(field)
    return F.when(field.rlike(INTEGER_FIELD), F.trim(field).try_cast("bigint"))


def split_last(value, sep: str) -> tuple[Column, Column]:
    """(head, tail) of ``value`` around the last occurrence of ``sep``; both null without it.

    ``substring_index`` with a negative count scans for the last separator without a regex."""
    value = _col(value)
    found = F.locate(sep, value) > 0
    tail = F.substring_index(value, sep, -1)
    head = value.substr(F.lit(1), F.length(value) - F.length(tail) - F.lit(len(sep)))
    return F.when(found, head), F.when(found, tail)
