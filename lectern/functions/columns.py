"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern import schema as S

# White space removed by ``strip_ws``: ASCII space, tab, line feed, vertical
# tab, form feed, carriage return, the file/group/record/unit separators,
# next line, no-break space, ogham space, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE_CLASS = (
    "[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(
        _col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", ""
    )


def grade_points(c: Column | str) -> Column:
    """Points of an exact letter grade, A=5 down to F=0; null for anything else."""
    expr = None
    for grade, points in S.GRADE_POINTS.items():
        cond = _col(c) == F.lit(grade)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr


def in_set(c: Column | str, values: list[str]) -> Column:
    """Exact, case- and space-sensitive membership; null stays null."""
    return _col(c).isin(values)


def like_pattern(term: str) -> str:
    """A LIKE pattern that matches ``term`` anywhere in a string.

    ``%`` and ``_`` in the term stay wildcards.  A backslash makes the next
    character literal; before an ordinary character it is dropped, since
    Spark only accepts a backslash before ``%``, ``_`` or another backslash.
    A trailing backslash stands for itself.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(c: Column | str, term: str) -> Column:
    """``c`` contains the LIKE pattern ``term`` after lower-casing both."""
    return _col(c).ilike(like_pattern(term))


def utc_date(ts: Column | str, data_type: T.DataType) -> Column:
    """Calendar date of a timestamp in UTC.

    A ``timestamp_ntz`` already holds UTC wall-clock time.  A zoned timestamp is
    converted through micro-seconds since the epoch, so the session time zone
    does not matter.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_date(_col(ts))
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
