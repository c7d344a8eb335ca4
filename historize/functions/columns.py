"""Scalar column functions.  Every function returns a ``Column`` built from
Spark's own expressions, so it stays inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from historize.specs import OPEN_END

# An annotation runs from the first '(' to the last ')' and takes the blanks
# (spaces or tabs) directly before it; a '(' without a later ')' is no annotation.
ANNOTATION_PATTERN = r"(?s)[ \t]*\(.*\)"

# Identifier type rules, first match wins, on the upper-cased raw value.
IDENTIFIER_RULES = (("NID", "NID"), ("PASS", "PASSPORT"))
IDENTIFIER_OTHER = "OTHER"

# Preference among types when one person, day and value carry several.
IDENTIFIER_PREFERENCE = ("NID", "PASSPORT", "OTHER")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def effective_date(col: Column | str) -> Column:
    """The calendar day of a source date; the time of day is dropped."""
    return F.to_date(_c(col))


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break
    spaces, inner text and case are kept."""
    return F.trim(_c(col), F.lit(" "))


def strip_annotation(col: Column | str) -> Column:
    """Identifier value without its free-text annotation: ``'A95 (Passport)'``
    gives ``'A95'``; text after the last ')' stays; NULL stays NULL."""
    return F.regexp_replace(_c(col), ANNOTATION_PATTERN, "")


def classify_identifier(col: Column | str) -> Column:
    """Identifier type from the whole raw value, ignoring case: containing NID
    gives NID, else containing PASS gives PASSPORT, else (NULL too) OTHER."""
    upper = F.upper(_c(col))
    expr = None
    for needle, label in IDENTIFIER_RULES:
        cond = upper.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(IDENTIFIER_OTHER))


def identifier_rank(col: Column | str) -> Column:
    """Rank of an identifier type, lower is preferred (NID, PASSPORT, OTHER)."""
    c = _c(col)
    expr = None
    for i, label in enumerate(IDENTIFIER_PREFERENCE):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(len(IDENTIFIER_PREFERENCE)))


def status_flag(col: Column | str) -> Column:
    """1 when the upper-cased status equals ACTIVE exactly, else 0 (NULL too)."""
    return F.when(F.upper(_c(col)) == F.lit("ACTIVE"), F.lit(1)).otherwise(F.lit(0))


def close_date(next_start: Column | str) -> Column:
    """The day before the next version starts."""
    return F.date_sub(_c(next_start), 1)


def open_end_date(end: Column | str) -> Column:
    """A missing end becomes the open end 9999-12-31."""
    return F.coalesce(_c(end), F.lit(OPEN_END))


def current_flag(next_start: Column | str) -> Column:
    """1 when no version follows, else 0."""
    return _c(next_start).isNull().cast("int")


def date_key(col: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def changed_null_safe(new: list[Column], old: list[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL, for any column type."""
    parts = [~a.eqNullSafe(b) for a, b in zip(new, old)]
    return reduce(lambda x, y: x | y, parts)


def changed_strict(new: list[Column], old: list[Column]) -> Column:
    """True when any pair differs with both sides non-NULL (SQL ``<>``)."""
    parts = [F.coalesce(a != b, F.lit(False)) for a, b in zip(new, old)]
    return reduce(lambda x, y: x | y, parts)
