"""Column expressions for quarterly meter readings exported as CSV lines.

A line is ``"row label",time,value``. Quote marks are ordinary characters, so the first
field of a header is ``""`` (two quote marks). ``time`` is a fractional year whose
fraction names the quarter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First field of a header row, as written by the exporter.
HEADER_FIRST_FIELD = '""'

# Quarter labels by the fraction of the year, compared in 32-bit float arithmetic.
QUARTER_FRACTIONS = [(0.0, "Q1"), (0.25, "Q2"), (0.5, "Q3"), (0.75, "Q4")]
UNMATCHED_QUARTER = "NaN"


def csv_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a delimited line, each with leading and trailing spaces removed."""
    line = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(line, _regex_literal(sep), -1), lambda f: F.trim(f))


def first_field(line: Column | str, sep: str = ",") -> Column:
    """Text before the first separator, trimmed of spaces."""
    line = F.col(line) if isinstance(line, str) else line
    return F.trim(F.substring_index(line, sep, 1))


def quarter_label(time: Column) -> Column:
    """``Q1``..``Q4`` when ``time % 1`` as a 32-bit float is exactly 0, .25, .5 or .75;
    the text ``NaN`` otherwise (including a missing time)."""
    frac = time.cast("float") % F.lit(1.0).cast("float")
    expr = None
    for value, label in QUARTER_FRACTIONS:
        cond = frac == F.lit(value).cast("float")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNMATCHED_QUARTER))


def strict_double(text: Column, what: str = "value") -> Column:
    """The text as a double; fails the job on text that is not a number.

    Explicit rather than relying on the session's ANSI setting, so the job fails the
    same way in every session.
    """
    parsed = text.try_cast("double")
    return F.when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a number in the {what} field: "),
                                         F.coalesce(text, F.lit("<missing>"))))
                  .cast("double")).otherwise(parsed)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
