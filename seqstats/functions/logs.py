"""Column expressions for raw web access-log lines.

A line reads ``host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path PROTO" status
size``, optionally followed by ``"referer" "agent"`` (combined format). The simple
fields (host, size) are taken positionally after splitting at single spaces; the full
grammar is checked only by :func:`parse_line`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqstats.functions.arrays import let
from seqstats.functions.text import split_items

# English month abbreviations as they appear in access-log times, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A size field: optional sign, ASCII digits and nothing else.
SIZE_PATTERN = r"^[+-]?[0-9]+\z"

# The bracketed request time with its zone offset.
TIME_PATTERN = (r"\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})"
                r" ([+-])([0-9]{2})([0-9]{2})\]")

# A quoted request "METHOD path PROTOCOL": the path is the text between the first and
# the last space inside the quotes and may itself hold spaces.
REQUEST_PATTERN = r"\"([^ \"]+) ([^\"]*) ([^ \"]+)\""

# A whole well-formed line (after trailing spaces are removed). Fields are separated
# by one or more spaces; referer and agent are optional.
LINE_PATTERN = (r"^([^ ]+) +([^ ]+) +([^ ]+) +" + TIME_PATTERN + r" +" + REQUEST_PATTERN
                + r" +([0-9]{3}) +([0-9]+|-)( +\"([^\"]*)\" +\"([^\"]*)\")?\z")

# Groups of LINE_PATTERN, in order.
LINE_GROUPS = ["host", "ident", "user", "dd", "mon", "yyyy", "hh", "mi", "ss", "zsign",
               "zh", "zm", "method", "path", "protocol", "status", "size", "tail",
               "referer", "agent"]

# The parts of a well-formed line in order, up to the optional referer and agent.
LINE_PARTS = [("host", "[^ ]+"), ("ident", " +[^ ]+"), ("user", " +[^ ]+"),
              ("time", " +" + TIME_PATTERN), ("request", " +" + REQUEST_PATTERN),
              ("status", " +[0-9]{3}"), ("size", " +([0-9]+|-)")]

# The fourth part of a line, if it stands in brackets.
BRACKETED_PATTERN = r"^[^ ]+ +[^ ]+ +[^ ]+ +(\[[^\]]*\])"

_SEP = "\u001f"


def log_fields(line: Column | str) -> Column:
    """The line split at single spaces after trailing spaces are removed."""
    return split_items(line)


def host_of(fields: Column) -> Column:
    """First field, or null for a line of only spaces."""
    return F.try_element_at(fields, F.lit(1))


def size_text_of(fields: Column) -> Column:
    """Last field, or null for a line of only spaces."""
    return F.try_element_at(fields, F.lit(-1))


def size_value(size_text: Column) -> Column:
    """The size as a 64-bit integer when the text is an optional sign and ASCII digits
    that fit in 64 bits; null otherwise (``-``, ``1.5``, a trailing tab, ...)."""
    return F.when(size_text.rlike(SIZE_PATTERN), size_text.try_cast("bigint"))


def size_class(size_text: Column) -> Column:
    """``valid``, ``dash`` or ``other`` for a size field."""
    return (F.when(size_value(size_text).isNotNull(), F.lit("valid"))
            .when(size_text == "-", F.lit("dash"))
            .otherwise(F.lit("other")))


def _utc_time(dd: Column, mon: Column, yyyy: Column, hh: Column, mi: Column, ss: Column,
              zsign: Column, zh: Column, zm: Column) -> Column:
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon).cast("int")
    local = F.try_make_timestamp_ntz(
        yyyy.try_cast("int"), F.nullif(month, F.lit(0)), dd.try_cast("int"),
        hh.try_cast("int"), mi.try_cast("int"), ss.try_cast("int"))
    offset = (zh.try_cast("int") * 60 + zm.try_cast("int"))
    offset = F.when(zsign == "-", -offset).otherwise(offset)
    return F.timestamp_add("MINUTE", -offset, local)


def event_time(line: Column | str) -> Column:
    """The line's bracketed request time converted to UTC (timestamp without zone).

    Null when the line holds no such time or it names no real date.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = [F.regexp_extract(line, TIME_PATTERN, k) for k in range(1, 10)]
    return F.when(line.rlike(TIME_PATTERN), _utc_time(*parts))


def request_path(line: Column | str) -> Column:
    """Path of the first quoted ``METHOD path PROTOCOL`` request, or null."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.rlike(REQUEST_PATTERN), F.regexp_extract(line, REQUEST_PATTERN, 2))


def first_fault(line: Column | str) -> Column:
    """Name of the first part of a malformed line that is missing or wrong.

    ``empty`` for a line of nothing but spaces, ``rest`` when only what follows the size is
    wrong. A part must end at a space, so a tab belongs to the part it touches.
    """
    text = F.rtrim(F.col(line) if isinstance(line, str) else line)
    fault, pattern = F.when(text == "", F.lit("empty")), "^"
    for name, part in LINE_PARTS:
        pattern += part
        wrong = ~text.rlike(pattern + r"(?= |\z)")
        if name == "time":
            wrong |= event_time(F.regexp_extract(text, BRACKETED_PATTERN, 1)).isNull()
        if name == "size":
            size = F.regexp_extract(text, pattern, re.compile(pattern).groups)
            wrong |= (size != "-") & size.try_cast("bigint").isNull()
        fault = fault.when(wrong, F.lit(name))
    return fault.otherwise(F.lit("rest"))


def parse_line(line: Column | str) -> Column:
    """Struct of the grammar's fields, or null when the line is not well formed.

    The trailing spaces of the line are removed first. The full pattern runs once to
    test the line and once to lay out all groups, separated by a control character,
    rather than once per group; a line that already holds that character (none do in
    practice) falls back to one extraction per group, so the result is the same.
    """
    line = F.col(line) if isinstance(line, str) else line
    text = F.rtrim(line)
    packed = F.split(F.regexp_replace(text, LINE_PATTERN,
                                      _SEP.join(f"${k}" for k in range(1, len(LINE_GROUPS) + 1))),
                     _SEP, -1)
    one_by_one = F.array(*[F.regexp_extract(text, LINE_PATTERN, k)
                           for k in range(1, len(LINE_GROUPS) + 1)])
    groups = F.when(F.instr(text, _SEP) > 0, one_by_one).otherwise(packed)

    def build(g: Column) -> Column:
        part = {name: F.element_at(g, k + 1) for k, name in enumerate(LINE_GROUPS)}
        ts = _utc_time(part["dd"], part["mon"], part["yyyy"], part["hh"], part["mi"],
                       part["ss"], part["zsign"], part["zh"], part["zm"])
        size = part["size"]
        return F.struct(
            part["host"].alias("host"),
            ts.alias("event_time"),
            part["method"].alias("method"),
            part["path"].alias("path"),
            part["status"].cast("int").alias("status"),
            F.when(size == "-", F.lit(None).cast("bigint"))
             .otherwise(size.try_cast("bigint")).alias("bytes"),
            (size != "-").alias("has_size"),
            F.when(part["tail"] != "", part["referer"]).alias("referer"),
            F.when(part["tail"] != "", part["agent"]).alias("agent"))

    return F.when(text.rlike(LINE_PATTERN), let(groups, build))
