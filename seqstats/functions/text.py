"""Splitting lines into words and item sequences.

Both splitters follow the rules of a classic Java ``String.split``: trailing empty
tokens are dropped and leading ones are kept, so an empty line is one empty token and a
line of only separators has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters: the non-Unicode "\w" class. Accented letters, CJK, emoji,
# apostrophes and carriage returns all separate words.
WORD_PATTERN = "[A-Za-z0-9_]+"
WORD_START_PATTERN = "^[A-Za-z0-9_]"



def empty_strings() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str) -> Column:
    """The words of a line: maximal runs of ASCII word characters, in order.

    No empty words; case is kept. Used where words are co-occurrence items.
    """
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def word_tokens(line: Column | str) -> Column:
    """Tokens of a line as a split on runs of non-word characters produces them.

    An empty line gives ``[""]``; a non-empty line without word characters gives
    ``[]``; a line that starts with a separator gets one leading ``""``; otherwise the
    words in order.
    """
    line = _col(line)
    found = words(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(F.size(found) == 0, empty_strings())
            .when(~line.rlike(WORD_START_PATTERN), F.concat(F.array(F.lit("")), found))
            .otherwise(found))


def split_items(line: Column | str) -> Column:
    """Item sequence of a line: trailing spaces removed, then split at every space.

    Doubled or leading spaces give empty-string items, an empty line gives ``[""]``
    and a line of only spaces gives ``[]``. Tabs stay inside items.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", empty_strings())
            .otherwise(F.split(trimmed, " ", -1)))
