"""Word tokens and word counts over lines of prose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.functions.text import word_tokens


def tokenize_words(df: DataFrame, text: str = "line", keep: list[str] | None = None,
                   with_pos: bool = True) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based) and ``word``.

    Tokens are maximal runs of ASCII word characters, plus the empty word for an
    empty line or a line that starts with a separator (see
    :func:`seqstats.functions.text.word_tokens`).
    """
    keep = keep or []
    if with_pos:
        return (df.select(*keep, F.posexplode(word_tokens(F.col(text))).alias("p", "word"))
                  .select(*keep, (F.col("p") + 1).alias("pos"), "word"))
    return df.select(*keep, F.explode(word_tokens(F.col(text))).alias("word"))


def word_count(df: DataFrame, text: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Occurrences of each word (per ``keys`` when given): columns keys, word, n.

    Tokens are counted by a partial aggregate inside each task before the shuffle, so
    frequent words cost one row per task.
    """
    keys = keys or []
    return (tokenize_words(df, text, keep=keys, with_pos=False)
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n")))
