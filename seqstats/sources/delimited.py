"""Delimited text: comma-separated lines with trimmed, untyped fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.functions.series import csv_fields


def split_delimited(df: DataFrame, line_col: str, columns: list[str],
                    sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """Split a text column at every separator into the named fields, each trimmed of
    spaces. Quote marks are ordinary characters. A missing field is null; fields past
    the named ones are ignored. No field is parsed."""
    fields = csv_fields(F.col(line_col), sep)
    keep = keep or []
    return df.select(*keep, *[F.try_element_at(fields, F.lit(k + 1)).alias(name)
                              for k, name in enumerate(columns)])


def read_delimited(spark: SparkSession, path: str, columns: list[str],
                   sep: str = ",") -> DataFrame:
    """Read delimited text files with an explicit all-string schema.

    Quoting is off, so quote marks stay in the fields, and surrounding white space is
    trimmed. Header rows are not treated specially; drop them with
    :func:`seqstats.operators.series.drop_header_rows`.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "\u0000").option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true")
            .option("mode", "PERMISSIVE")
            .csv(path))
