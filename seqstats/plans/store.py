"""Writing and re-reading intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Used where one result feeds several outputs (a table and a text report), so it is
    computed once, and to cut long lineage: a lost executor then costs a re-read of the
    written table, not a recomputation of the whole plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
