"""The raw input tables, read from Parquet with the schemas the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "weblog_lines": "entry_id bigint, server string, received_at timestamp_ntz, line string",
    "prose_lines": "line_id bigint, doc_name string, line_no int, line string",
    "item_lines": "record_id bigint, source string, line string",
    "series_lines": "line_id bigint, file_name string, line_no int, line string",
    "size_summaries": ("summary_id bigint, collector string, window_start timestamp_ntz, "
                       "host string, bytes_total bigint, requests bigint"),
    "visit_lines": "entry_id bigint, server string, received_at timestamp_ntz, line string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet`` with its declared schema.

    Only the columns a job later selects are read: the schema is a projection, and
    Catalyst prunes further and pushes filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def weblog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weblog_lines")


def prose_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prose_lines")


def item_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_lines")


def series_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_lines")


def size_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "size_summaries")


def visit_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visit_lines")
