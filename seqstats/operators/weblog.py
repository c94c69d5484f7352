"""Access-log operators: deduplication, field extraction, validation and keyed means.

Every aggregation here is a built-in aggregate, so Spark combines partial results in
each task before the shuffle: a host that writes a tenth of all lines sends one
partial row per task, not a tenth of the data, to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqstats.functions.logs import (event_time, first_fault, host_of, log_fields,
                                     parse_line, request_path, size_class, size_text_of, size_value)


def dedup_entries(df: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """Keep one row per delivered entry id.

    A redelivered copy repeats the whole row, so the distinct rows of the selected
    columns (which must include ``id_col``) are exactly the entries. Grouping by all
    columns keeps the plan a hash aggregate with a partial step before the shuffle;
    keeping one row per id with ``first`` of string columns would plan a sort-based
    aggregate that sorts every line.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} must be among the columns to deduplicate")
    return df.distinct()


def extract_log_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``host`` (first field) and ``size_text`` (last field) of each line.

    The line is split at single spaces after trailing spaces are removed. An empty line
    gives two empty strings and a line of only spaces gives two nulls.
    """
    fields = log_fields(F.col(line))
    return (df.withColumn("_fields", fields)
              .withColumn("host", host_of(F.col("_fields")))
              .withColumn("size_text", size_text_of(F.col("_fields")))
              .drop("_fields"))


def keep_integer_rows(df: DataFrame, col: str = "size_text", out: str = "size") -> DataFrame:
    """Keep rows whose ``col`` is an optional sign and ASCII digits fitting 64 bits,
    with the value as a bigint in ``out``; drop all other rows."""
    return df.withColumn(out, size_value(F.col(col))).filter(F.col(out).isNotNull())


def counted_entries(weblog: DataFrame, keep: list[str] | None = None,
                    with_time: bool = False) -> DataFrame:
    """Entries with a usable size, each once: ``entry_id``, ``keep`` columns, host, size.

    The fields are extracted first, so the shuffle that removes redelivered copies moves
    them and not whole lines. ``with_time`` adds the request's ``event_time``. Lines of
    plain log files, which have no ``entry_id``, are all counted.
    """
    fields = extract_log_fields(weblog).transform(keep_integer_rows)
    columns = [*(keep or []), "host", "size"]
    if with_time:
        fields = with_event_time(fields)
        columns.append("event_time")
    if "entry_id" not in weblog.columns:
        return fields.select(*columns)
    return dedup_entries(fields.select("entry_id", *columns))


def average_by_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: ``n`` and exact ``mean`` = sum / count as a double.

    Sums are decimals, so values near the 64-bit limit do not overflow.
    """
    return (df.groupBy(*keys)
              .agg(F.count(value).alias("n"),
                   F.sum(F.col(value).cast("decimal(20,0)")).alias("total"))
              .select(*keys, "n", (F.col("total").cast("double") / F.col("n")).alias("mean")))


def partial_averages(df: DataFrame, keys: list[str], value: str,
                     batch: Column | str) -> DataFrame:
    """Per batch and key: ``total`` and ``n``, the mergeable summary of a mean."""
    batch = F.col(batch) if isinstance(batch, str) else batch
    return (df.groupBy(batch.alias("batch"), *keys)
              .agg(F.sum(value).alias("total"), F.count(value).alias("n")))


def merge_averages(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``(total, n)`` summaries into the exact mean: sums first, one division
    last, never a mean of means. Keys whose counts sum to 0 have no row."""
    return (partials.groupBy(*keys)
                    .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                    .filter(F.col("n") > 0)
                    .select(*keys, "total", "n",
                            (F.col("total").cast("double") / F.col("n")).alias("mean")))


def population_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: ``n``, ``mean`` and population deviation (divisor n).

    ``stddev_pop`` merges central moments, so it stays accurate when the mean is large
    against the spread (sum-of-squares formulas cancel catastrophically there).
    """
    x = F.col(value).cast("double")
    return df.groupBy(*keys).agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                                 F.stddev_pop(x).alias("std"))


def sample_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: ``n``, ``mean`` and sample deviation (divisor n - 1), 0 for one row."""
    x = F.col(value).cast("double")
    return df.groupBy(*keys).agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                                 F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("std"))


def size_validation_counts(entries: DataFrame) -> DataFrame:
    """Per host (null included): entries with a usable size, a dash, or anything else."""
    cls = size_class(F.col("size_text"))
    return (entries.groupBy("host")
                   .agg(F.count_if(cls == "valid").alias("n_valid"),
                        F.count_if(cls == "dash").alias("n_dash"),
                        F.count_if(cls == "other").alias("n_other")))


def with_event_time(df: DataFrame, line: str = "line", out: str = "event_time") -> DataFrame:
    """Add the line's request time in UTC (null when absent or not a real date)."""
    return df.withColumn(out, event_time(F.col(line)))


def with_request_path(df: DataFrame, line: str = "line", out: str = "path") -> DataFrame:
    """Add the path of the line's quoted request (null when there is none)."""
    return df.withColumn(out, request_path(F.col(line)))


PARSED_COLUMNS = ["entry_id", "server", "received_at", "host", "event_time", "method",
                  "path", "status", "bytes", "referer", "agent"]


def classify_lines(entries: DataFrame) -> DataFrame:
    """Parse each entry against the full access-log grammar.

    Adds the parsed fields and ``reason``: null for a well-formed line, otherwise its first
    part that is missing or wrong. Every entry gets exactly one outcome.
    """
    parsed = entries.withColumn("_p", parse_line(F.col("line")))
    p = F.col("_p")
    malformed = p.isNull() | p["event_time"].isNull() | (p["has_size"] & p["bytes"].isNull())
    reason = F.when(malformed, first_fault("line"))
    return parsed.select(
        "entry_id", "server", "received_at", "line",
        *[p[c].alias(c) for c in ["host", "event_time", "method", "path", "status",
                                   "bytes", "referer", "agent"]],
        reason.alias("reason"))


def well_formed(lines: DataFrame, *columns: str) -> DataFrame:
    """Well-formed entries, each once: ``entry_id`` and the parsed ``columns``.

    Lines are parsed before copies are removed, so the shuffle moves only these columns.
    """
    parsed = classify_lines(lines).filter(F.col("reason").isNull())
    return dedup_entries(parsed.select("entry_id", *columns))


def usage_subtotals(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Requests, distinct hosts and bytes for every choice of ``keys``; a null key means all values.

    Requests are summed per keys and host first, so what is repeated for the subtotals are these
    sums. Hosts are told apart by a shuffle on keys and host, which spreads every subtotal,
    also the grand total, over all tasks.
    """
    size = F.coalesce("bytes", F.lit(0)).cast("decimal(20,0)")
    sums = requests.groupBy(*keys, "host").agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("bytes"))
    return (sums.cube(*keys)
                .agg(F.sum("requests").alias("requests"), F.count_distinct("host").alias("clients"),
                     F.sum("bytes").cast("decimal(38,0)").alias("bytes")))
