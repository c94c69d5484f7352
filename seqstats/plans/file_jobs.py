"""Jobs that start from a folder of plain text files instead of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.operators import sampling, series, weblog
from seqstats.sources.kvtext import write_kv_text
from seqstats.sources.text import read_lines


def host_means_of_log_files(spark: SparkSession, log_dir: str, out_dir: str,
                            mode: str = "errorifexists") -> DataFrame:
    """Mean response size per client host over every access-log file of ``log_dir``.

    Writes ``host<TAB>mean`` lines, sorted by host within each file, to ``out_dir`` and
    returns them as (host, mean). Plain files carry no entry ids, so equal lines all count.
    """
    entries = weblog.counted_entries(read_lines(spark, log_dir))
    write_kv_text(weblog.average_by_key(entries, ["host"], "size"), out_dir, "host", "mean", mode=mode)
    # A host may itself hold tabs; the mean follows the last one.
    return read_lines(spark, out_dir).select(
        F.regexp_extract("line", r"(?s)^(.*)\t", 1).alias("host"),
        F.substring_index("line", "\t", -1).cast("double").alias("mean"))


def quarterly_estimates_of_files(spark: SparkSession, csv_dir: str, seed: int = 42) -> DataFrame:
    """Mean and population deviation per quarter over every CSV export of ``csv_dir``,
    beside their bootstrap estimates, ordered by quarter.

    Lines are told apart by their place in the files, so equal lines are sampled
    independently and a seed fixes the result for the same files.
    """
    lines = read_lines(spark, csv_dir).withColumn("line_id", F.monotonically_increasing_id())
    readings = series.parse_readings(lines, keep=["line_id"])
    stats = weblog.population_stats(readings, ["quarter"], "value").select("quarter", "mean", "std")
    estimates = sampling.bootstrap_stats(readings, ["quarter"], "value", ["line_id"], seed=seed)
    return (stats.join(estimates.select("quarter", F.col("mean").alias("boot_mean"),
                                        F.col("std").alias("boot_std")), "quarter", "left")
                 .orderBy("quarter"))
