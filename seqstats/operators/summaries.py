"""Stored daily summaries that answer questions about any run of days.

A summary holds a sketch of fixed size instead of the rows that it stands for. Sketches merge,
so lines that arrive late are summarised on their own and their summaries stored beside the
others; nothing is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Registers of a sketch of distinct clients, as a power of two. The standard error is 0.8%.
REGISTERS = 14
#: Size of a sketch of response sizes. Its ranks are off by less than 0.3% of all rows in 99 of 100
#: cases. Up to so many sizes are kept as they are.
RANKED = 1000


def page_days(requests: DataFrame) -> DataFrame:
    """One summary per page and day, ``path, day, clients``, from requests with ``path``,
    ``event_time`` and ``host``."""
    return (requests.groupBy("path", F.to_date("event_time").alias("day"))
                    .agg(F.hll_sketch_agg("host", REGISTERS).alias("clients")))


def page_reach(summaries: DataFrame, runs: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct clients of each page in the runs of days that end with each day.

    Adds ``clients_<n>`` for every length in ``runs``. A page has a row for each day in whose
    longest run it was requested, up to the last day of all summaries. All summaries of a page
    meet in one task: one of bounded size for each day, however many clients it has.
    """
    merged = summaries.groupBy("path", "day").agg(F.hll_union_agg("clients").alias("clients"))
    last = summaries.agg(F.max("day")).head()[0]
    by_day = Window.partitionBy("path").orderBy("day")
    # The days until the page's next summary get rows of their own, without a sketch.
    until = F.least(F.date_add("day", max(runs) - 1), F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    days = (merged.withColumn("until", until)
                  .select("path", "clients", F.posexplode(F.sequence("day", "until")).alias("k", "day"))
                  .select("path", "day", F.when(F.col("k") == 0, F.col("clients")).alias("clients"),
                          F.unix_date("day").alias("number")))
    run = lambda n: Window.partitionBy("path").orderBy("number").rangeBetween(1 - n, 0)
    reach = lambda n: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients").over(run(n))), F.lit(0))
    return days.select("path", "day", *[reach(n).alias(f"clients_{n}") for n in runs])


def size_days(entries: DataFrame) -> DataFrame:
    """One summary per host and day of arrival, ``host, day, sizes``, from entries with ``host``,
    ``received_at`` and ``size``."""
    return (entries.groupBy("host", F.to_date("received_at").alias("day"))
                   .agg(F.kll_sketch_agg_bigint("size", F.lit(RANKED)).alias("sizes")))


def size_percentiles(summaries: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Per host, the number of its sizes and a percentile for each of the named ``shares``. Every
    percentile is one of the host's own sizes."""
    merged = summaries.groupBy("host").agg(F.kll_merge_agg_bigint("sizes", F.lit(RANKED)).alias("sizes"))
    return merged.select("host", F.kll_sketch_get_n_bigint("sizes").alias("n"),
                         *[F.kll_sketch_get_quantile_bigint("sizes", F.lit(p)).alias(name) for name, p in shares.items()])
