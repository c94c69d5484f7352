"""Quarterly readings: header removal, quarter labels, observations and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.functions.series import (HEADER_FIRST_FIELD, UNMATCHED_QUARTER, csv_fields,
                                       first_field, quarter_label, strict_double)


def drop_header_rows(df: DataFrame, line: str = "line",
                     header_value: str = HEADER_FIRST_FIELD) -> DataFrame:
    """Drop every row whose first field (trimmed) equals the header's first field,
    wherever it repeats, keeping all other rows unchanged."""
    return df.filter(~first_field(F.col(line)).eqNullSafe(F.lit(header_value)))


def label_quarters(df: DataFrame, time: str = "time", out: str = "quarter") -> DataFrame:
    """Add ``out``: Q1..Q4 from the fraction of a 32-bit float year, else ``NaN``."""
    return df.withColumn(out, quarter_label(F.col(time)))


def parse_readings(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-header CSV lines as typed readings: ``keep``, row_label, time (float),
    quarter, value (double).

    A value that is not a number fails the job, also where the values themselves are not
    needed or the row would not be sampled: the filter makes Spark evaluate every one. A
    time that is not a number gets the quarter ``NaN``.
    """
    keep = keep or []
    fields = csv_fields(F.col(line))
    return (drop_header_rows(df, line)
            .withColumn("_f", fields)
            .select(*keep,
                    F.try_element_at(F.col("_f"), F.lit(1)).alias("row_label"),
                    F.try_element_at(F.col("_f"), F.lit(2)).try_cast("float").alias("time"),
                    strict_double(F.try_element_at(F.col("_f"), F.lit(3))).alias("value"))
            .filter(F.col("value").isNotNull())
            .transform(label_quarters))


def to_observations(df: DataFrame, key: str = "quarter", value: str = "value",
                    keep: list[str] | None = None) -> DataFrame:
    """Project one category and one numeric measure (as a double)."""
    keep = keep or []
    return df.select(*keep, F.col(key), F.col(value).cast("double").alias(value))


def group_moments(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per key: ``n``, ``total`` and ``total_sq``, the mergeable moments."""
    x = F.col(value).cast("double")
    return df.groupBy(*keys).agg(F.count(x).alias("n"), F.sum(x).alias("total"),
                                 F.sum(x * x).alias("total_sq"))


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct key values present."""
    return df.select(*keys).distinct()


def order_by_key(df: DataFrame, keys: list[str], within_partitions: bool = False) -> DataFrame:
    """Ascending order on the keys (UTF-8 byte order for strings).

    A global order range-partitions the rows by key; ``within_partitions`` only sorts
    each partition, which is what a multi-file sink needs.
    """
    if within_partitions:
        return df.sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def quarterly_means(readings: DataFrame) -> DataFrame:
    """Mean reading per file, year and quarter; times between quarters are left out."""
    return (readings.filter(F.col("quarter") != UNMATCHED_QUARTER)
                    .groupBy("file_name", F.col("time").try_cast("int").alias("year"), "quarter")
                    .agg(F.avg("value").alias("mean")))


def forecast(means: DataFrame, decay: float = 0.7) -> DataFrame:
    """The last four quarters of each file and the four after them, forecast from quarterly
    ``means``: ``file_name, year, quarter, forecast, actual``.

    A forecast is the mean of the earlier readings of the same quarter of the year, each weighing
    ``decay`` times as much as one a year younger; where there are none, of all earlier readings.
    It averages out chance, but follows a steady trend only with a delay of some years.
    The last four quarters are forecast from what came before all of them, so that they test the
    method; a file without anything earlier has no rows for them. Infinite readings and NaN are not
    learned from.
    """
    quarters = means.select("file_name", (F.col("year").cast("bigint") * 4 + F.substring("quarter", 2, 1).cast("int") - 1).alias("at"), "mean")
    last = F.max("at").over(Window.partitionBy("file_name"))
    each = (quarters.withColumn("last", last)
                    .select("*", F.explode(F.sequence(F.col("last") - 3, F.col("last") + 4)).alias("target")))
    known = F.col("at") <= F.when(F.col("target") > F.col("last"), F.col("last")).otherwise(F.col("last") - 4)
    usable = known & (F.abs("mean") < float("inf"))
    same = usable & (F.pmod(F.col("target") - F.col("at"), F.lit(4)) == 0)
    # Bounded, so that no weight becomes zero.
    weight = F.pow(F.lit(decay), F.least((F.col("target") - F.col("at")) / 4, F.lit(1000.0)))
    mean_of = lambda rows: F.sum(F.when(rows, weight * F.col("mean"))) / F.sum(F.when(rows, weight))
    return (each.groupBy("file_name", "target")
                .agg(F.coalesce(mean_of(same), mean_of(usable)).alias("forecast"),
                     F.max(F.when(F.col("at") == F.col("target"), F.col("mean"))).alias("actual"))
                .filter(F.col("forecast").isNotNull())
                .select("file_name", F.floor(F.col("target") / 4).cast("int").alias("year"),
                        F.concat(F.lit("Q"), F.pmod("target", F.lit(4)) + 1).alias("quarter"), "forecast", "actual"))


def level_breaks(means: DataFrame) -> DataFrame:
    """The clearest change of level in each file's quarterly ``means``.

    The mean of each quarter of the year is taken off first, so seasons are no change. Two running
    sums then give, for every place to cut, the share of the squared deviations that two levels
    explain and one does not (``gain``). The cut with the highest gain is kept, the earliest of
    equal ones. All readings of one file meet in one task; there are four a year.
    """
    file = Window.partitionBy("file_name")
    in_time = file.orderBy("year", "quarter")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    season = F.avg("mean").over(Window.partitionBy("file_name", "quarter"))
    x = F.col("x")
    cuts = (means.withColumn("x", F.col("mean") - season)
                 .withColumn("flat", F.max(F.abs(x)).over(file) <= 1e-12 * F.max(F.abs("mean")).over(file))
                 .withColumn("n", F.count(x).over(file)).withColumn("total", F.sum(x).over(file))
                 .withColumn("squares", F.sum(x * x).over(file))
                 .withColumn("n_before", F.count(x).over(earlier)).withColumn("before", F.sum(x).over(earlier))
                 .filter((F.col("n_before") > 0) & ~F.col("flat")))
    before = F.col("before") / F.col("n_before")
    after = (F.col("total") - F.col("before")) / (F.col("n") - F.col("n_before"))
    mean = F.col("total") / F.col("n")
    explained = F.col("n_before") * (before - mean) ** 2 + (F.col("n") - F.col("n_before")) * (after - mean) ** 2
    gain = explained / (F.col("squares") - F.col("n") * mean ** 2)
    found = cuts.select("file_name", "year", "quarter", before.alias("level_before"), after.alias("level_after"), gain.alias("gain"))
    best = file.orderBy(F.round("gain", 9).desc(), "year", "quarter")
    return found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1).drop("_rank")
