"""Reports that combine the operators: log quality, sessions, reconciliation, trends.

Like the queries, every function takes ``(spark, base_dir)`` and reads
``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqstats.operators import cooccurrence as co
from seqstats.operators import frequent, sampling, series, summaries, visits, weblog, words
from seqstats.operators.asof import latest_earlier
from seqstats.operators.suggestions import next_items
from seqstats.plans.queries import FRACTION, REPLICATES, SEED, page_visits
from seqstats.plans.store import materialize
from seqstats.session import new_work_dir
from seqstats.sources import tables

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PER_QUARTER = 100


def _requests(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Well-formed entries of the access log, each once."""
    return weblog.well_formed(tables.weblog_lines(spark, base_dir), *columns)


def log_quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed log entries per edge server, arrival day and first faulty part."""
    rejected = (weblog.classify_lines(tables.weblog_lines(spark, base_dir))
                .filter(F.col("reason").isNotNull())
                .select("entry_id", "server", F.to_date("received_at").alias("day"), "reason"))
    return (weblog.dedup_entries(rejected).groupBy("server", "day", "reason")
                  .agg(F.count(F.lit(1)).alias("n")))


def client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's visits, separated by more than 30 idle minutes."""
    return visits.client_sessions(_requests(spark, base_dir, "host", "event_time", "path", "bytes"))


def session_length_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, mean requests and median length of the second site's sessions per day and server."""
    return visits.session_lengths(weblog.well_formed(tables.visit_lines(spark, base_dir),
                                                     "host", "event_time", "server", "bytes"))


def log_summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per client host and day, in the log and in the summaries."""
    exact = lambda column: F.sum(F.col(column).cast("decimal(20,0)")).cast("decimal(38,0)")
    logged = (_requests(spark, base_dir, "host", "event_time", "bytes")
              .filter(F.col("bytes").isNotNull())
              .groupBy("host", F.to_date("event_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("log_requests"), exact("bytes").alias("log_bytes")))
    columns = ["summary_id", "host", "window_start", "requests", "bytes_total"]
    summed = (weblog.dedup_entries(tables.size_summaries(spark, base_dir).select(*columns)
                                   .filter(F.col("host").isNotNull()), "summary_id")
              .groupBy("host", F.to_date("window_start").alias("day"))
              .agg(F.sum("requests").alias("summary_requests"),
                   exact("bytes_total").alias("summary_bytes")))
    difference = F.coalesce("log_bytes", F.lit(0)) - F.coalesce("summary_bytes", F.lit(0))
    return (logged.join(summed, ["host", "day"], "full")
                  .withColumn("difference", difference.cast("decimal(38,0)")))


def host_bytes_bootstrap_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% bootstrap percentile interval of the mean response size per host."""
    entries = weblog.counted_entries(tables.weblog_lines(spark, base_dir))
    base = sampling.bernoulli_sample(entries, ["entry_id"], FRACTION, SEED)
    means = sampling.bootstrap_replicates(base, ["host"], "size", ["entry_id"], REPLICATES, SEED)
    return (means.groupBy("host").agg(F.percentile("mean", [0.025, 0.975]).alias("ends"))
                 .select("host", F.col("ends")[0].alias("lower"), F.col("ends")[1].alias("upper")))


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages ranked by where clients' page-to-page transitions lead in the long run."""
    requests = page_visits(spark, base_dir)
    moves = co.pair_frequencies_from_events(requests, ["host", "day"], ["event_time", "entry_id"],
                                            item="path", encode=False)
    return visits.page_importance(requests.select("path").distinct(), moves)


def _quarterly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.series_lines(spark, base_dir)
    return series.quarterly_means(series.parse_readings(lines, keep=["file_name"]))


def quarterly_change_on_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per export file, year and quarter beside that of the year before."""
    means = _quarterly_means(spark, base_dir)
    earlier = Window.partitionBy("file_name", "quarter").orderBy("year")
    previous = F.when(F.lag("year").over(earlier) == F.col("year") - 1, F.lag("mean").over(earlier))
    return (means.withColumn("previous_mean", previous)
                 .withColumn("ratio", F.col("mean") / F.nullif("previous_mean", F.lit(0.0))))


def word_weights_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """How typical each word is of each text file (tf-idf)."""
    lines = tables.prose_lines(spark, base_dir)
    counts = materialize(words.word_count(lines, keys=["doc_name"]).filter(F.col("word") != ""),
                         new_work_dir(spark, "word_weights"))
    n_files = lines.agg(F.count_distinct("doc_name")).head()[0]
    per_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return (counts.join(per_word, "word")
                  .select("doc_name", "word", "n", "files",
                          (F.col("n") * F.ln(F.lit(float(n_files)) / F.col("files"))).alias("weight")))


def page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clients of every page per day, week and four weeks, from stored daily summaries."""
    days = summaries.page_days(_requests(spark, base_dir, "host", "event_time", "path"))
    return summaries.page_reach(materialize(days, new_work_dir(spark, "page_days")))


def host_size_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of the response size per client host, from stored daily summaries."""
    days = summaries.size_days(weblog.counted_entries(tables.weblog_lines(spark, base_dir), keep=["received_at"]))
    return summaries.size_percentiles(materialize(days, new_work_dir(spark, "size_days")), PERCENTILES)


def log_usage_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, clients and bytes by server, day and status, with all subtotals."""
    requests = _requests(spark, base_dir, "server", "event_time", "status", "host", "bytes")
    return weblog.usage_subtotals(requests.withColumn("day", F.to_date("event_time")), ["server", "day", "status"])


def request_size_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request's size beside the latest hourly mean of its host that was known by then."""
    columns = ["summary_id", "host", "window_start", "requests", "bytes_total"]
    total = lambda column: F.sum(F.col(column).cast("decimal(20,0)"))
    hours = (weblog.dedup_entries(tables.size_summaries(spark, base_dir).select(*columns)
                                  .filter(F.col("host").isNotNull()), "summary_id")
             .groupBy("host", "window_start").agg(total("requests").alias("requests"), total("bytes_total").alias("bytes"))
             .filter(F.col("requests") > 0)
             .select("host", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"),
                     (F.col("bytes").cast("double") / F.col("requests").cast("double")).alias("mean_bytes")))
    requests = _requests(spark, base_dir, "host", "event_time", "bytes").filter(F.col("bytes").isNotNull())
    return (latest_earlier(requests, hours, "host", "event_time", "ended_at")
            .select("entry_id", "host", "event_time", "bytes", "state.window_start", "state.mean_bytes")
            .withColumn("ratio", F.col("bytes") / F.nullif("mean_bytes", F.lit(0.0))))


def meter_level_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the level of each meter's readings changed most clearly."""
    return series.level_breaks(_quarterly_means(spark, base_dir))


def meter_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's next four quarters, and its last four as a test of the method."""
    return series.forecast(_quarterly_means(spark, base_dir))


def quarterly_fixed_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A hundred readings of every quarter, drawn at random."""
    readings = series.parse_readings(tables.series_lines(spark, base_dir), keep=["line_id"])
    return sampling.fixed_sample(readings.select("line_id", "quarter", "value"), ["quarter"], PER_QUARTER, ["line_id"], SEED)


def frequent_word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that make up at least a ten-thousandth of all pairs, with their counts."""
    return frequent.frequent_pairs(co.to_word_sequences(tables.prose_lines(spark, base_dir).select("line")))


def frequent_item_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of items that at least 3% of all records, and 20, go through in the same order."""
    return frequent.frequent_sequences(co.to_sequences(tables.item_lines(spark, base_dir).select("line")))


def next_item_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five items most likely to come next in every record."""
    return next_items(co.to_sequences(tables.item_lines(spark, base_dir)).select("record_id", "items"), "record_id")
