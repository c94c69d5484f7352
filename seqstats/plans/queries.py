"""Named queries over the raw tables of one data folder.

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` and
returns a DataFrame. Jobs that must write their result write it under a fresh folder in
the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from seqstats.operators import cooccurrence as co
from seqstats.operators import sampling, series, weblog, words
from seqstats.plans.store import materialize
from seqstats.plans.upsert import UpsertStore
from seqstats.session import new_work_dir
from seqstats.sources import tables
from seqstats.sources.delimited import split_delimited

SEED = 42
FRACTION = 0.25
REPLICATES = 100
TOP_K = 3
# Jobs below write into a fresh folder made by the same call, and replace it.
OWN = "overwrite"


# ---------------------------------------------------------------- access log

def _entries(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return weblog.counted_entries(tables.weblog_lines(spark, base_dir), keep=keep)


def extract_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entry: host (first field) and size text (last field), unparsed."""
    fields = weblog.extract_log_fields(tables.weblog_lines(spark, base_dir))
    return weblog.dedup_entries(fields.select("entry_id", "host", "size_text"))


def keep_integer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose size field is a whole number fitting 64 bits, with that size."""
    return _entries(spark, base_dir)


def host_size_validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: entries with a usable size, a dash, or anything else."""
    fields = weblog.extract_log_fields(tables.weblog_lines(spark, base_dir))
    return weblog.size_validation_counts(
        weblog.dedup_entries(fields.select("entry_id", "host", "size_text")))


def host_mean_bytes_by_server(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean response size per edge server and host."""
    return weblog.average_by_key(_entries(spark, base_dir, keep=["server"]),
                                 ["server", "host"], "size")


def host_daily_mean_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean response size per host and UTC day of the request's own time."""
    entries = weblog.counted_entries(tables.weblog_lines(spark, base_dir), with_time=True)
    daily = (entries.filter(F.col("event_time").isNotNull())
             .withColumn("day", F.to_date("event_time")))
    return weblog.average_by_key(daily, ["host", "day"], "size")


def host_daily_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day (UTC) and host: total bytes and count, mergeable into means."""
    entries = _entries(spark, base_dir, keep=["received_at"])
    return (weblog.partial_averages(entries, ["host"], "size", F.to_date("received_at"))
            .select("host", F.col("batch").alias("day"), "total", "n"))


def host_bytes_population_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and population deviation of response size per host."""
    return weblog.population_stats(_entries(spark, base_dir), ["host"], "size")


def host_bytes_sample_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of response size per host (0 for one entry)."""
    return (weblog.sample_stats(_entries(spark, base_dir), ["host"], "size")
            .select("host", "mean", "std"))


def host_bytes_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap mean and sample deviation of response size per host."""
    return sampling.bootstrap_stats(_entries(spark, base_dir), ["host"], "size", ["entry_id"],
                                    FRACTION, REPLICATES, SEED)


def page_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with a time and a path, each once: host, day, event_time, entry_id, path.

    Written once, as the jobs on page transitions read them several times.
    """
    fields = (weblog.extract_log_fields(tables.weblog_lines(spark, base_dir))
              .transform(weblog.with_event_time)
              .transform(weblog.with_request_path)
              .filter(F.col("event_time").isNotNull() & F.col("path").isNotNull()))
    entries = weblog.dedup_entries(fields.select("host", F.to_date("event_time").alias("day"),
                                                 "event_time", "entry_id", "path"))
    return materialize(entries, new_work_dir(spark, "page_visits"))


def host_path_transition_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency with which a page follows another in a host's daily requests."""
    return co.pair_frequencies_from_events(page_visits(spark, base_dir), ["host", "day"],
                                           ["event_time", "entry_id"], item="path", encode=False)


def host_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and HTTP status of well-formed entries: entries and bytes sent."""
    parsed = weblog.classify_lines(tables.weblog_lines(spark, base_dir)).filter(F.col("reason").isNull())
    return (weblog.dedup_entries(parsed.select("entry_id", "host", "status", "bytes"))
                  .groupBy("host", "status")
                  .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes")))


def size_summaries_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean response size per host from collectors' hourly summaries."""
    columns = ["summary_id", "host", "bytes_total", "requests"]
    summaries = (weblog.dedup_entries(tables.size_summaries(spark, base_dir).select(*columns),
                                      "summary_id")
                 .filter(F.col("host").isNotNull()))
    return weblog.merge_averages(
        summaries.select("host", F.col("bytes_total").alias("total"),
                         F.col("requests").alias("n")), ["host"])


def host_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored per-host byte totals, merged one arrival day at a time."""
    lines = tables.weblog_lines(spark, base_dir).withColumn("day", F.to_date("received_at"))
    store = UpsertStore(spark, new_work_dir(spark, "host_totals"), ["host"], ["total", "n"])
    _merge_in_runs(store, lines, "day", lambda new: weblog.counted_entries(new, keep=["day"]).select(
        "day", "host", F.col("size").alias("total"), F.lit(1).cast("bigint").alias("n")))
    return store.table().select("host", "total", "n",
                                (F.col("total").cast("double") / F.col("n")).alias("mean"))


# ---------------------------------------------------------------- prose

def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence of every prose line."""
    return words.tokenize_words(tables.prose_lines(spark, base_dir), keep=["line_id"])


def word_count_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per text file."""
    return words.word_count(tables.prose_lines(spark, base_dir), keys=["doc_name"])


def word_count_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored word counts, merged one text file at a time."""
    store = UpsertStore(spark, new_work_dir(spark, "word_counts"), ["word"], ["n"])
    _merge_in_runs(store, tables.prose_lines(spark, base_dir), "doc_name",
                   lambda new: words.word_count(new, keys=["doc_name"]))
    return store.table()


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word (runs of ASCII word characters, no empty word): the number of text
    files it occurs in and its total occurrences."""
    per_doc = words.word_count(tables.prose_lines(spark, base_dir), keys=["doc_name"])
    return (per_doc.filter(F.col("word") != "")
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.sum("n").alias("n")))


def _word_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.to_word_sequences(tables.prose_lines(spark, base_dir).select("line_id", "line"))


def word_cooccurrence_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency with which word b follows word a before a repeats."""
    return co.pair_frequencies(_word_sequences(spark, base_dir))


def word_cooccurrence_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One following-word -> frequency map per word."""
    return co.stripe_frequencies(_word_sequences(spark, base_dir))


def top_following_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the three words that most often follow it before it repeats (ties by
    word text), with counts, frequencies and rank."""
    return co.top_neighbors(co.pair_frequencies(_word_sequences(spark, base_dir), encode=False), TOP_K)


def sampled_word_cooccurrence_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word co-occurrence frequencies from a 25% sample of lines."""
    lines = sampling.bernoulli_sample(tables.prose_lines(spark, base_dir), ["line_id"],
                                      FRACTION, SEED)
    return co.pair_frequencies(co.to_word_sequences(lines.select("line")))


# ---------------------------------------------------------------- item sequences

def _sequences(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["record_id"]
    return co.to_sequences(tables.item_lines(spark, base_dir).select(*keep, "line"))


def to_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item line as an ordered array of items."""
    return _sequences(spark, base_dir).select("record_id", "items")


def item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each item code over all sequences."""
    seqs = _sequences(spark, base_dir)
    return (seqs.select(F.explode("items").alias("item"))
                .groupBy("item").agg(F.count(F.lit(1)).alias("n")))


def neighbor_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per position of every sequence: the forward window up to the item's repeat."""
    return co.neighbor_windows(_sequences(spark, base_dir), keep=["record_id"])


def neighbor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (item, neighbor) occurrence inside each window."""
    return co.neighbor_pairs(_sequences(spark, base_dir), keep=["record_id"])


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """N(a, b) over all item sequences."""
    return co.pair_counts(_sequences(spark, base_dir, keep=["line"]))


def item_marginals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the sum of its pair counts."""
    return co.window_totals(_sequences(spark, base_dir, keep=["line"]))


def item_pair_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item pair, how much more often the second follows the first than it occurs."""
    return co.pair_lift(_sequences(spark, base_dir, keep=["line"]))


def occurrence_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One neighbor-count map per position of every sequence."""
    return co.occurrence_stripes(_sequences(spark, base_dir), keep=["record_id"])


def merge_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the element-wise sum of its per-position count maps.

    That sum holds the item's pair counts, so these are folded and no map per position is built.
    """
    return co.count_stripes(_sequences(spark, base_dir, keep=["line"]))


def normalize_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source batch and item: the merged count map divided by its own total."""
    seqs = _sequences(spark, base_dir, keep=["source"])
    return co.stripe_frequencies(seqs, keys=["source"])


def top_following_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, its three most frequent neighbors (ties by neighbor text), with
    counts, frequencies and rank."""
    freqs = co.pair_frequencies(_sequences(spark, base_dir, keep=["line"]), encode=False)
    return co.top_neighbors(freqs, TOP_K)


def pair_counts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored co-occurrence counts, merged one source batch at a time."""
    store = UpsertStore(spark, new_work_dir(spark, "pair_counts"), ["item", "neighbor"], ["n"])
    _merge_in_runs(store, _sequences(spark, base_dir, keep=["source"]), "source", co.pair_counts, summed=True)
    return store.table()


# ---------------------------------------------------------------- quarterly readings

def _readings(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return series.parse_readings(tables.series_lines(spark, base_dir), keep=keep or ["line_id"])


def delimited_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV line split into its first three trimmed text fields."""
    return split_delimited(tables.series_lines(spark, base_dir), "line", ["f1", "f2", "f3"],
                           keep=["line_id"])


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV lines without any header row."""
    return series.drop_header_rows(tables.series_lines(spark, base_dir).select("line_id", "line"))


def label_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's time (32-bit float) and quarter label."""
    lines = series.drop_header_rows(tables.series_lines(spark, base_dir).select("line_id", "line"))
    fields = split_delimited(lines, "line", ["f1", "f2"], keep=["line_id"])
    return (fields.select("line_id", F.col("f2").try_cast("float").alias("time"))
                  .transform(series.label_quarters))


def to_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, quarter, value) per reading; a bad value fails the job."""
    return series.to_observations(_readings(spark, base_dir), keep=["line_id"])


def group_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter: n, sum and sum of squares of the values."""
    return series.group_moments(_readings(spark, base_dir), ["quarter"])


def sample_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter: mean and sample deviation (0 for one reading)."""
    return (weblog.sample_stats(_readings(spark, base_dir), ["quarter"], "value")
            .select("quarter", "mean", "std"))


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter labels present among the readings."""
    return series.distinct_keys(_readings(spark, base_dir), ["quarter"])


def sorted_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings in ascending quarter order.

    Ordered by quarter, then line id: with at most five quarters, a range-partitioned
    sort on the quarter alone could not split a quarter over several partitions, so
    each sort partition would hold a fifth of all rows; the tie-breaker lets the sort
    spread evenly.
    """
    return series.order_by_key(_readings(spark, base_dir).select("line_id", "quarter", "value"),
                               ["quarter", "line_id"])


def quarterly_stats_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and population deviation per export file and quarter."""
    return weblog.population_stats(_readings(spark, base_dir, keep=["file_name"]),
                                   ["file_name", "quarter"], "value")


def bernoulli_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings kept independently with probability 0.25 (seeded)."""
    return sampling.bernoulli_sample(_readings(spark, base_dir).select("line_id", "quarter", "value"),
                                     ["line_id"], FRACTION, SEED)


def poisson_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings each repeated a Poisson(1) number of times (seeded)."""
    return sampling.poisson_resample(_readings(spark, base_dir).select("line_id", "quarter", "value"),
                                     ["line_id"], SEED)


def bootstrap_replicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per replicate and quarter: n, mean and sample deviation of 100 resamples."""
    base = sampling.bernoulli_sample(_readings(spark, base_dir), ["line_id"], FRACTION, SEED)
    return (sampling.bootstrap_replicates(base, ["quarter"], "value", ["line_id"], REPLICATES, SEED)
            .select("quarter", F.col("replicate").cast("int").alias("replicate"), "n", "mean",
                    "std"))


def quarterly_bootstrap_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap per quarter averaged over the resamples holding the quarter."""
    return sampling.bootstrap_stats(_readings(spark, base_dir), ["quarter"], "value", ["line_id"],
                                    FRACTION, REPLICATES, SEED, divisor="present")


# ---------------------------------------------------------------- helpers

def _merge_in_runs(store: UpsertStore, raw: DataFrame, batch_col: str,
                   prepare: Callable[[DataFrame], DataFrame], summed: bool = False) -> None:
    """Merge like arriving data: the first batch alone, then everything, then the first batch
    again (a no-op, which the ledger guarantees). Only raw rows of new batches are prepared.
    With ``summed``, ``prepare`` gives one row per key for all new batches together."""
    first = raw.agg(F.min(batch_col)).head()[0]
    one = raw.filter(F.col(batch_col) == F.lit(first))
    for arrived in (one, raw, one):
        new = store.unmerged(arrived, batch_col)
        store.merge(prepare(new), batch_col, batches=new.select(batch_col) if summed else None)
