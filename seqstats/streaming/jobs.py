"""Streaming jobs over folders of arriving Parquet files.

Each job reads its source folder as a stream, keeps its progress and aggregation state
in ``checkpoint_dir`` and writes to an idempotent sink, so it can be stopped at any
point and started again with the same checkpoint without losing or repeating rows.
``run`` processes everything available and returns; call it again when more files
arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.functions.text import split_items
from seqstats.operators import cooccurrence, series, visits, weblog, words
from seqstats.plans.store import materialize
from seqstats.session import new_work_dir
from seqstats.sources.tables import SCHEMAS
from seqstats.streaming.sinks import changelog_writer, read_latest, split_writer

# How long after an entry was read a redelivered copy of it is still recognised. The watermark
# follows the time at which a line is read, which Spark stores with each micro-batch. No time
# written by clients, servers or collectors closes anything, so no line comes too late to count.
COPIES_WITHIN = "5 days"


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint_dir: str, writer, mode: str = "update") -> None:
    query = (df.writeStream.outputMode(mode)
               .option("checkpointLocation", checkpoint_dir)
               .foreachBatch(writer)
               .trigger(availableNow=True)
               .start())
    query.awaitTermination()


def _dedup_log(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("_read", F.current_timestamp())
                  .withWatermark("_read", COPIES_WITHIN)
                  .dropDuplicatesWithinWatermark(["entry_id"]))


def _counted(entries: DataFrame, keep: list[str]) -> DataFrame:
    return (weblog.extract_log_fields(entries)
            .transform(weblog.keep_integer_rows)
            .select(*keep, "host", "size"))


def word_count(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Running word counts of the streamed prose lines."""
    lines = read_stream(spark, source_dir, "prose_lines", max_files_per_trigger)
    counts = words.tokenize_words(lines, with_pos=False).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    _start(counts, checkpoint_dir, changelog_writer(sink_dir))


def word_count_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, ["word"])


def host_mean(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
              max_files_per_trigger: int | None = None) -> None:
    """Running total, count and mean response size per host; copies add nothing."""
    entries = _dedup_log(read_stream(spark, source_dir, "weblog_lines", max_files_per_trigger))
    agg = (_counted(entries, []).groupBy("host")
           .agg(F.sum(F.col("size").cast("decimal(20,0)")).alias("total"), F.count("size").alias("n")))
    _start(agg, checkpoint_dir, changelog_writer(sink_dir))


def host_mean_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return (read_latest(spark, sink_dir, ["host"])
            .select("host", "n", (F.col("total").cast("double") / F.col("n")).alias("mean")))


def host_hourly_bytes(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      sink_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Bytes per host and event-time hour, however late a line is.

    Sums are kept per hour of reading as well, so the state of such an hour can be dropped
    while its event hours still grow by lines read later.
    """
    entries = _dedup_log(read_stream(spark, source_dir, "weblog_lines", max_files_per_trigger))
    timed = weblog.with_event_time(entries).filter(F.col("event_time").isNotNull())
    agg = (_counted(timed, ["event_time", "_read"])
           .groupBy("host", F.window("_read", "1 hour").alias("w"),
                    F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"))
           .agg(F.count("size").alias("n"), F.sum(F.col("size").cast("decimal(20,0)")).alias("total"))
           .select("host", "window_start", F.col("w.start").alias("read_in"), "n", "total"))
    _start(agg, checkpoint_dir, changelog_writer(sink_dir))


def host_hourly_bytes_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return (read_latest(spark, sink_dir, ["host", "window_start", "read_in"])
            .groupBy("host", "window_start")
            .agg(F.sum("n").alias("n"), F.sum("total").cast("bigint").alias("total"))
            .select("host", "window_start", "n", "total",
                    (F.col("total").cast("double") / F.col("n")).alias("mean")))


def log_parse(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
              max_files_per_trigger: int | None = None) -> None:
    """Parse streamed log lines into parsed entries and a quarantine, each entry once."""
    entries = _dedup_log(read_stream(spark, source_dir, "weblog_lines", max_files_per_trigger))
    classified = weblog.classify_lines(entries).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "parsed").otherwise("quarantine"))
    _start(classified, checkpoint_dir, split_writer(sink_dir, "outcome"), mode="append")


def log_parse_result(spark: SparkSession, sink_dir: str) -> tuple[DataFrame, DataFrame]:
    both = spark.read.parquet(sink_dir)
    parsed = (both.filter(F.col("outcome") == "parsed")
                  .select("entry_id", "host", "event_time", "method", "path", "status", "bytes")
                  .distinct())
    quarantine = (both.filter(F.col("outcome") == "quarantine")
                      .select("entry_id", "line", "reason").distinct())
    return parsed, quarantine


def pair_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Running co-occurrence counts N(item, neighbor) of streamed item lines.

    Every micro-batch is counted by itself and its counts are appended to the sink, so no state
    has to hold all pairs; :func:`pair_counts_result` adds them up.
    """
    lines = read_stream(spark, source_dir, "item_lines", max_files_per_trigger)
    append = changelog_writer(sink_dir)
    _start(lines.select(split_items(F.col("line")).alias("items")), checkpoint_dir,
           lambda batch, batch_id: append(cooccurrence.pair_counts(batch), batch_id), mode="append")


def pair_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts of all micro-batches together. A replayed batch left equal copies of its rows,
    which count once."""
    pair = ["item", "neighbor"]
    return (spark.read.parquet(sink_dir).repartition(*pair)
                 .groupBy(*pair, "batch_id").agg(F.max("n").alias("n"))
                 .groupBy(*pair).agg(F.sum("n").alias("n")))


def pair_frequencies_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    counts = materialize(pair_counts_result(spark, sink_dir), new_work_dir(spark, "pair_counts"))
    return cooccurrence.pair_frequencies_from_counts(counts)


def quarterly_moments(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      sink_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Running count, mean and population deviation per quarter of streamed CSV lines."""
    lines = read_stream(spark, source_dir, "series_lines", max_files_per_trigger)
    obs = series.parse_readings(lines)
    agg = obs.groupBy("quarter").agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                     F.stddev_pop("value").alias("std"))
    _start(agg, checkpoint_dir, changelog_writer(sink_dir))


def quarterly_moments_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, ["quarter"])


def _session_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Join each micro-batch's visits with the stored sessions of the same hosts.

    Only sessions that change are written. One that was joined to an earlier session, or now
    starts earlier, gets a row with 0 requests under its old start, which readers leave out.
    """
    keys = ["host", "started_at"]
    values = ["first", "last", "requests", "bytes"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = F.col("first.event_time").alias("started_at")
        pieces = materialize(visits.visit_pieces(batch).select("host", start, *values),
                             new_work_dir(spark, "visit_pieces"))
        if batch_id == 0:
            changed = visits.join_pieces(pieces).select("host", start, *values)
        else:
            known = (read_latest(spark, path, keys, before=batch_id).filter("requests > 0")
                     .join(pieces.select("host").distinct(), "host", "left_semi"))
            joined = visits.join_pieces(known.unionByName(pieces)).select("host", start, *values)
            gone = known.join(joined, keys, "left_anti").withColumn("requests", F.lit(0).cast("bigint"))
            changed = joined.join(known, [*keys, "requests"], "left_anti").unionByName(gone)
        changed.write.mode("append").parquet(f"{path}/batch_id={batch_id}")
    return write


def client_sessions(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep clients' sessions up to date; a late line lengthens or joins sessions where its own
    time puts it."""
    lines = read_stream(spark, source_dir, "visit_lines", max_files_per_trigger)
    requests = weblog.classify_lines(_dedup_log(lines)).filter(F.col("reason").isNull())
    _start(requests.select("entry_id", "host", "event_time", "path", "bytes"), checkpoint_dir,
           _session_writer(sink_dir), mode="append")


def client_sessions_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return visits.describe_sessions(read_latest(spark, sink_dir, ["host", "started_at"]).filter("requests > 0"))
