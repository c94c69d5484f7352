"""A streaming job stopped and restarted from its checkpoint gives the batch result."""

import datetime as dt
import os
import tempfile

from conftest import rows
from seqstats.operators import cooccurrence, weblog, words
from seqstats.streaming import jobs as sj


def test_word_count_stream_restart_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    lines = ["The cat, the hat.", "", " it's 1.10", "...", "the end"]
    df = spark.createDataFrame([(i, "doc", i + 1, l) for i, l in enumerate(lines)],
                               "line_id long, doc_name string, line_no int, line string")
    df.filter("line_id < 2").write.parquet(f"{work}/source/part=0")
    sj.word_count(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    df.filter("line_id >= 2").write.parquet(f"{work}/source/part=1")
    sj.word_count(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    sj.word_count(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    got = dict(rows(sj.word_count_result(spark, f"{work}/sink")))
    assert got == dict(rows(words.word_count(df)))


def test_quarterly_moments_stream(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    lines = ['"","time","value"', '"1",2000,1000000001', '"2",2000,1000000002',
             '"3",2000,1000000003', '"4",2000.5,7']
    df = spark.createDataFrame([(i, "f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    df.write.parquet(f"{work}/source/part=0")
    sj.quarterly_moments(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    got = {r[0]: r[1:] for r in rows(sj.quarterly_moments_result(spark, f"{work}/sink"))}
    assert got["Q1"][0] == 3 and abs(got["Q1"][2] - 0.816497) < 1e-6
    assert got["Q3"] == (1, 7.0, 0.0)


def _log_lines(spark, entries):
    """Made-up log lines from (entry_id, host, minute of the request, day it was received)."""
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, "s", start + dt.timedelta(days=day),
          f'{host} - - [{start + dt.timedelta(minutes=m):%d/%b/%Y:%H:%M:%S} +0000] "GET /{i} HTTP/1.1" 200 9223372036854775807')
         for i, host, m, day in entries], "entry_id long, server string, received_at timestamp_ntz, line string")


def test_lines_count_however_late_they_were_received(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    for k, entries in enumerate([[(1, "a", 0, 20), (2, "a", 1, 20)], [(3, "a", 2, 0), (1, "a", 0, 20)]]):
        _log_lines(spark, entries).write.parquet(f"{work}/source/part={k}")
        sj.host_mean(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    assert rows(sj.host_mean_result(spark, f"{work}/sink")) == [("a", 3, float(2**63 - 1))]


def test_pair_counts_keep_no_state_and_count_replayed_batches_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    lines = spark.createDataFrame([(0, "s", "a b a c"), (1, "s", "b a b"), (2, "s", "a b"), (3, "s", "a")],
                                  "record_id long, source string, line string")
    for k, condition in enumerate(["record_id < 2", "record_id >= 2"]):
        lines.filter(condition).write.parquet(f"{work}/source/part={k}")
        sj.pair_counts(spark, f"{work}/source", f"{work}/ckpt", f"{work}/sink")
    assert not os.path.exists(f"{work}/ckpt/state")
    copy = spark.read.parquet(f"{work}/sink/batch_id=0").collect()
    spark.createDataFrame(copy, "item string, neighbor string, n long").write.mode("append").parquet(f"{work}/sink/batch_id=0")
    found = rows(sj.pair_frequencies_result(spark, f"{work}/sink"))
    assert sorted(found) == sorted(rows(cooccurrence.pair_frequencies(cooccurrence.to_sequences(lines))))
