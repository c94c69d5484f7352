"""Input that must fail a job, must not overflow, or must not be lost. All rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import rows
from seqstats.operators import cooccurrence as co
from seqstats.operators import sampling, series, weblog
from seqstats.plans import queries
from seqstats.session import new_work_dir
from seqstats.streaming import jobs as sj


@pytest.mark.parametrize("use", [
    lambda obs: series.distinct_keys(obs, ["quarter"]),
    lambda obs: sampling.bootstrap_stats(obs, ["quarter"], "value", ["line_id"], seed=1),
    lambda obs: obs.select("line_id"),
])
def test_a_bad_reading_fails_whatever_is_asked(spark, use):
    lines = spark.createDataFrame([(i, f'"{i}",1961.25,1.5') for i in range(20)] + [(20, '"x",1961.25,abc')], "line_id bigint, line string")
    with pytest.raises(Exception, match="abc"):
        use(series.parse_readings(lines, keep=["line_id"])).collect()


def _entry(k, host, when, size, arrived=None):
    line = f'{host} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" 200 {size}'
    return k, "edge-01", arrived or when, line


LOG = "entry_id bigint, server string, received_at timestamp_ntz, line string"


def test_sizes_at_the_limit_do_not_overflow(spark):
    noon, top = dt.datetime(2026, 1, 10, 12), 2**63 - 1
    log = spark.createDataFrame([_entry(1, "h", noon, top), _entry(2, "h", noon, top), _entry(2, "h", noon, top)], LOG)
    assert rows(weblog.average_by_key(weblog.counted_entries(log), ["host"], "size")) == [("h", 2, float(top))]
    assert weblog.counted_entries(log.select("line")).count() == 3


def test_a_clock_that_runs_ahead_loses_no_lines(spark):
    noon = dt.datetime(2026, 1, 10, 12)
    source, state, sink = (f"{new_work_dir(spark, 'hourly')}/{name}" for name in ("source", "state", "sink"))
    batches = [
        [_entry(1, "h", noon, 5), _entry(2, "h", noon + dt.timedelta(days=20), 7, noon)],
        [_entry(3, "h", noon, 11, noon + dt.timedelta(hours=1)), _entry(4, "h", noon - dt.timedelta(days=9), 13, noon + dt.timedelta(hours=2))],
        [_entry(5, "h", noon, 17, noon + dt.timedelta(hours=3))],
    ]
    for batch in batches:
        spark.createDataFrame(batch, LOG).write.parquet(f"{source}/batch={uuid.uuid4().hex}")
        sj.host_hourly_bytes(spark, source, state, sink)
    got = {r.window_start: (r.n, r.total) for r in sj.host_hourly_bytes_result(spark, sink).collect()}
    assert got == {noon: (3, 33), noon + dt.timedelta(days=20): (1, 7), noon - dt.timedelta(days=9): (1, 13)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["host_mean_bytes_by_server", "host_bytes_population_stats", "host_daily_mean_bytes"])
def test_no_whole_line_is_shuffled(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert not [x for x in plan.splitlines() if "Exchange" in x and "line#" in x]


def test_item_totals_need_no_window_over_pairs(spark):
    lines = spark.createDataFrame([("a b a c",), ("b c",), ("c",)], "line string")
    freqs = co.pair_frequencies(co.to_sequences(lines))
    assert "Window" not in _plan(freqs)
    totals = {r.item: r.total for r in co.window_totals(co.to_sequences(lines)).collect()}
    assert totals == {r.item: r.total for r in freqs.collect()} == {"a": 2, "b": 3}


def test_lift_shares_add_up(spark, data_dir):
    sums = queries.item_pair_lift(spark, f"{data_dir}/sf0.001").groupBy("item").agg(F.sum(F.col("lift") * F.col("share")).alias("s"))
    assert sums.count() > 0 and sums.where("abs(s - 1) > 1e-9").count() == 0
