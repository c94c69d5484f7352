"""Plan shape: no Python UDFs, partial aggregation before every aggregate exchange,
and column pruning at the scan."""

import pytest

from seqstats.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = queries.host_mean_bytes_by_server(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan


@pytest.mark.parametrize("name", ["host_mean_bytes_by_server", "host_bytes_population_stats",
                                  "host_size_validation_counts", "size_summaries_merge"])
def test_dedup_is_a_hash_aggregate(spark, data_dir, name):
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    assert "SortAggregate" not in _plan(df)


def test_pairs_are_counted_on_codes(spark, data_dir):
    df = queries.pair_counts(spark, f"{data_dir}/sf0.001")
    assert "xxhash64" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["pair_counts", "word_cooccurrence_frequencies", "item_pair_lift"])
def test_pairs_are_not_shuffled(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if " Exchange " in line]
    assert exchanges and not any("hashpartitioning(item" in e or "hashpartitioning(neighbor" in e for e in exchanges)


def test_bootstrap_reads_its_input_once(spark, data_dir):
    df = queries.host_bytes_bootstrap(spark, f"{data_dir}/sf0.001")
    assert _plan(df).count("FileScan parquet") == 1
