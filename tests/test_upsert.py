"""The upsert store: batches merge once, reruns are no-ops, uncommitted runs are redone."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows
from seqstats.plans.upsert import UpsertStore


def test_merge_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="store-")
    store = UpsertStore(spark, path, ["k"], ["n"])
    data = spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 5), ("d3", "c", 1)],
                                 "batch string, k string, n long")
    assert store.merge(data.filter(F.col("batch") == "d1"), "batch")
    assert dict(rows(store.table())) == {"a": 1, "b": 2}
    assert store.merge(data, "batch")
    assert not store.merge(data, "batch")
    assert not store.merge(data.filter(F.col("batch") == "d2"), "batch")
    assert dict(rows(store.table())) == {"a": 6, "b": 2, "c": 1}
    assert store.committed_version() == 2


def test_uncommitted_version_is_ignored(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="store-")
    store = UpsertStore(spark, path, ["k"], ["n"])
    data = spark.createDataFrame([("d1", "a", 1), ("d2", "a", 2)], "batch string, k string, n long")
    store.merge(data.filter(F.col("batch") == "d1"), "batch")

    def stop(*_):
        raise RuntimeError("stopped")

    # A run that wrote its version but stopped before the ledger row.
    with monkeypatch.context() as patch:
        patch.setattr(UpsertStore, "_latest", lambda self, latest=store._latest(): latest)
        patch.setattr(UpsertStore, "ledger_path", property(stop))
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(data, "batch")
    assert dict(rows(store.table())) == {"a": 1}
    store.merge(data, "batch")
    assert dict(rows(store.table())) == {"a": 3}


def test_null_keys_merge_and_null_batches_fail(spark):
    store = UpsertStore(spark, tempfile.mkdtemp(prefix="store-"), ["k"], ["n"])
    schema = "batch string, k string, n long"
    store.merge(spark.createDataFrame([("d1", None, 1), ("d1", "a", 1)], schema), "batch")
    store.merge(spark.createDataFrame([("d2", None, 2)], schema), "batch")
    assert dict(rows(store.table())) == {None: 3, "a": 1}
    with pytest.raises(Exception, match="null in the batch column"):
        store.merge(spark.createDataFrame([(None, "a", 2)], schema), "batch")


def test_first_merge_without_rows_stores_an_empty_table(spark):
    store = UpsertStore(spark, tempfile.mkdtemp(prefix="store-"), ["k"], ["n"])
    data = spark.createDataFrame([("d1", "a", 1)], "batch string, k string, n long")
    assert not store.merge(data.limit(0), "batch") and rows(store.table()) == []
    assert store.merge(data, "batch") and rows(store.table()) == [("a", 1)]


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark):
    store = UpsertStore(spark, tempfile.mkdtemp(prefix="store-"), ["k"], ["n"], buckets=16)
    schema = "batch string, k string, n long"
    store.merge(spark.createDataFrame([("d1", f"k{i}", i) for i in range(200)], schema), "batch")
    before = store.bucket_folders()
    assert len(before) == 16
    # A later handle that asks for another number of buckets uses the stored one.
    later = UpsertStore(spark, store.path, ["k"], ["n"], buckets=5)
    later.merge(spark.createDataFrame([("d2", "k7", 1), ("d2", "k7", 2), ("d3", "k7", 4)], schema), "batch")
    after = store.bucket_folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert dict(rows(store.table())) == {f"k{i}": i + 7 * (i == 7) for i in range(200)}


def test_unmerged_leaves_out_merged_batches(spark):
    store = UpsertStore(spark, tempfile.mkdtemp(prefix="store-"), ["k"], ["n"])
    data = spark.createDataFrame([("d1", "a", 1), ("d2", "a", 5)], "batch string, k string, n long")
    assert store.unmerged(data, "batch").count() == 2
    store.merge(data.filter("batch = 'd1'"), "batch")
    assert rows(store.unmerged(data, "batch")) == [("d2", "a", 5)]
