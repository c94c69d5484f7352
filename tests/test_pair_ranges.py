"""Pairs are counted where all pairs of an item meet, so results need no shuffle of pairs."""

import random

import brute
import pytest
from conftest import rows
from pyspark.sql import functions as F
from seqstats.functions import pairs
from seqstats.operators import cooccurrence as co
from seqstats.plans import queries
from seqstats.plans.upsert import UpsertStore
from seqstats.session import new_work_dir

RANDOM = random.Random(3)
SEQUENCES = [[RANDOM.choice("abcdefgAB*é") + RANDOM.choice(["", "1"]) for _ in range(RANDOM.randint(0, 40))] for _ in range(60)]


@pytest.fixture
def sequences(spark, monkeypatch):
    """Few enough pairs a task that the small table is dealt over many."""
    monkeypatch.setattr(co, "LEAST_PAIRS", 500)
    monkeypatch.setattr(co, "PAIRS", 3000)
    return spark.createDataFrame([(f"s{k % 3}", s) for k, s in enumerate(SEQUENCES)], "source string, items array<string>").cache()


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line]


def test_many_ranges_give_all_pairs_in_order(sequences):
    assert len(co._ranges(sequences, "items")) > 3
    found = rows(co.pair_frequencies(sequences, encode=False))
    assert {(a, b): (n, total, freq) for a, b, n, total, freq in found} == brute.frequencies(SEQUENCES)
    assert [r[:2] for r in found] == sorted((r[:2] for r in found), key=lambda p: (p[0].encode(), p[1].encode()))


def test_more_pairs_need_no_more_copies_of_the_sequences(spark, monkeypatch):
    monkeypatch.setattr(co, "LEAST_PAIRS", 100)
    monkeypatch.setattr(co, "PAIRS", 100)
    sequences = [[f"i{RANDOM.randint(0, 400)}" for _ in range(40)] for _ in range(40)]
    df = spark.createDataFrame([(s,) for s in sequences], "items array<string>").cache()
    tasks = 2 * spark.sparkContext.defaultParallelism
    assert len(co._ranges(df, "items")) > 2 * tasks
    found = rows(co.pair_frequencies(df, encode=False).withColumn("task", F.spark_partition_id()))
    assert {(a, b): (n, total, freq) for a, b, n, total, freq, _ in found} == brute.frequencies(sequences)
    assert [r[:2] for r in found] == sorted(r[:2] for r in found)
    assert len({r[-1] for r in found}) <= tasks


def test_groups_with_many_pairs_are_split(sequences):
    found = rows(co.count_stripes(sequences, keys=["source"]))
    assert len({r[:2] for r in found}) == len(found)
    for k in range(3):
        got = {(a, b): n for source, a, stripe in found if source == f"s{k}" for b, n in stripe.items()}
        assert got == dict(brute.pair_counts(SEQUENCES[k::3]))


def test_groups_are_spread_over_tasks_and_equal_numbers_stand_together(spark):
    df = spark.createDataFrame([(f"s{k}", s) for k, s in enumerate(SEQUENCES)], "source string, items array<string>")
    stripes = co.stripe_frequencies(df, keys=["source"])
    found = rows(stripes.select(F.map_entries("stripe"), F.spark_partition_id()))
    assert len({task for _, task in found}) > 3
    for entries, _ in found:
        assert entries == sorted(entries, key=lambda e: (-e[1], e[0].encode()))


def test_pairs_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK", 7)
    monkeypatch.setattr(pairs, "ROWS", 5)
    counter = pairs.PairCounter()
    for k in range(0, 60, 20):
        counter.add(pairs.pa.array(SEQUENCES[k:k + 20]), lambda items: pairs.np.ones(len(items)))
    got = [tuple(r.values())[:3] for batch in counter.pairs() for r in batch.to_pylist()]
    assert {(a, b): n for a, b, n in got} == dict(brute.pair_counts(SEQUENCES)) and len({r[:2] for r in got}) == len(got)


@pytest.mark.parametrize("name", ["merge_stripes", "normalize_stripes", "word_cooccurrence_stripes"])
def test_results_need_no_shuffle_of_pairs(spark, data_dir, name):
    exchanges = _exchanges(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert exchanges and not [e for e in exchanges if "rangepartitioning" in e or "item#" in e or "neighbor#" in e]


def test_pairs_of_events_are_neither_joined_nor_shuffled(spark):
    events = spark.createDataFrame([(r, k, x) for r, s in enumerate(SEQUENCES) for k, x in enumerate(s)], "record int, pos int, item string")
    found = co.pair_frequencies_from_events(events, ["record"], ["pos"], encode=False)
    assert {r[:2]: r[2:] for r in rows(found)} == brute.frequencies(SEQUENCES)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert not [e for e in _exchanges(found) if "item#" in e or "neighbor#" in e]


def test_top_neighbors_shuffle_only_the_best(spark):
    freqs = spark.createDataFrame([("a", f"b{k:03}", k % 7, k % 7 / 10) for k in range(500)] + [("c", "a", 1, 1.0)],
                                  "item string, neighbor string, n bigint, freq double").coalesce(1)
    top = co.top_neighbors(freqs, 2)
    assert sorted(rows(top)) == [("a", 1, "b006", 6, 0.6), ("a", 2, "b013", 6, 0.6), ("c", 1, "a", 1, 1.0)]
    assert "MapInArrow best" in top._jdf.queryExecution().executedPlan().toString()


def test_store_keeps_sums_over_batches_and_their_names(spark):
    store = UpsertStore(spark, new_work_dir(spark, "store"), ["k"], ["n"], buckets=4)
    sums = spark.createDataFrame([("a", 3), ("b", 1)], "k string, n bigint")
    names = spark.createDataFrame([("x",), ("y",), ("x",)], "batch string")
    assert store.merge(sums, "batch", names) and store.merge(sums, "batch", names.selectExpr("concat(batch, '2') batch"))
    assert sorted(rows(store.table())) == [("a", 6), ("b", 2)]
    assert rows(store.unmerged(spark.createDataFrame([("x",), ("y2",), ("z",)], "batch string"), "batch")) == [("z",)]
