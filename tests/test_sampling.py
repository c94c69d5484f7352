"""Seeded sampling: size bounds, reproducibility across partitionings, bootstrap laws."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import rows
from seqstats.functions.sampling import poisson_cdf
from seqstats.operators import sampling
from seqstats.plans import queries


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(0, 40000).select(F.col("id"), (F.col("id") % 5).cast("string").alias("key"),
                                        (F.col("id") % 97).cast("double").alias("value"))


def test_bernoulli_size_and_reproducibility(ids):
    n = 40000
    kept = sampling.bernoulli_sample(ids, ["id"], 0.25, 42)
    count = kept.count()
    assert abs(count - 0.25 * n) <= 5 * math.sqrt(0.1875 * n)
    a = sorted(r[0] for r in rows(kept.select("id")))
    b = sorted(r[0] for r in rows(sampling.bernoulli_sample(ids.repartition(13), ["id"], 0.25, 42)
                                  .select("id")))
    assert a == b
    other = sorted(r[0] for r in rows(sampling.bernoulli_sample(ids, ["id"], 0.25, 7).select("id")))
    assert other != a


def test_poisson_resample_bounds(ids):
    n = 40000
    res = sampling.poisson_resample(ids, ["id"], 42)
    assert abs(res.count() - n) <= 5 * math.sqrt(n)
    absent = n - res.select("id").distinct().count()
    assert abs(absent / n - math.exp(-1)) <= 5 * math.sqrt(0.233 / n)


def test_poisson_table_reaches_one():
    cdf = poisson_cdf()
    assert cdf[-1] == 1.0 and cdf[0] == pytest.approx(math.exp(-1))
    assert all(x < y for x, y in zip(cdf, cdf[1:]))


def test_bootstrap_laws(ids):
    base = sampling.bernoulli_sample(ids, ["id"], 0.25, 42)
    reps = rows(sampling.bootstrap_replicates(base, ["key"], "value", ["id"], 100, 42))
    assert {r[1] for r in reps} == set(range(1, 101))
    assert all(r[2] >= 1 and 0 <= r[3] <= 96 and r[4] >= 0 for r in reps)
    est = dict((r[0], (r[1], r[2])) for r in rows(
        sampling.bootstrap_stats(ids, ["key"], "value", ["id"], 0.25, 100, 42)))
    full = dict((r[0], (r[1], r[2])) for r in rows(
        ids.groupBy("key").agg(F.avg("value"), F.stddev_pop("value"))))
    for key, (mean, std) in est.items():
        assert mean == pytest.approx(full[key][0], rel=0.05)
        assert std == pytest.approx(full[key][1], rel=0.05)


def test_bootstrap_divisors(spark):
    # One key with two rows: replicate statistics averaged over all or present rounds.
    df = spark.createDataFrame([(1, "k", 10.0), (2, "k", 14.0)], "id long, key string, value double")
    all_ = rows(sampling.bootstrap_stats(df, ["key"], "value", ["id"], 1.0, 50, 3))
    present = rows(sampling.bootstrap_stats(df, ["key"], "value", ["id"], 1.0, 50, 3, "present"))
    reps = rows(sampling.bootstrap_replicates(df, ["key"], "value", ["id"], 50, 3))
    assert all_[0][1] == pytest.approx(sum(r[3] for r in reps) / 50)
    assert present[0][1] == pytest.approx(sum(r[3] for r in reps) / len(reps))
    assert 10.0 <= present[0][1] <= 14.0
