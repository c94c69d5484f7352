"""Reproducible sampling and the bootstrap, as one lazy plan.

Draws are hashes of (seed, purpose, row id[, replicate]) so the same seed gives the
same rows at any partitioning. The bootstrap expands each base-sample row into its
replicates inside the task that read it and aggregates per (key, replicate) with a
partial aggregate: there is no loop on the driver and no per-replicate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.functions.sampling import RESAMPLE_TAG, SAMPLE_TAG, poisson_draw, uniform


def bernoulli_sample(df: DataFrame, id_cols: list[str], fraction: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    u = uniform(seed, SAMPLE_TAG, *[F.col(c) for c in id_cols])
    return df.filter(u < F.lit(float(fraction)))


def poisson_weights(df: DataFrame, id_cols: list[str], seed: int = 42, replicate: int = 0,
                    out: str = "weight") -> DataFrame:
    """Add a Poisson(1) repeat count per row (0 allowed)."""
    u = uniform(seed, RESAMPLE_TAG, *[F.col(c) for c in id_cols], F.lit(replicate))
    return df.withColumn(out, poisson_draw(u))


def poisson_resample(df: DataFrame, id_cols: list[str], seed: int = 42,
                     replicate: int = 0) -> DataFrame:
    """Repeat each row a Poisson(1) number of times (resampling with replacement)."""
    cols = df.columns
    return (poisson_weights(df, id_cols, seed, replicate, out="_w")
            .filter(F.col("_w") > 0)
            .withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_w"))))
            .select(*cols))


def bootstrap_replicates(sample: DataFrame, keys: list[str], value: str, id_cols: list[str],
                         replicates: int = 100, seed: int = 42,
                         presence: bool = False) -> DataFrame:
    """Per replicate and key: ``n`` (rows after repetition), ``mean`` and sample
    deviation ``std`` (0 for one row). Keys absent from a replicate have no row.

    Each row of ``sample`` is expanded to its ``replicates`` weights in the task that
    reads it; rows with weight k enter the aggregate k times, so the deviation is the
    numerically stable built-in, not a sum-of-squares formula. With ``presence`` a
    replicate 0 holding every sample row once is added, which marks every key of the
    sample in the same aggregation.
    """
    first = 0 if presence else 1
    reps = (sample.select(*keys, *id_cols, F.col(value).cast("double").alias("_x"))
            .withColumn("replicate", F.explode(F.sequence(F.lit(first), F.lit(int(replicates))))))
    u = uniform(seed, RESAMPLE_TAG, *[F.col(c) for c in id_cols], F.col("replicate"))
    weight = F.when(F.col("replicate") == 0, F.lit(1)).otherwise(poisson_draw(u))
    weighted = reps.withColumn("_w", weight).filter(F.col("_w") > 0)
    repeated = weighted.select(*keys, "replicate",
                               F.explode(F.array_repeat(F.col("_x"), F.col("_w"))).alias("_x"))
    return (repeated.groupBy(*keys, "replicate")
                    .agg(F.count("_x").alias("n"), F.avg("_x").alias("mean"),
                         F.coalesce(F.stddev_samp("_x"), F.lit(0.0)).alias("std")))


def bootstrap_stats(df: DataFrame, keys: list[str], value: str, id_cols: list[str],
                    fraction: float = 0.25, replicates: int = 100, seed: int = 42,
                    divisor: str = "all") -> DataFrame:
    """Bootstrap estimate of mean and deviation per key.

    Draws a Bernoulli base sample, resamples it ``replicates`` times and averages the
    replicate means and deviations per key present in the base sample. With
    ``divisor="all"`` the sums are divided by the number of replicates (a replicate
    missing the key adds 0); with ``divisor="present"`` by the replicates that hold it.
    The input is read once: the base sample's keys come from a presence replicate in
    the same aggregation.
    """
    if divisor not in ("all", "present"):
        raise ValueError("divisor must be 'all' or 'present'")
    base = bernoulli_sample(df, id_cols, fraction, seed)
    if divisor == "present":
        reps = bootstrap_replicates(base, keys, value, id_cols, replicates, seed)
        return reps.groupBy(*keys).agg(F.avg("mean").alias("mean"), F.avg("std").alias("std"))
    reps = bootstrap_replicates(base, keys, value, id_cols, replicates, seed, presence=True)
    resampled = F.col("replicate") > 0
    return (reps.groupBy(*keys)
                .agg((F.coalesce(F.sum(F.when(resampled, F.col("mean"))), F.lit(0.0))
                      / replicates).alias("mean"),
                     (F.coalesce(F.sum(F.when(resampled, F.col("std"))), F.lit(0.0))
                      / replicates).alias("std")))


def fixed_sample(df: DataFrame, keys: list[str], size: int, id_cols: list[str], seed: int = 42) -> DataFrame:
    """``size`` rows of each group drawn without replacement, or all of a smaller group.

    They are the rows with the smallest hashes of seed and id. Each task keeps only its own
    ``size`` smallest of a group before the shuffle, however large the group is.
    """
    ids = [F.col(c) for c in id_cols]
    draw = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(SAMPLE_TAG), F.lit(int(seed)), *ids), *ids)
    return df.withColumn("_rank", F.row_number().over(draw)).filter(F.col("_rank") <= size).drop("_rank")
