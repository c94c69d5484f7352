"""Seeded, partition-independent random draws as column expressions.

Each draw hashes the seed, a purpose tag and the row's id columns, so the same seed
keeps the same rows however the data is split into tasks, and draws made for different
purposes (base sample, each bootstrap replicate) are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_TAG = "sample"
RESAMPLE_TAG = "resample"


def uniform(seed: int, tag: str, *ids: Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(tag), F.lit(int(seed)), *ids)
    return F.shiftrightunsigned(h, 11).cast("double") / float(2 ** 53)


def poisson_cdf(mean: float = 1.0) -> list[float]:
    """Cumulative Poisson probabilities F(0), F(1), ... until F(k) rounds to 1.0."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        if total >= 1.0 or k > 200:
            out.append(1.0)
            return out
        out.append(total)
        k += 1
        term *= mean / k


def poisson_draw(u: Column, mean: float = 1.0) -> Column:
    """Inverse-CDF Poisson draw from a uniform ``u``: the smallest k with u < F(k).

    The table runs until F(k) is 1.0 in double precision, so no draw is capped.
    """
    cdf = poisson_cdf(mean)
    expr = None
    for k, f in enumerate(cdf):
        cond = u < F.lit(f)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))
