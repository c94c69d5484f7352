"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two bigint columns); the component
    is its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. That takes a number of rounds logarithmic in
    the number of nodes. Each round works on joins by node, which Spark can split when one
    node has very many links, and is written to the checkpoint folder. Null nodes and links
    of a node to itself are ignored. Nothing is broadcast, as that would pass through the driver.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least.hint("merge"), F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), F.col("u") == F.col("node")).select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v").distinct())
