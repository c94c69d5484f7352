"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions at a time and rounded to the nearest
point of the E8 lattice. The points of a few projections together name a cell. Several tables
of cells are kept; a vector is filed under its own cell in each and looks into the nearest
neighbouring cells too. Pairs that meet are compared by cosine in double precision.

Defined results: a vector that is null, empty or zero, or has a null or non-finite component,
and one without a label, links with nothing. Vectors of different lengths never link. Equal
vectors are filed once and counted with their number. Rows that repeat an id are vectors of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.components import connected_components
from seqstats.session import checkpoint_root

TABLES = 5
#: Lattices that name a cell together. One more makes cells about a hundred times smaller.
LATTICES = 2
PROBES = 10
SCALE = 0.5
#: Ways to leave a lattice point that are tried for each lattice.
STEPS = 6
#: The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number
#: of minus signs.
SHORTEST = np.array(
    [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if np.prod(signs) == 1]
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose sum is even."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    rest = x - near
    worst = np.abs(rest).argmax(axis=1)[odd]
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray, table: int) -> np.ndarray:
    """Identifiers of the ``PROBES`` nearest cells of each row, its own first."""
    rng = np.random.default_rng([unit.shape[1], table])
    mix = rng.integers(1, 1 << 62, (LATTICES, 8), dtype=np.int64) | 1
    names, costs = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
    for k in range(LATTICES):
        x = unit @ (rng.normal(size=(unit.shape[1], 8)) * SCALE)
        own = nearest_point(x)
        gain = (x - own) @ SHORTEST.T
        steps = np.argsort(-gain, axis=1)[:, :STEPS]
        near = np.concatenate([own[:, None], own[:, None] + SHORTEST[steps]], axis=1)
        cost = np.concatenate([np.zeros((len(x), 1)), 2 - 2 * np.take_along_axis(gain, steps, axis=1)], axis=1)
        name = ((2 * near).astype(np.int64) * mix[k]).sum(axis=2)
        names = (names[:, :, None] + name[:, None, :]).reshape(len(x), -1)
        costs = (costs[:, :, None] + cost[:, None, :]).reshape(len(x), -1)
    best = np.argsort(costs, axis=1, kind="stable")[:, :PROBES]
    return np.take_along_axis(names, best, axis=1)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, part, cell, own)``: the cells of each vector in each table."""
    for batch in batches:
        ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
        lengths = np.array([len(v) for v in vectors])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = np.array([vectors[i] for i in rows], float)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for table in range(TABLES):
                found = cells(unit, table)
                width = found.shape[1]
                own = np.zeros(found.shape, bool)
                own[:, 0] = True
                part = (labels[rows].astype(np.int64) << 28) + (int(length) << 4) + table
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(ids[rows], width), np.repeat(part, width), found.ravel(), own.ravel())], ["id", "part", "cell", "own"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            sides = []
            for side in (2, 3):
                column = batch.column(side)
                x = column.flatten().to_numpy(zero_copy_only=False).astype(float)
                starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())[:-1]])
                top = np.repeat(np.maximum.reduceat(np.abs(x), starts), column.value_lengths().to_numpy())
                sides.append(x / top)
            dot, a, b = (np.add.reduceat(x, starts) for x in (sides[0] * sides[1], sides[0] ** 2, sides[1] ** 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(dot / np.sqrt(a * b))], ["a", "b", "cosine"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other vectors of the same label at ``cosine`` or more that were
    found; ``component_id`` is the smallest id that links reach. Only ids and cells are
    shuffled in the search; vectors are fetched for the pairs that met.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("int").alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    usable = F.col("label").isNotNull() & F.col("v").isNotNull() & F.col("vec_id").isNotNull() \
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    distinct = given.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    filed = distinct.select("id", "label", "v").mapInArrow(_file, "id bigint, part bigint, cell bigint, own boolean")
    home = filed.where("own").select(F.col("id").alias("a"), "part", "cell")
    look = filed.select(F.col("id").alias("b"), "part", "cell")
    met = home.join(look, ["part", "cell"]).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: distinct.select(F.col("id").alias(name), F.col("v").alias(f"v{name}"))
    links = met.join(side("a"), "a").join(side("b"), "b").select("a", "b", "va", "vb").mapInArrow(_cosines, "a bigint, b bigint, cosine double").where(F.col("cosine") >= cosine).checkpoint()
    count = distinct.select(F.col("id").alias("b"), "copies")
    both = links.select("a", "b").unionAll(links.select("b", "a"))
    linked = both.join(count, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    known = (
        distinct.join(linked, F.col("id") == F.col("node"), "left").drop("node")
        .join(connected_components(links.select("a", "b")), F.col("id") == F.col("node"), "left")
        .select(F.col("label").alias("_label"), F.col("v").alias("_v"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return given.join(known, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
