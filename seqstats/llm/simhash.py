"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, seen as 8 positional bytes. Two fingerprints that differ in at
most ``max_bits`` bits share at least ``8 - max_bits`` of these bytes, so an inverted index on
positional bytes finds every such pair: candidates are tallied by the bytes that they share,
those below the guaranteed number are dropped, and the rest are verified bit by bit. One
posting list covers a set of ``8 - max_bits`` positions, as lists for single bytes would hold
a fixed share of all documents each.

Defined results: a null or empty text, or one of white space only, has fingerprint zero and is
linked like any other. Texts of fewer words than a shingle are one shingle. Repeated rows and
equal texts share a fingerprint and so a component; null ids get their fingerprint's component.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.components import connected_components
from seqstats.session import checkpoint_root

SEED = 42
BYTES = 8
BLOCK = 1 << 16
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space, with A-Z in lower case. Repeated shingles count
    each time; a bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist()
    ones = np.zeros((BYTES, 8), np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, len(starts), BLOCK):
        hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]), np.uint8).reshape(-1, BYTES)
        for k in range(BYTES):
            ones[k] += np.bincount(hashes[:, k], minlength=256) @ BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, row_hash, fp)`` for every row of ``docs``; ``row_hash`` is a hash of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x, shingle) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(marks, pa.int64())], ["doc_id", "row_hash", "fp"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("row_hash"))
    return rows.mapInArrow(run, "doc_id bigint, row_hash bigint, fp bigint")


def near_pairs(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``(a, b)`` of ids in ``marks`` (id, fp; distinct fp) at 1 to ``max_bits`` bits.

    Each pair is reported by one posting list only: the first whose positions it shares.
    """
    byte = lambda k: (0xFF << 8 * k) - (1 << 64 if k == BYTES - 1 else 0)
    lists = [reduce(or_, map(byte, kept)) for kept in combinations(range(BYTES), BYTES - max_bits)]
    postings = marks.select("id", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(mask)) for mask in lists])).alias("list", "key"))
    left, right = (postings.select([F.col(c).alias(f"{c}_{side}") for c in postings.columns]) for side in "ab")
    differ = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    tally = reduce(add, [(differ.bitwiseAND(F.lit(byte(k))) == 0).cast("int") for k in range(BYTES)])
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(mask)) == 0, F.lit(i)) for i, mask in enumerate(lists)])
    return left.join(
        right.hint("merge"),
        (F.col("list_a") == F.col("list_b")) & (F.col("key_a") == F.col("key_b")) & (F.col("fp_a") < F.col("fp_b"))
        & (tally >= BYTES - max_bits) & (F.bit_count(differ) <= max_bits) & (first == F.col("list_a")),
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, row_hash, fp, component_id)``: the smallest id that each document reaches by links
    between fingerprints that differ in at most ``max_bits`` bits.

    Fingerprints, 24 bytes a document, are written to the checkpoint folder, as three steps
    read them. Links are sought between distinct fingerprints, so a text copied a million times
    takes part once. Joins are by merging: broadcasts of these tables would pass through the driver.
    """
    checkpoint_root(docs.sparkSession)
    marks = with_fingerprints(docs, doc_id, text, shingle).checkpoint()
    distinct = marks.groupBy("fp").agg(F.min("doc_id").alias("id"))
    found = connected_components(near_pairs(distinct, max_bits))
    roots = distinct.join(found.hint("merge"), F.col("id") == F.col("node"), "left").select(F.col("fp").alias("_fp"), F.coalesce("component", "id").alias("component_id"))
    return marks.join(roots.hint("merge"), F.col("fp") == F.col("_fp")).select("doc_id", "row_hash", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their component.

    Rows that repeat such an id and its text all stay; rows without an id stay as well, since
    nothing tells them from the one to keep. Different texts that share an id are judged each by
    its own component.
    """
    other = simhash_components(docs, shingle=shingle, max_bits=max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash")).distinct()
    return docs.join(other, (docs["doc_id"] == other["_id"]) & (F.xxhash64(docs["text"]) == other["_hash"]), "left_anti")
