"""The best documents for each of a set of queries, ranked by the terms they share.

Documents are indexed in blocks: for each term of the queries, the documents that have it. A
document's score for a query is a sum of one impact for each term, so every block keeps its
documents by falling impact for each term, and finds its best ones by the best position algorithm:
it reads the lists of a query's terms in parallel, looks every new document up in all of them, and
marks the places where it stands. The impacts at the first unmarked places bound the score of all
documents not seen. Reading stops once that bound is strictly below the k-th best score, so equal
scores still compete by their ids. The k-th best score carries over from block to block of a task.

The index is written to the checkpoint folder, as its totals (documents, words, documents per term)
are needed before the first impact is known. Queries are taken in groups of ``GROUP_BYTES`` of text,
which bound what a task holds however many queries there are. No task holds more than one block and
the best ``k`` documents of each query.

Defined results: a null text has no terms; documents without terms count for nothing and are never
found. Equal queries are answered once, and queries that share an id but not their text each on
their own. Every row of the documents competes, also repeated ones; a null id ranks before others
of its score. Empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.words import byte_table
from seqstats.session import new_work_dir

#: Query text taken in one pass over the documents.
GROUP_BYTES = 1 << 20
#: Documents times terms of a block, and the most documents it has.
CELLS = 1 << 24
MOST_DOCUMENTS = 1 << 15
#: Places read from each list at first; every step reads twice as many.
FIRST_STEP = 32
#: Text is taken apart so many bytes at a time.
STEP = 1 << 20
NO_ID = -(1 << 63)
TERMS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
INDEX = "n_docs bigint, n_words bigint, ids binary, lengths binary, terms binary, docs binary, counts binary"


def count_terms(text: str | None, vocabulary: dict[bytes, int]) -> tuple[int, Counter[int]]:
    """The number of terms of a text, and how often each one of ``vocabulary`` occurs."""
    body = (text or "").encode().translate(TERMS)
    n, found, start = 0, Counter(), 0
    while start < len(body):
        end = body.find(b" ", start + STEP)
        end = len(body) if end < 0 else end
        terms = body[start:end].split()
        n += len(terms)
        found.update(map(vocabulary.get, terms))
        start = end
    del found[None]
    return n, found


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents (doc_id, text) with the terms of ``vocabulary`` in each."""
    most = max(1, min(MOST_DOCUMENTS, CELLS // max(1, len(vocabulary))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found = [], [], []

        def block() -> pa.RecordBatch:
            sizes = [len(f) for f in found]
            flat = lambda part, kind: np.fromiter((x for f in found for x in part(f)), kind, sum(sizes)).tobytes()
            arrays = [np.array(ids, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(), flat(Counter.keys, "<i4"), np.repeat(np.arange(len(ids), dtype="<i4"), sizes).tobytes(), flat(Counter.values, "<i8")]
            row = pa.RecordBatch.from_arrays([pa.array([len(ids)]), pa.array([sum(lengths)]), *(pa.array([a], pa.binary()) for a in arrays)], [c.split()[0] for c in INDEX.split(", ")])
            for held in (ids, lengths, found):
                held.clear()
            return row

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                n, terms = count_terms(text.as_py(), vocabulary)
                if n:
                    ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
                    lengths.append(n)
                    found.append(terms)
                if len(ids) == most:
                    yield block()
        if ids:
            yield block()

    return docs.mapInArrow(run, INDEX)


@dataclass(frozen=True)
class Totals:
    """What a score needs to know of all documents: their number, their words, and the weight
    of each term."""

    n_docs: int
    n_words: int
    weights: np.ndarray

    @staticmethod
    def of(n_docs: int, n_words: int, holding: np.ndarray) -> Totals:
        return Totals(n_docs, n_words, np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64))

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sizes, at = np.unique(lengths, return_inverse=True)
        spread = np.array([25 + 75 * int(n) * self.n_docs // self.n_words for n in sizes], np.int64)[at]
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread))


class Block:
    """Documents by falling impact for each term, and the place of each document in these lists."""

    def __init__(self, row: dict[str, bytes], totals: Totals):
        read = lambda name, kind="<i8": np.frombuffer(row[name], kind)
        self.ids, terms, docs = read("ids"), read("terms", "<i4"), read("docs", "<i4")
        impacts = totals.impacts(terms, read("counts"), read("lengths")[docs])
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(totals.weights) + 1))
        self.place = np.full((len(totals.weights), len(self.ids)), -1, np.int32)
        self.place[terms[order], self.docs] = np.arange(len(order)) - self.starts[terms[order]]

    def best(self, query: dict[int, int], k: int, kept: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``kept`` and this block's documents for a query of terms with their
        numbers, as ``(-score, id)`` in ascending order."""
        terms = np.array([t for t in query if self.starts[t] < self.starts[t + 1]], np.int64)
        if not len(terms):
            return kept
        times = np.array([query[t] for t in terms])
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        marks = [np.zeros(n + 1, bool) for n in sizes]
        first_open = np.zeros(len(terms), np.int64)
        seen = np.zeros(len(self.ids), bool)
        read, step = 0, FIRST_STEP
        while True:
            new = np.concatenate([self.docs[s + min(read, n) : s + min(read + step, n)] for s, n in zip(starts, sizes)])
            new = np.unique(new[~seen[new]])
            seen[new] = True
            places = self.place[np.ix_(terms, new)]
            here = places >= 0
            scores = times @ np.where(here, self.impacts[np.where(here, places, 0) + starts[:, None]], 0)
            for mark, place, there in zip(marks, places, here):
                mark[place[there]] = True
            bar = -kept[-1][0] if len(kept) == k else 1
            chosen = np.flatnonzero(scores >= max(bar, 1))
            if len(chosen):
                if len(chosen) > k:
                    chosen = chosen[np.lexsort((self.ids[new[chosen]], -scores[chosen]))[:k]]
                kept = sorted([*kept, *zip((-scores[chosen]).tolist(), self.ids[new[chosen]].tolist())])[:k]
            read, step = read + step, step * 2
            first_open += [int(np.argmin(mark[a:])) for mark, a in zip(marks, first_open)]
            unread = first_open < sizes
            bound = times[unread] @ self.impacts[(starts + first_open)[unread]] if unread.any() else 0
            if bound <= 0 or (len(kept) == k and bound < -kept[-1][0]):
                return kept


def _search(index: DataFrame, queries: list[dict[int, int]], totals: Totals, k: int) -> DataFrame:
    """``(query, doc_id, score)``: for each task, the ``k`` best of its blocks for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], totals)
                best = [block.best(query, k, kept) for query, kept in zip(queries, best)]
        rows = [(q, None if doc_id == NO_ID else doc_id, -score) for q, kept in enumerate(best) for score, doc_id in kept]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    return index.select("ids", "lengths", "terms", "docs", "counts").mapInArrow(run, "query int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents (doc_id, text) with the highest
    scores above 0 for each of ``queries`` (item_id, text), equal scores by ascending id."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = queries.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    groups = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    results = []
    for group in range(groups):
        items = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        vocabulary: dict[bytes, int] = {}
        counted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in r.text.encode().translate(TERMS).split()) for r in items]
        folder = new_work_dir(spark, "lexical_index")
        index_documents(docs, vocabulary).write.parquet(folder)
        index = spark.read.parquet(folder)
        totals = _totals(index, len(vocabulary))
        names = F.broadcast(spark.createDataFrame([(q, r.item_id) for q, r in enumerate(items)], "query int, item_id bigint"))
        place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search(index, counted, totals, k).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        results.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionAll(more)
    return whole


def _totals(index: DataFrame, n_terms: int) -> Totals:
    """Sums over the index. Each task hands on one row for each term that it has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch.column(0):
                holding += np.bincount(np.frombuffer(terms.as_py(), "<i4"), minlength=n_terms)
        there = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(holding[there])], ["term", "n"])

    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    holding = np.zeros(n_terms, np.int64)
    for term, n in index.select("terms").mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    return Totals.of(n_docs or 0, n_words or 0, holding)
