"""Phrases whose words stand together more often than chance explains, per language.

A phrase is known by a Rabin-Karp fingerprint: one prefix sum over the bytes of a batch of texts
gives that of every sequence of words at once. Fingerprints are counted in rising length. A
phrase can be frequent only if every pair of words in it is, so after words and pairs few longer
sequences are left to count. What is frequent so far reaches the tasks as a bit map of fixed size
(``FILTER_BITS``), however large the corpus is; a bit that two fingerprints share lets a rare
phrase through for now and loses none.

Fingerprints alone are never trusted. In the last pass, each task keeps for every frequent
fingerprint a pointer to its first occurrence and compares all others with the text there, byte
for byte; where they differ, phrases are told apart by their text. Only then are phrases written
out as text, and their final counts are sums over equal texts.

Defined results: a null text is empty, a null language is ``und``. Repeated rows count each time.
An empty table gives an empty result. Columns other than the text and the language are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.words import byte_table, single_spaced
from seqstats.session import new_work_dir

LONGEST = 5
LEAST = 100
TOP = 2000
UNKNOWN = "und"
#: Size of the map of frequent fingerprints, as a power of two. 2^26 bits are 8 MB.
FILTER_BITS = 26
#: Characters of text handled at a time; a longer text is handled alone.
GROUP = 12 << 20
#: Words whose fingerprints are computed at a time.
STEP = 1 << 18
#: Marks that end a piece of text; phrases never cross them.
ENDS = b".,;:!?\n\v\f\r"
TABLE = bytes(10 if b in ENDS else c for b, c in enumerate(byte_table(b"\t")))
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(1 << size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Pieces:
    """The words of many texts in one language, in one run of bytes."""

    def __init__(self, lang: str, texts: list[str]):
        self.body = single_spaced(b" " + b"\n".join(t.encode() for t in texts).translate(TABLE) + b" ")
        data = np.frombuffer(self.body, np.uint8)
        gap = (data == 32) | (data == 10)
        self.starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        self.ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        # A word's piece goes on in the next word if they are one space apart.
        self.goes_on = np.zeros(len(self.starts), bool)
        self.goes_on[:-1] = (self.starts[1:] - self.ends[:-1] == 1) & (data[self.ends[:-1]] == 32)
        self.seed = np.uint64(crc32(lang.encode()) << 32)
        self.held: dict[int, np.ndarray] = {}

    def whole(self, size: int) -> np.ndarray:
        """Where ``size`` words follow each other in one piece."""
        at = np.flatnonzero(self.goes_on) if size > 1 else np.arange(len(self.starts))
        for _ in range(size - 2):
            at = at[:-1][np.diff(at) == 1] if len(at) else at
        return at

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the ``size`` words from each of the ascending places ``at``."""
        out = np.empty(len(at), np.uint64)
        for low in range(0, len(self.starts), STEP):
            a, b = np.searchsorted(at, (low, low + STEP))
            if a == b:
                continue
            first, last = self.starts[at[a:b]], self.ends[at[a:b] + size - 1]
            base = int(first[0])
            data = np.frombuffer(self.body, np.uint8, int(last[-1]) - base, base)
            sums, bits = np.zeros(len(data) + 1, np.uint64), len(data).bit_length()
            np.cumsum(data * _powers(BASE, bits)[: len(data)], out=sums[1:])
            value = (sums[last - base] - sums[first - base]) * _powers(INVERSE, bits)[first - base]
            value = (value ^ self.seed) * MIX
            out[a:b] = value ^ (value >> np.uint64(32))
        return out

    def frequent(self, size: int, known: FrequentSet) -> np.ndarray:
        """For each word, whether the ``size`` words from there on are known as frequent."""
        if size not in self.held:
            at = self.whole(size)
            self.held[size] = np.zeros(len(self.starts), bool)
            self.held[size][at[known.holds(self.fingerprints(at, size))]] = True
        return self.held[size]

    def equal(self, at: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` words from each place in ``at`` and in ``other`` are the same."""
        a, b = self.starts[at], self.starts[other]
        lengths = self.ends[at + size - 1] - a
        same = lengths == self.ends[other + size - 1] - b
        data = np.frombuffer(self.body, np.uint8)
        pairs = np.flatnonzero(same & (a != b))
        for k in range(0, len(pairs), STEP):
            part = pairs[k : k + STEP]
            n = lengths[part]
            into = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wrong = data[np.repeat(a[part], n) + into] != data[np.repeat(b[part], n) + into]
            same[part[np.repeat(np.arange(len(part)), n)[wrong]]] = False
        return same

    def text(self, at: int, size: int) -> bytes:
        return self.body[self.starts[at] : self.ends[at + size - 1]]


class FrequentSet:
    """A map of fixed size that has a bit for each frequent fingerprint."""

    def __init__(self, bits: int):
        self.shift, self.words = np.uint64(64 - bits), np.zeros(1 << (bits - 6), np.uint64)

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        at = fingerprints >> self.shift
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def add(self, counts: DataFrame) -> None:
        """Take in the column ``fp``. At most one row for each word of the map is collected."""
        at = F.shiftrightunsigned("fp", int(self.shift))
        found = (counts.select(F.shiftrightunsigned(at, 6).alias("word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(fp, %d) & 63 as int))" % int(self.shift)).alias("bit"))
                       .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
        self.words[found["word"].to_numpy(np.int64)] |= found["bits"].to_numpy(np.int64).view(np.uint64)


def _candidates(pieces: Pieces, size: int, frequent: FrequentSet | None) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words may be frequent, with their fingerprints. Pairs need two
    frequent words, longer phrases only frequent pairs."""
    at = pieces.whole(size)
    if frequent and size > 1:
        part = min(size - 1, 2)
        for k in range(size - part + 1):
            at = at[pieces.frequent(part, frequent)[at + k]]
    return at, pieces.fingerprints(at, size)


def count_texts(pieces: Pieces, size: int, frequent: FrequentSet) -> tuple[list[bytes], np.ndarray]:
    """Phrases of ``size`` words with a frequent fingerprint, and how often each occurs.

    The first occurrence of a fingerprint stands for all that have the same text. Others are
    counted by their own text, which may then be listed twice.
    """
    at, fps = _candidates(pieces, size, frequent)
    keep = frequent.holds(fps)
    at = at[keep]
    _, pointer, group, n = np.unique(fps[keep], return_index=True, return_inverse=True, return_counts=True)
    odd = ~pieces.equal(at, at[pointer][group], size)
    n -= np.bincount(group[odd], minlength=len(n))
    others = Counter(pieces.text(p, size) for p in at[odd])
    return [pieces.text(p, size) for p in at[pointer]] + list(others), np.concatenate([n, np.fromiter(others.values(), np.int64, len(others))])


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Pieces]]:
    held: dict[str, list[str]] = {}
    size = 0
    for lang, text in zip(batch.column(0), batch.column(1)):
        held.setdefault(lang.as_py(), []).append(text.as_py())
        size += len(held[lang.as_py()][-1])
        if size >= GROUP:
            yield from ((lang, Pieces(lang, held.pop(lang))) for lang in list(held))
            size = 0
    yield from ((lang, Pieces(lang, texts)) for lang, texts in held.items())


def _count(docs: DataFrame, sizes: tuple[int, ...], frequent: FrequentSet | None) -> DataFrame:
    """``(lang, fp, n)``: occurrences of each fingerprint that may be frequent; with single words
    also, without a fingerprint, those of all words of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, pieces in _by_language(batch):
                found = np.concatenate([_candidates(pieces, size, frequent)[1] for size in sizes])
                fps, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(fps), pa.string()), pa.array(fps.view(np.int64)), pa.array(n)], ["lang", "fp", "n"])
                if 1 in sizes:
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.nulls(1, pa.int64()), pa.array([len(pieces.starts)])], ["lang", "fp", "n"])

    return docs.mapInArrow(run, "lang string, fp bigint, n bigint").groupBy("lang", "fp").agg(F.sum("n").alias("n"))


def _texts(docs: DataFrame, longest: int, frequent: FrequentSet) -> DataFrame:
    """``(lang, phrase, size, n)``: the text of every phrase with a frequent fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, pieces in _by_language(batch):
                for size in range(1, longest + 1):
                    texts, n = count_texts(pieces, size, frequent)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times in a language, as
    ``(lang, phrase, size, n)``, and ``(lang, n)`` with all its words. ``docs`` has lang and text."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent, folder = FrequentSet(filter_bits), new_work_dir(docs.sparkSession, "phrases")
    enough = F.col("n") >= least
    _count(docs, (1,), None).where(enough | F.col("fp").isNull()).write.parquet(f"{folder}/words")
    counted = docs.sparkSession.read.parquet(f"{folder}/words")
    frequent.add(counted.where("fp is not null"))
    for sizes in [(2,), tuple(range(3, longest + 1))]:
        if sizes and sizes[0] <= longest:
            frequent.add(_count(docs, sizes, frequent).where(enough))
    _texts(docs, longest, frequent).where(enough).write.parquet(f"{folder}/phrases")
    return docs.sparkSession.read.parquet(f"{folder}/phrases"), counted.where("fp is null").select("lang", "n")


def _words(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase that occurs ``a`` times is cut in two wherever it can be; ``score`` is 1000 times how
    much more often its parts, which occur ``l`` and ``r`` times among ``n`` words, stand
    together than by chance, at the cut where that is least. A phrase that never occurs outside
    a longer one is left out.
    """
    counts, totals = frequent_phrases(docs, longest, least, filter_bits)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cut = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "size", "a", "k", _words(F.col("words"), F.lit(1), F.col("k")).alias("l_part"), _words(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("r_part"))
    # In decimals, as the products may pass 64 bits.
    score = F.expr("cast(a as decimal(16,0)) * cast(n as decimal(17,0)) * 1000 div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    scored = (cut.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang").withColumn("score", score)
                 .groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("least")))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: _words(F.col("words"), i, m)))))
    held = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.join(held, ["lang", "phrase"], "left").where("longer is null or longer < a")
                  .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn("rank", rank).where(F.col("rank") <= top)
                  .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
