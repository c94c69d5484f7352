"""Toxicity scores from weak voters.

Words, and beginnings of words, that occur almost only in documents marked toxic, and so often
that chance does not explain it, form the lists of many lexicon and pattern voters. They are counted over all labelled documents, so that
words of rare languages and topics are listed too. On a sample of these documents, a generative label model estimates how reliable the
voters are and how far they repeat each other, and a linear classifier is trained on its
posterior labels.

Defined results: a null text counts as empty; without any listed word a text gets the lowest
score. Labels that are null or belong to no document teach nothing. Repeated rows get equal
scores. An empty table gives an empty result, and without labels every score is 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.weak_labels import label_model, linear_classifier
from seqstats.session import checkpoint_root

#: The label model and the classifier, not the lists, are fitted on so many labelled documents
#: at most, chosen by a hash of their id.
SAMPLE = 20_000
#: The least number of toxic documents that have a listed term, and their least share among all
#: documents that have it.
LEAST_DOCUMENTS = 3
PRECISION = 0.9
#: Terms that a task counts before it hands its counts on.
COUNTED = 1_000_000
#: A term is a whole word (0) or a beginning of so many letters; each kind has ``SLICES`` lists.
KINDS = (0, 4, 5, 6)
SLICES = 4
WORD = re.compile(r"[^\W\d_]+")


def terms(text: str) -> list[set[str]]:
    """The words of a text in lower case, and their beginnings, by kind."""
    words = set(WORD.findall(text.lower()))
    return [words, *({w[:k] for w in words if len(w) >= k} for k in KINDS[1:])]


@dataclass(frozen=True)
class ToxicityModel:
    lists: tuple[dict[str, int], ...]
    weights: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """Each voter's vote (1 or none), and how many listed terms the text has."""
        out = np.zeros(len(KINDS) * SLICES + 1)
        if text:
            for found, listed in zip(terms(text), self.lists):
                for term in found & listed.keys():
                    out[listed[term]] = 1
                    out[-1] += 1
        out[-1] = np.log1p(out[-1])
        return out

    def score(self, text: str | None) -> float:
        z = self.features(text) @ self.weights[:-1] + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _telling(counts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The terms in ``counts`` (kind, term, clean, toxic) that chance does not make so toxic.

    Among ``n`` documents drawn at random from all ``labelled`` ones, a share of toxic documents as
    high as the term's, or higher, has a probability of exp(-n * divergence) at most. It has to be
    below one in the number of terms of that kind, so that chance lists one of them at most. The
    more labels are toxic, the more documents a term needs.
    """
    share = F.lit(labelled.agg(F.avg(F.col("toxic").cast("int"))).head()[0] or 0.0)
    n = F.col("toxic") + F.col("clean")
    own = F.col("toxic") / n
    part = lambda a, b: F.when(a > 0, a * F.ln(F.try_divide(a, b))).otherwise(F.lit(0.0))
    divergence = part(own, share) + part(1 - own, 1 - share)
    per_kind = counts.groupBy("kind").agg(F.count("*").alias("terms"))
    return counts.join(F.broadcast(per_kind), "kind").where((own >= PRECISION) & (own > share) & (n * divergence > F.ln("terms")))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Equal texts with equal labels count once: the first id stands for them, and rows that
    repeat it share its count. Ids and hashes of these texts are written to the checkpoint folder.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    chosen = (
        texts.select("doc_id", "hash").join(known, "doc_id").groupBy("hash", "toxic", "doc_id").agg(F.count("*").alias("n"))
        .groupBy("hash", "toxic").agg(F.min(F.struct("doc_id", "n")).alias("first")).select("first.*", "hash", "toxic").checkpoint()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[dict, dict] = defaultdict(float), defaultdict(float)

        def counted() -> pa.RecordBatch:
            keys = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.string()), *(pa.array([s.get(k, 0.0) for k in keys], pa.float64()) for s in seen)], ["kind", "term", "clean", "toxic"])

        for batch in batches:
            for text, toxic, n in zip(*(column.to_pylist() for column in batch.columns)):
                for kind, found in zip(KINDS, terms(text)):
                    for term in found:
                        seen[toxic][kind, term] += 1 / n
                if len(seen[0]) + len(seen[1]) > COUNTED:
                    yield counted()
                    seen[0].clear(), seen[1].clear()
        yield counted()

    whole = lambda name: F.round(F.sum(name)).cast("bigint").alias(name)
    counts = texts.join(chosen, ["doc_id", "hash"]).select("text", "toxic", "n").mapInArrow(count, "kind int, term string, clean double, toxic double").groupBy("kind", "term").agg(whole("clean"), whole("toxic"))
    listed = _telling(counts.where(F.col("toxic") >= LEAST_DOCUMENTS).checkpoint(), chosen).select("kind", "term").collect()
    lists = tuple({r.term: i * SLICES + crc32(r.term.encode()) % SLICES for r in listed if r.kind == kind} for i, kind in enumerate(KINDS))
    silent = ToxicityModel(lists, np.zeros(len(KINDS) * SLICES + 2))
    if not listed:
        silent.weights[-1] = -30
        return silent

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([silent.features(t).tolist() for t in batch.column(0).to_pylist()], pa.list_(pa.float64()))], ["features"])

    sample_ids = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "hash", "toxic").limit(sample).select("doc_id", "hash", "toxic"))
    seen = texts.join(sample_ids, ["doc_id", "hash"]).select("text", "toxic").distinct().select("text").mapInArrow(vote, "features array<double>").groupBy("features").count().orderBy("features").collect()
    features, n = np.array([r[0] for r in seen]), np.array([r[1] for r in seen], float)
    posterior = label_model(features[:, :-1].astype(int), n)
    return ToxicityModel(lists, linear_classifier(features, posterior, n))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t) for t in batch.column(1).to_pylist()], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, "doc_id bigint, score double")
