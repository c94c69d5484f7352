"""The languages of a document as a mixture.

Counts of letter trigrams over all training documents give each language a likelihood for
every trigram. For a document, expectation-maximisation estimates which share of its trigrams
comes from which language. A further language is accepted only if the likelihood gains more
than a penalty that grows with the length of the text.

Defined results: a text that is null or has no letter is ``und`` with score 0, and so is every
text if there is nothing to learn from. Repeated rows get equal answers. An empty table gives
an empty result. Documents without a language, or whose text is null, teach nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Trigrams are told apart by a hash of so many values, which bounds the size of the model.
GRAMS = 1 << 17
SMOOTHING = 0.1
ROUNDS = 12
#: Gain in log-likelihood per trigram and language that a further language has to exceed, and
#: the part of it that does not depend on the length.
PENALTY = 0.01
FIXED_PENALTY = 5.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigrams(text: str) -> np.ndarray:
    """The hashed trigrams of a text with at least one letter in the middle.

    Everything that is not a letter counts as the same gap between words.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0)
    grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return ((grams ^ (grams >> np.uint32(15))) % np.uint32(GRAMS))[letter[1:-1]]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the log-likelihood of each trigram (rows) in each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = seen.setdefault(name, np.zeros(GRAMS, np.int64))
                np.add.at(total, trigrams(body), 1)
        for name, total in seen.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int32)), pa.array(total[gram])], ["lang", "gram", "n"])

    usable = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    counts = usable.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((GRAMS, len(names)), SMOOTHING)
    if names:
        where = {name: i for i, name in enumerate(names)}
        table[counts["gram"].to_numpy(), [where[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0))


def _shares(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    if len(shares) > 1:
        for _ in range(ROUNDS):
            shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / counts.sum()
    return shares, float(counts @ np.log(likelihood @ shares))


def mixture(text: str | None, logs: np.ndarray) -> dict[int, float]:
    """The accepted languages (columns of ``logs``) of a text and their shares."""
    grams, counts = np.unique(trigrams(text or ""), return_counts=True)
    if not len(grams) or not logs.shape[1]:
        return {}
    rows = logs[grams]
    likelihood = np.exp(rows - rows.max(axis=1, keepdims=True))
    order = np.argsort(-_shares(likelihood, counts)[0], kind="stable")
    chosen = [int(np.argmax(counts @ rows))]
    shares, reached = _shares(likelihood[:, chosen], counts)
    for k in order.tolist():
        if k in chosen:
            continue
        more, further = _shares(likelihood[:, [*chosen, k]], counts)
        if further - reached <= FIXED_PENALTY + PENALTY * counts.sum():
            break
        chosen, shares, reached = [*chosen, k], more, further
    return dict(zip(chosen, shares.tolist()))


def identify_languages(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``(doc_id, languages)``: for each document of ``docs`` its languages and their shares,
    largest first. The model is learned from the rows for which ``learn_from`` holds."""
    names, logs = learn_languages(docs.where(learn_from), text, lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(((names[k], s) for k, s in mixture(x, logs).items()), key=lambda x: (-x[1], x[0])) for x in batch.column(1).to_pylist()]
            rows = [[{"lang": a, "share": min(1.0, b)} for a, b in f] or [{"lang": UNKNOWN, "share": 0.0}] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))], ["doc_id", "languages"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, "doc_id bigint, languages array<struct<lang: string, share: double>>")
