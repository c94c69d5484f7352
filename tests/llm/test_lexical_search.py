"""Ranked search against scores computed document by document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from seqstats.llm import lexical_search
from seqstats.llm.lexical_search import rank_documents

WORDS = [f"w{i}" for i in range(60)] + ["Éa", "éa", "x1"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_ranks(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            scores.append((-s, -math.inf if doc_id is None else doc_id))
        out += [(item, rank, None if d == -math.inf else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block,first", [(1 << 15, 32), (37, 2)])
def test_ranks_match_the_definition(spark, monkeypatch, block, first):
    monkeypatch.setattr(lexical_search, "MOST_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", first)
    rng = random.Random(8)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    texts = [None, "", "...", "w1 " * 20_000] + [rng.choice(" -\n").join(rng.choices(WORDS, weights, k=rng.randint(1, 60))) for _ in range(500)]
    docs = [*zip(rng.sample(range(10**6), len(texts)), texts), (None, texts[9])]
    docs += docs[5:40] + [(i + 10**7, t) for i, t in docs[:90]]
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 25)))) for i in range(25)]
    items += [(1, "w2 w2 W2 w9"), (1, "w2 w2 W2 w9"), (77, None), (78, ""), (79, "unheard"), (None, "w5, w6"), (80, "w0")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, query string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, rank int")
    expected = plain_ranks(docs, [(i, t) for i, t in items if t is not None])
    assert sorted(map(tuple, rank_documents(frame, asked).collect()), key=repr) == expected
    if block == 37:
        assert sorted(map(tuple, rank_documents(frame, asked, group_bytes=900).collect()), key=repr) == expected


def test_empty_tables_and_texts_without_terms(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == rank_documents(docs.where("doc_id = 2"), items).count() == 0
    assert rank_documents(docs, items).count() == 1
