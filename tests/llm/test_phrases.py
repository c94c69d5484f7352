"""Phrase mining against counts of every phrase in plain Python, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from seqstats.llm import phrases

WORDS = ["the", "The", "of", "São", "x1", "it's", "b", "b", "ß"]


def plain_collocations(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {}
    for (lang, p), a in frequent.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                key = lang, p[i : i + size]
                inside[key] = max(a, inside.get(key, 0))
    out = {}
    for (lang, p), a in frequent.items():
        if inside.get((lang, p), 0) < a:
            cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, found in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = [(None, "en"), ("", "en"), (" \t\n.", None), ("b " * 3000, "en"), ("one two  three\tfour five six. " * 40, "a-very-long-name")]
    for _ in range(400):
        words = rng.choices(WORDS, [9, 5, 5, 3, 2, 2, 1, 1, 1], k=rng.randint(1, 40))
        made.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " , "]) for w in words), rng.choice(["en", "en", "fr", None])))
    return [*made, made[9]]


@pytest.mark.parametrize("bits,top", [(26, 2000), (8, 15)])
def test_collocations_match_the_definition(spark, rows, bits, top):
    """A map of 256 bits is nearly full, so most phrases pass it and only their counts decide."""
    docs = spark.createDataFrame([(t, l, "x", 1) for t, l in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = phrases.collocations(docs, least=12, top=top, filter_bits=bits).collect()
    assert set(map(tuple, found)) == plain_collocations(rows, 5, 12, top) and len(found) > 30
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("collide", [False, True])
def test_phrases_with_equal_fingerprints_are_told_apart_by_text(rows, monkeypatch, collide):
    monkeypatch.setattr(phrases, "STEP", 50)
    if collide:  # all phrases of one length in bytes share a fingerprint
        monkeypatch.setattr(phrases.Pieces, "fingerprints", lambda self, at, size: (self.ends[at + size - 1] - self.starts[at]).astype(np.uint64))
    pieces = phrases.Pieces("en", [t or "" for t, _ in rows])
    every = phrases.FrequentSet(8)
    every.words[:] = (1 << 64) - 1
    for size in (1, 2, 4):
        found = Counter()
        for text, n in zip(*phrases.count_texts(pieces, size, every)):
            found[text.decode()] += int(n)
        plain = Counter()
        for text, _ in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                plain.update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
        assert +found == plain
