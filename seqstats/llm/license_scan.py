"""Licenses and rights notices in documents.

Hundreds of ordered patterns (``license_rules``) run over the words of each whole text. A pattern
is tried only where its keyword occurs. Detections of different rules overlap a lot: a notice
names a license, whose name holds that of another. So a detection is dropped if it lies inside
one of an earlier rule. ``PHRASES`` are exact phrases that are reported wherever they stand,
whatever the rules find around them.

Each document is scanned on its own, in one pass without a shuffle. Defined results: a null or
empty text has no words and no findings. Repeated rows get equal results. An empty table gives an
empty result. Columns beyond the id and the text are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.license_rules import RULES, Rule, parse_rules
from seqstats.llm.words import byte_table, single_spaced

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a phrase is by itself.
PHRASE_CONFIDENCE = 0.4
#: ASCII characters other than digits and letters separate words.
WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
FOUND = "doc_id bigint, n_words bigint, findings array<struct<label:string,start:bigint,end:bigint,confidence:double,phrase:boolean>>"


class LicenseScanner:
    """Compiled rules. Texts are bytes that start and end with a space, like every word in them."""

    def __init__(self, rules: Sequence[Rule], phrases: dict[str, str]):
        whole = lambda pattern: re.compile(f" {pattern}(?= )".encode())
        self.rules = [(whole(f"(?:{r.pattern})" if "|" in r.pattern else r.pattern), r) for r in rules]
        self.phrases = [(phrase.encode(), whole(re.escape(phrase)), label) for phrase, label in phrases.items()]
        self.keywords = ahocorasick.Automaton()
        for r in rules:
            self.keywords.add_word(r.keyword, r.keyword)
        self.keywords.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """The number of words, and ``(label, start, end, confidence, phrase)`` of each finding
        with its span in words."""
        body = single_spaced(b" " + (text or "").encode().translate(WORDS) + b" ")
        spaces = None
        held = {keyword for _, keyword in self.keywords.iter(body.decode())} if self.rules else ()
        found = [(r.label, spans, r.confidence, False) for pattern, r in self.rules if r.keyword in held and len(spans := _spans(pattern, body))]
        kept = [(label, spans[_outside(spans, [s for _, s, *_ in found[:i]])], *rest) for i, (label, spans, *rest) in enumerate(found)]
        kept += [(label, _spans(pattern, body), PHRASE_CONFIDENCE, True) for phrase, pattern, label in self.phrases if phrase in body]
        out = []
        for label, spans, confidence, phrase in kept:
            if len(spans):
                if spaces is None:
                    spaces = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
                out += [(label, a, b, confidence, phrase) for a, b in np.searchsorted(spaces, spans).tolist()]
        return body.count(b" ") - 1, out


def _spans(pattern: re.Pattern[bytes], body: bytes) -> np.ndarray:
    return np.array([m.span() for m in pattern.finditer(body)], np.int64).reshape(-1, 2)


def _outside(spans: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """Which spans lie inside none of the earlier rules' spans. Those of one rule are disjoint and
    ascending, so only the last one that starts no later can hold a span."""
    free = np.ones(len(spans), bool)
    for other in earlier:
        at = np.searchsorted(other[:, 0], spans[:, 0], side="right") - 1
        free &= (at < 0) | (other[at, 1] < spans[:, 1])
    return free


def scan_licenses(docs: DataFrame, rules: str = RULES, phrases: dict[str, str] = PHRASES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, findings)``: each finding has its label, its span in words (from 0, end
    exclusive), how sure it is, and whether it is one of the exact ``phrases``."""
    parsed = parse_rules(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(parsed, phrases)
        names = ("label", "start", "end", "confidence", "phrase")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())))))
        for batch in batches:
            rows = [scanner.scan(t.as_py()) for t in batch.column(1)]
            findings = pa.array([[dict(zip(names, f)) for f in found] for _, found in rows], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in rows], pa.int64()), findings], ["doc_id", "n_words", "findings"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, FOUND)
