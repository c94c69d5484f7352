"""Personal data in texts: e-mail and IP addresses, card and phone numbers, credentials, names,
postal addresses and bank accounts.

The first four kinds are found by fixed patterns. Credentials have no single form, so every
long token is a candidate on which several weak labelers vote: by its shape, by a list of
known key prefixes, by a list of telling words before it, and by the punctuation around it.
Expectation-maximisation over the whole corpus estimates how reliable the labelers are, and a
linear span classifier is trained on the result. Names, addresses, bank accounts, phone numbers
without a country code and short passwords are judged in the same way, by labelers of their own
and each kind by a model of its own, as a sign may be reliable for one and not for another.
Spans are in code points, end exclusive.

Defined results: a null text counts as empty and has no spans. Repeated rows get the same
spans. An empty table gives an empty result. Work is linear in the length of a text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.contact_data import KINDS as CONTACT_KINDS
from seqstats.llm.contact_data import contact_candidates
from seqstats.llm.weak_labels import label_model, linear_classifier

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
ORDER = tuple(dict.fromkeys((*KINDS, *CONTACT_KINDS, SECRET)))
HINT = re.compile("[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+")

#: Prefixes of well-known credential formats.
KEY_PREFIX = re.compile(r"AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|AIza|eyJ")
#: Words that announce a credential.
TELLING = re.compile(r"(?i)\b(?:password|passwd|pwd|passwort|contraseña|token|secret|api[_ -]?key|key|auth|bearer|credential)s?\b\W{0,5}$")
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
SWITCH = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")
HEX = re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}")
CONTEXT = 24
#: Vote patterns of clear cases, with counts, that tell the classes apart where a corpus has few
#: candidates or only one class of them.
ANCHORS = [((1, 1, 1, 0), 20), ((1, 1, 0, 0), 20), ((1, 0, 1, 0), 20), ((1, 0, 0, 0), 20), ((0, 0, 1, 0), 20), ((-1, 0, 0, 0), 60), ((-1, 0, 0, -1), 60)]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a dotted domain, found from each ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", found.end() if found else at + 1)


def _luhn(digits: str) -> bool:
    numbers = [int(c) for c in reversed(digits)]
    return sum(numbers[::2] + [sum(divmod(2 * n, 10)) for n in numbers[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the patterned kinds, by start and then kind as listed."""
    if not HINT.search(text):
        return []
    spans = [(a, b, "email") for a, b in _emails(text)]
    spans += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def votes_on(text: str, start: int, end: int) -> tuple[int, ...]:
    """The labelers' votes on a candidate for a credential."""
    token, before = text[start:end], text[max(0, start - CONTEXT) : start]
    switches = len(SWITCH.findall(token))
    return (
        1 if switches >= 3 else -1 if not switches else 0,
        1 if KEY_PREFIX.match(token) else 0,
        1 if TELLING.search(before) else -1,
        1 if ASSIGNED.search(before) else 0,
        1 if HEX.fullmatch(token) and switches else 0,
        -1 if token.isalpha() or "/" in token else 0,
    )


def candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Long tokens outside the patterned spans, each with its votes."""
    if not HINT.search(text):
        return
    k = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            yield m.start(), m.end(), votes_on(text, m.start(), m.end())


def contacts(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, tuple[int, ...]]]:
    """Other candidates that no patterned span holds whole, each with its kind and votes."""
    starts, ends = [s[0] for s in taken], list(accumulate((s[1] for s in taken), max))
    for found in contact_candidates(text):
        k = bisect_right(starts, found[0])
        if not k or ends[k - 1] < found[1]:
            yield found


def learn_patterns(docs: DataFrame, text: str = "text") -> frozenset[tuple[str, tuple[int, ...]]]:
    """The kinds and vote patterns that the trained span classifiers take for personal data.

    Counts every candidate of the corpus by kind and vote pattern. There are at most 3^6 patterns
    of long tokens and 3^4 of each other kind, whatever the size of the corpus, so the models are
    fitted on them in the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, tuple[int, ...]]] = Counter()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                if body:
                    fixed = fixed_spans(body)
                    seen.update((SECRET, votes) for _, _, votes in candidates(body, fixed))
                    seen.update((kind, votes) for _, _, kind, votes in contacts(body, fixed))
        columns = [pa.array([kind for kind, _ in seen], pa.string()), pa.array([list(votes) for _, votes in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "votes", "n"])

    counts = docs.select(text).mapInArrow(count, "kind string, votes array<int>, n bigint").groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    found: dict[tuple[str, bool], list] = {}
    for kind, votes, n in counts.orderBy("kind", "votes").collect():
        found.setdefault((kind, len(votes) == 6), []).append((votes, n))
    return frozenset((kind, votes) for (kind, token), rows in found.items()
                     for votes in (_accepted(rows) if token else _accepted([*rows, *ANCHORS], ridge=0.01)))


def _accepted(rows: list, ridge: float = 1.0) -> frozenset[tuple[int, ...]]:
    votes, n = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    features = np.hstack([votes == 1, votes == -1])
    beta = linear_classifier(features, label_model(votes, n), n, ridge)
    return frozenset(tuple(r[0]) for r, z in zip(rows, features @ beta[:-1] + beta[-1]) if z > 0 and sum(r[0]) > 0)


def all_spans(text: str, accepted: frozenset[tuple[str, tuple[int, ...]]]) -> list[tuple[int, int, str]]:
    """Patterned spans and accepted candidates of a text, by start.

    National phone numbers are of kind ``tel``, as ``phone`` has a fixed pattern.
    """
    fixed = fixed_spans(text)
    found = fixed + [(a, b, SECRET) for a, b, votes in candidates(text, fixed) if (SECRET, votes) in accepted]
    found += [(a, b, kind) for a, b, kind, votes in contacts(text, fixed) if (kind, votes) in accepted]
    return sorted(found, key=lambda s: (s[0], ORDER.index(s[2])))


def _by_text(docs: DataFrame, text: str, kind: str, value: Callable[[str], object], typ: pa.DataType) -> DataFrame:
    """``docs`` with column ``text`` replaced by ``value`` of it, of Spark type ``kind``."""
    at = docs.columns.index(text)
    schema = ", ".join(f"`{f.name}` {kind if f.name == text else f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([value(x) for x in columns[at].to_pylist()], typ)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, schema)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)``: the spans of each whole text as an array of (start, end, kind)."""
    accepted = learn_patterns(docs, text)
    typ = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    spans = lambda body: [{"start": a, "end": b, "kind": k} for a, b, k in all_spans(body or "", accepted)]
    return _by_text(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("spans")), "spans", "array<struct<start: bigint, end: bigint, kind: string>>", spans, typ)


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; null texts stay null.

    Overlapping spans are replaced as one, named for the first.
    """
    accepted = learn_patterns(docs, text)

    def redact(body: str | None) -> str | None:
        if not body or not (spans := all_spans(body, accepted)):
            return body
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [body[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return "".join([*parts, body[done:]])

    return _by_text(docs, text, "string", redact, pa.string())
