"""Removal of long byte strings that an earlier document already has.

The suffixes of all documents are put into buckets by their first ``GRAM`` bytes. Buckets with
suffixes of one document only are done; the others are refined by the identifiers of buckets
at later offsets, each identifier being made from two shorter ones, until suffixes agree on
``length`` bytes. Work is saved in two ways that lose nothing:

* Of the suffixes in each stretch of ``length`` bytes only the one with the smallest
  identifier goes to the first buckets. Equal strings choose equal suffixes, and all strings
  that choose the same suffix are settled together where their whole surroundings agree. The
  others are looked at one by one only if another document agrees on the next bucket
  identifier after the chosen suffix, or on the one before it.
* Documents are handled in blocks. A block settles among its own documents what it can and
  sends one document for each string, so a passage that a third of all documents share reaches
  its bucket once for each block.

The blocks of text are shuffled once, compressed; Spark reuses that exchange in all three passes.

Defined results: a null text counts as empty; texts shorter than ``length`` keep every byte.
A null id counts as the smallest one. Rows with equal ids remove nothing from each other. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 8 << 20
STEP = 1 << 16
LOW = np.uint64((1 << 20) - 1)
TOP = np.uint64(1 << 63)
LAST = np.uint64((1 << 64) - 1)
SHORT = np.uint64((1 << 16) - 1)
BYTE_IDS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
ODD = np.random.default_rng(8).integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: What a message between blocks and buckets holds.
ASKED, COVERED, OPEN = 0, 1, 2
#: Bytes kept of each 64-bit field: bucket, surroundings, short forms of the identifiers after
#: and before, document, place of the first string, number of strings, place of the suffix.
SUFFIX = (4, 5, 2, 2, 8, 4, 1, 1)
STRING = (6, 6, 8, 4)
RUN = (4, 1)
TO_BUCKET = "bucket int, block int, kind int, data binary"
TO_BLOCK = "block int, kind int, data binary"


def _pack(fields: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    planes = [np.ascontiguousarray(f.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :w].T).tobytes() for f, w in zip(fields, widths)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(messages: list[bytes], widths: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """The fields of all messages, one after another, and the number of items in each."""
    planes = [np.frombuffer(zstandard.ZstdDecompressor().decompress(m), np.uint8).reshape(sum(widths), -1) for m in messages]
    sizes = np.array([p.shape[1] for p in planes], np.int64)
    whole = np.concatenate(planes, axis=1) if planes else np.zeros((sum(widths), 0), np.uint8)
    fields, at = [], 0
    for w in widths:
        field = np.zeros((whole.shape[1], 8), np.uint8)
        field[:, :w] = whole[at : at + w].T
        fields.append(field.view(np.uint64).ravel())
        at += w
    return fields, sizes


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of buckets from those at an offset and at a later one."""
    out = a * ODD[0]
    out += b
    out ^= out >> np.uint64(31)
    out *= ODD[1]
    out ^= out >> np.uint64(29)
    return out


def _longer(ids: np.ndarray, have: int, want: int) -> np.ndarray:
    while have < want:
        shift = min(have, want - have)
        ids = _join(ids[:-shift], ids[shift:])
        have += shift
    return ids


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` successive values."""
    have = 1
    while have < width:
        shift = min(have, width - have)
        values = np.minimum(values[:-shift], values[shift:])
        have += shift
    return values


def sampled_suffixes(text: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """The chosen suffixes of documents that lie one after another in ``text``.

    Returns the fields ``bucket, around, after, before, place, count, shift``: a suffix starts
    ``shift`` bytes after ``place`` and was chosen by ``count`` successive strings from there.
    ``after`` is 0 if no string reaches the next identifier; so is ``before``.
    """
    inside = np.ones(len(text), bool)
    for k in range(1, length):
        at = ends - k
        inside[at[at >= 0]] = False
    near = np.uint64((length - GRAM) // 2)
    found: list[list[np.ndarray]] = []
    for base in range(0, len(text) - length + 1, STEP):
        part = text[base : base + STEP + length - 1]
        grams = _longer(BYTE_IDS[part], 1, GRAM)
        strings = _longer(grams, GRAM, length)
        chosen = _smallest((grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & LOW
        ok = inside[base : base + len(strings)]
        change = chosen[1:] != chosen[:-1]
        first = np.flatnonzero(ok & np.concatenate([[True], change | ~ok[:-1]]))
        last = np.flatnonzero(ok & np.concatenate([change | ~ok[1:], [True]]))
        if len(first):
            suffix = chosen[first].astype(np.int64)
            shift, count = (suffix - first).astype(np.uint64), (last - first + 1).astype(np.uint64)
            around = _join(_join(strings[first], strings[last]), (count << np.uint64(8)) + shift)
            after = grams[np.minimum(suffix + GRAM, len(grams) - 1)] % SHORT + np.uint64(1)
            before = grams[np.maximum(suffix - GRAM, 0)] % SHORT + np.uint64(1)
            found.append([
                grams[suffix], around,
                after * (shift + np.uint64(1) <= near + count), before * (shift > near),
                (first + base).astype(np.uint64), count, shift])
    return [np.concatenate(f) for f in zip(*found)] if found else [np.zeros(0, np.uint64)] * 7


def _halves(place: np.ndarray, count: np.ndarray, shift: np.ndarray, length: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The strings that hold the next identifier, and those that hold the one before."""
    early = np.minimum(count, np.maximum(shift.astype(np.int64) - (length - GRAM) // 2, 0).astype(np.uint64))
    return (place + early, count - early), (place, early)


def _groups(*keys: np.ndarray) -> np.ndarray:
    """The number of its group for each item, where equal keys lie side by side."""
    change = np.zeros(len(keys[0]), bool)
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.cumsum(change)


def _later(bucket: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has an item with the same bucket and surroundings."""
    order = np.lexsort((doc, around, bucket))
    same, doc = _groups(bucket[order], around[order]), doc[order]
    out = np.zeros(len(order), bool)
    out[order] = doc > doc[np.searchsorted(same, same)] if len(order) else False
    return out


def _open(bucket: np.ndarray, beside: np.ndarray, around: np.ndarray, doc: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether documents with other surroundings agree on the identifier beside the suffix, and
    whether the item is the first of such a group. An item without strings marks its group."""
    order = np.lexsort((beside, bucket))
    out, leads = np.zeros(len(order), bool), np.zeros(len(order), bool)
    if len(order):
        group = _groups(bucket[order], beside[order])
        starts = np.searchsorted(group, np.arange(group[-1] + 1))
        low, high = ([f.reduceat(x[order], starts) for x in (doc, around)] for f in (np.minimum, np.maximum))
        several = ((low[0] < high[0]) & (low[1] < high[1])) | (np.minimum.reduceat(count[order], starts) == 0)
        out[order] = several[group]
        leads[order[starts]] = True
    out &= beside > 0
    return out, out & leads


def _messages(to: np.ndarray, fields: list[np.ndarray], widths: tuple[int, ...]) -> Iterator[tuple[int, bytes]]:
    """One packed message for each receiver in ``to``."""
    if len(to):
        order = np.argsort(to, kind="stable")
        to, fields = to[order], [f[order] for f in fields]
        cuts = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(to[a]), _pack([f[a:b] for f in fields], widths)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [pa.field(*(name, kinds[kind])) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields))


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each batch, whose last column is their block, compressed by block."""
    for batch in batches:
        block = batch.column(batch.num_columns - 1).to_numpy()
        order = np.argsort(block, kind="stable")
        block, batch = block[order], batch.take(pa.array(order))
        cuts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]])) if len(block) else [0]
        compress = zstandard.ZstdCompressor(level=1).compress
        data = [compress(batch.slice(a, b - a).serialize()) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]], pa.int32()), pa.array(data, pa.binary())], ["block", "data"])


def _block(packed: pa.Table, schema: pa.Schema) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a block in a fixed order, their bytes in a row, where each document
    ends, and their ids in an unsigned form that sorts alike."""
    decompress = zstandard.ZstdDecompressor().decompress
    table = pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(decompress(d.as_py())), schema) for d in packed["data"]], schema)
    table = table.sort_by([("_doc", "ascending"), ("_bytes", "ascending")]).combine_chunks()
    texts = [c for c in table["_bytes"].chunks if len(c)]
    lengths = np.concatenate([np.diff(np.frombuffer(c.buffers()[1], np.int32)[c.offset : c.offset + len(c) + 1]) for c in texts]) if texts else np.zeros(0, np.int64)
    text = np.frombuffer(b"".join(memoryview(c.buffers()[2] or b"")[o[c.offset] : o[c.offset + len(c)]] for c in texts for o in [np.frombuffer(c.buffers()[1], np.int32)]), np.uint8)
    return table, text, np.cumsum(lengths, dtype=np.int64), table["_doc"].to_numpy().astype(np.int64).view(np.uint64) ^ TOP


def _ask_suffixes(docs: pa.Table, given: pa.Schema, length: int, buckets: int) -> pa.Table:
    number = docs["block"][0].as_py()
    _, text, ends, ids = _block(docs, given)
    bucket, around, after, before, place, count, shift = sampled_suffixes(text, ends, length)
    doc = ids[np.searchsorted(ends, place.astype(np.int64), side="right")]
    later, none = _later(bucket, around, doc), np.zeros(len(bucket), np.uint64)
    rows = [(number % buckets, number, COVERED, _pack([place[later], count[later]], RUN))]
    asked = []
    for beside, strings in zip((after, before), _halves(place, count, shift, length)):
        known, leads = _open(bucket, beside, around, doc, count)
        rows.append((number % buckets, number, OPEN, _pack([f[known & ~later] for f in strings], RUN)))
        # Others have to learn of a group that is open here; one marker without strings tells.
        mark = [bucket, none, none, none, none + LAST, none, none, none]
        mark[2 if beside is after else 3] = beside
        asked.append([f[leads] for f in mark])
        beside[known] = 0
    rest = ~later & ((after > 0) | (before > 0))
    asked.append([f[rest] for f in (bucket, around, after, before, doc, place, count, shift)])
    fields = [np.concatenate(f) for f in zip(*asked)]
    to = fields[0] % np.uint64(buckets)
    fields[0] = fields[0] >> np.uint64(32)
    rows += [(to, number, ASKED, data) for to, data in _messages(to, fields, SUFFIX)]
    return _table(rows, TO_BUCKET)


def _received(table: pa.Table, widths: tuple[int, ...]) -> tuple[list[tuple], list[np.ndarray], np.ndarray]:
    """Messages to pass on as they are; the fields of all others and the block of each item."""
    rows = list(zip(*(table[c].to_pylist() for c in ("block", "kind", "data"))))
    asked = [r for r in rows if r[1] == ASKED]
    fields, sizes = _unpack([r[2] for r in asked], widths)
    return [r for r in rows if r[1] != ASKED], fields, np.repeat(np.array([r[0] for r in asked], np.int64), sizes)


def _answer_suffixes(table: pa.Table, length: int) -> pa.Table:
    rows, (bucket, around, after, before, doc, place, count, shift), block = _received(table, SUFFIX)
    around = _join(around, after << np.uint64(16) | before)
    later = _later(bucket, around, doc) & (count > 0)
    found = [(COVERED, later, (place, count))]
    for beside, strings in zip((after, before), _halves(place, count, shift, length)):
        found.append((OPEN, _open(bucket, beside, around, doc, count)[0] & ~later & (count > 0), strings))
    rows += [(to, kind, data) for kind, which, run in found for to, data in _messages(block[which], [f[which] for f in run], RUN)]
    return _table(rows, TO_BLOCK)


def _runs(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    messages = [d for k, d in zip(table["kind"].to_pylist(), table["data"].to_pylist()) if k == kind]
    (place, count), _ = _unpack(messages, RUN)
    return place.astype(np.int64), count.astype(np.int64)


def _identifier(text: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Bucket identifiers of the ``length`` bytes at each place."""
    padded = np.zeros((len(place), -(-length // 8) * 8), np.uint8)
    for k in range(length):
        padded[:, k] = text[place + k]
    out = np.full(len(place), length, np.uint64)
    for word in padded.view(np.uint64).T:
        out = _join(out, _join(word, word >> np.uint64(17)))
    return out


def _ask_strings(docs: pa.Table, answers: pa.Table, given: pa.Schema, length: int, buckets: int) -> pa.Table:
    if not len(docs) or not len(answers):
        return _table([], TO_BUCKET)
    number = docs["block"][0].as_py()
    _, text, ends, ids = _block(docs, given)
    rows = [(number % buckets, number, k, d) for k, d in zip(answers["kind"].to_pylist(), answers["data"].to_pylist()) if k == COVERED]
    start, count = _runs(answers, OPEN)
    place = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum()) if len(start) else start
    doc, half = ids[np.searchsorted(ends, place, side="right")], length // 2
    head, tail = _identifier(text, place, half), _identifier(text, place + half, length - half)
    later = _later(head, tail, doc)
    if later.any():
        rows.append((number % buckets, number, COVERED, _pack([place[later], np.ones(later.sum())], RUN)))
    fields = [f[~later] for f in (head, tail, doc, place)]
    rows += [(to, number, ASKED, data) for to, data in _messages((fields[0] ^ fields[1]) % np.uint64(buckets), fields, STRING)]
    return _table(rows, TO_BUCKET)


def _answer_strings(table: pa.Table) -> pa.Table:
    rows, (head, tail, doc, place), block = _received(table, STRING)
    later = _later(head, tail, doc)
    place, block = place[later], block[later]
    rows += [(to, COVERED, data) for to, data in _messages(block, [place, np.ones(len(place))], RUN)]
    return _table(rows, TO_BLOCK)


def _cut(docs: pa.Table, answers: pa.Table, given: pa.Schema, length: int, schema: pa.Schema) -> pa.Table:
    if not len(docs):
        return schema.empty_table()
    docs, text, ends, _ = _block(docs, given)
    place, count = _runs(answers, COVERED)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + count - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    as_text = pa.types.is_string(schema.field("kept").type)
    kept, removed = [], []
    for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
        own = gone[a:b]
        if own.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            removed.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
            kept.append(text[a:b][~own].tobytes())
        else:
            removed.append([])
            kept.append(text[a:b].tobytes())
    if as_text:
        kept = [k.decode("utf-8", "ignore") for k in kept]
    columns = docs.columns[: len(schema) - 2]
    return pa.Table.from_arrays([*columns, pa.array(kept, schema[-2].type), pa.array(removed, schema[-1].type)], schema=schema)


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, block_bytes: int = BLOCK_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` with column ``text`` replaced by two: ``kept``, its remaining bytes, and
    ``removed``, the removed runs as (start, end) in bytes. Given columns of these names go.

    A byte is removed if a string of ``length`` bytes that covers it also starts in a document
    with a smaller id. Strings are judged on the given texts and never cross documents. With
    ``as_text``, ``kept`` is a string, without the bytes of characters that were cut in two.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    others = [c for c in docs.columns if c not in (text, "kept", "removed")]
    # Columns are told apart by their place, so that given names never clash with these.
    numbered = docs.select(
        *(F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(others)),
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63))).alias("_doc"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_bytes"),
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int").alias("_block"))
    given = to_arrow_schema(numbered.schema)
    by_block = numbered.mapInArrow(_pack_documents, "block int, data binary").groupBy("block")
    result = docs.select(*others, F.lit("" if as_text else b"").alias("kept"), F.lit(None).cast("array<struct<start: bigint, end: bigint>>").alias("removed")).schema
    schema = to_arrow_schema(result)

    asked = by_block.applyInArrow(lambda d: _ask_suffixes(d, given, length, blocks), TO_BUCKET)
    answers = asked.groupBy("bucket").applyInArrow(lambda t: _answer_suffixes(t, length), TO_BLOCK)
    asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(lambda d, a: _ask_strings(d, a, given, length, blocks), TO_BUCKET)
    answers = asked.groupBy("bucket").applyInArrow(_answer_strings, TO_BLOCK)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(lambda d, a: _cut(d, a, given, length, schema), result)
