"""Counting which items follow which, on Arrow batches inside a task.

Sequences are lists of items of any type that Arrow can compare. A pair is held as one 64-bit
number, the position of its item and of its neighbor in the list of items that the task knows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Items read before they are dealt out, pairs counted at once, and entries in a batch of results.
BLOCK, CHUNK, ROWS = 1 << 20, 1 << 22, 1 << 17

#: Tells for every item of an array whether (or to which part) it belongs.
Owner = Callable[[pa.Array], np.ndarray]


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every span, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _coded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Length of every list, its items as places in the third value, and these different items."""
    flat = lists.flatten()
    if not pa.types.is_dictionary(flat.type):
        flat = flat.dictionary_encode("encode")
    return (pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64),
            flat.indices.to_numpy(zero_copy_only=False).astype(np.int64), flat.dictionary)


def range_of(bounds: list) -> Owner:
    """Items belong to the range of the last of the ascending ``bounds`` that is not above them."""
    def owner(items: pa.Array) -> np.ndarray:
        part = np.zeros(len(items), np.int64)
        for bound in bounds:
            part += pc.fill_null(pc.greater_equal(items, pa.scalar(bound, items.type)), False).to_numpy(zero_copy_only=False)
        return part
    return owner


def deal(batches: Iterator[pa.RecordBatch], owner: Owner) -> Iterator[pa.RecordBatch]:
    """Rows ``part, data``: every part gets the sequences that hold one of its items, from the first
    of these on. ``data`` is an Arrow stream, which names each different item once."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch.column(0).drop_null())
        size += len(waiting[-1].flatten())
        if size >= BLOCK:
            yield from _dealt(pa.concat_arrays(waiting), owner)
            waiting, size = [], 0
    if size:
        yield from _dealt(pa.concat_arrays(waiting), owner)


def _dealt(lists: pa.ListArray, owner: Owner) -> Iterator[pa.RecordBatch]:
    lengths, codes, items = _coded(lists)
    n, ends = len(lengths), np.cumsum(lengths)
    key, first = np.unique(owner(items)[codes] * n + np.repeat(np.arange(n), lengths), return_index=True)
    size = ends[key % n] - first
    key, first, size = (x[size > 1] for x in (key, first, size))
    for part in np.unique(key // n):
        here = slice(*np.searchsorted(key, [part * n, (part + 1) * n]))
        sent = codes[_spans(first[here], size[here])]
        # Short numbers, the smallest for the most frequent items, compress best.
        times = np.bincount(sent, minlength=len(items))
        used = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
        place = np.zeros(len(items), np.min_scalar_type(len(used)))
        place[used] = np.arange(len(used))
        flat = pa.DictionaryArray.from_arrays(pa.array(place[sent]), items.take(pa.array(used)))
        offsets = np.concatenate([[0], np.cumsum(size[here])]).astype(np.int32)
        data = pa.record_batch({"items": pa.ListArray.from_arrays(pa.array(offsets), flat)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, data.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(data)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def received(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.ListArray]]:
    """The part and the sequences of every row that :func:`deal` made."""
    for batch in batches:
        for part, data in zip(batch.column("part").to_pylist(), batch.column("data")):
            with pa.ipc.open_stream(data.as_buffer()) as stream:
                yield part, stream.read_next_batch().column(0)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Every different one of the sorted ``keys`` with its number or the sum of its ``counts``."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[starts], np.diff(starts, append=len(keys))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class PairCounter:
    """Counts ``N(a, b)``, the number of ``b`` after the first ``a`` of a sequence, for some items ``a``.

    Memory holds each different pair once or twice, however many sequences are added."""

    def __init__(self) -> None:
        self.items: pa.Array | None = None
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []

    def _places(self, items: pa.Array) -> np.ndarray:
        """Where ``items`` stand among the known ones; new ones are added."""
        if self.items is None:
            self.items = items.slice(0, 0)
        place = pc.index_in(items, value_set=self.items)
        new = items.filter(place.is_null())
        known = len(self.items)
        self.items = pa.concat_arrays([self.items, new])
        out = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        out[out < 0] = known + np.arange(len(new))
        return out

    def add(self, lists: pa.ListArray, owned: Owner) -> None:
        """Count the pairs whose item is ``owned``."""
        lengths, codes, items = _coded(lists)
        own, ends = owned(items)[codes], np.cumsum(lengths)
        codes = self._places(items)[codes]
        places = np.flatnonzero(own)
        record = np.repeat(np.arange(len(lengths)), lengths)[places]
        _, i = np.unique(record << 32 | codes[places], return_index=True)
        first, size = places[i], ends[record[i]] - places[i] - 1
        chunk = np.cumsum(size) // CHUNK
        for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(chunk)) + 1):
            pairs = np.repeat(codes[first[part]] << 32, size[part]) | codes[_spans(first[part] + 1, size[part])]
            pairs.sort()
            pairs, n = _summed(pairs)
            other = pairs >> 32 != pairs & 0xFFFFFFFF
            self._merge(pairs[other], n[other])

    def _merge(self, pairs: np.ndarray, n: np.ndarray) -> None:
        self.runs.append((pairs, n))
        while len(self.runs) > 1 and len(self.runs[-2][0]) < 2 * len(self.runs[-1][0]):
            self._join_last()

    def _join_last(self) -> None:
        (a, m), (b, n) = self.runs.pop(), self.runs.pop()
        pairs = np.concatenate([a, b])
        order = np.argsort(pairs, kind="stable")
        self.runs.append(_summed(pairs[order], np.concatenate([m, n])[order]))

    def _sorted(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The items in order, and the pairs by item and neighbor with their counts."""
        while len(self.runs) > 1:
            self._join_last()
        if not self.runs:
            return pa.array([]), np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = pc.sort_indices(self.items).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pairs, n = self.runs.pop()
        pairs = rank[pairs >> 32] << 32 | rank[pairs & 0xFFFFFFFF]
        by = np.argsort(pairs)
        return self.items.take(pa.array(order)), pairs[by], n[by]

    def pairs(self, least: float = 0) -> Iterator[pa.RecordBatch]:
        """``item, neighbor, n, total`` in order, where ``n`` is ``least`` or more; ``total`` is the sum
        of all the item's counts."""
        items, pairs, n = self._sorted()
        first, size = _summed(pairs >> 32)
        total = np.repeat(np.add.reduceat(n, np.cumsum(size) - size), size) if len(n) else n
        enough = n >= least
        pairs, n, total = pairs[enough], n[enough], total[enough]
        for k in range(0, len(pairs), ROWS):
            part = pairs[k:k + ROWS]
            yield pa.record_batch({"item": items.take(pa.array(part >> 32)), "neighbor": items.take(pa.array(part & 0xFFFFFFFF)),
                                   "n": pa.array(n[k:k + ROWS]), "total": pa.array(total[k:k + ROWS])})

    def stripes(self, frequencies: bool) -> Iterator[pa.RecordBatch]:
        """``item, stripe`` in order: the item's neighbors with their counts or with these divided
        by their sum. The most frequent come first, then neighbors are in order: equal numbers that
        stand together take next to no space in a file, and most pairs occur once."""
        items, pairs, n = self._sorted()
        by = np.lexsort((-n, pairs >> 32))
        pairs, n = pairs[by], n[by]
        first, size = _summed(pairs >> 32)
        ends = np.cumsum(size)
        if frequencies and len(n):
            n = n / np.repeat(np.add.reduceat(n, ends - size), size)
        for rows in np.split(np.arange(len(first)), np.flatnonzero(np.diff(ends // ROWS)) + 1) if len(first) else []:
            start, end = ends[rows[0]] - size[rows[0]], ends[rows[-1]]
            offsets = np.concatenate([[0], ends[rows] - start]).astype(np.int32)
            stripe = pa.MapArray.from_arrays(pa.array(offsets), items.take(pa.array(pairs[start:end] & 0xFFFFFFFF)), pa.array(n[start:end]))
            yield pa.record_batch({"item": items.take(pa.array(first[rows])), "stripe": stripe})
