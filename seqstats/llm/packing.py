"""Packing of documents into training sequences of a fixed number of tokens.

Every document is encoded once; documents longer than a sequence are cut into pieces. Pieces
are dealt to groups and packed there by best-fit decreasing. Dual-feasible functions give a
lower bound on the number of sequences that a group needs. A group that reaches its bound is
certified and gives up only its emptiest sequence; the others give up all sequences with room
left. What was given up is exchanged between new groups of the same size and packed again, as
long as that saves sequences. No group ever holds more than some 20,000 pieces.

Defined results: a null text counts as empty and is one end token long. Repeated rows are
packed like different documents. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqstats.session import checkpoint_root

SEQUENCE = 4096
END = 1
#: Pieces in a group at most, on average.
GROUP = 20_000
#: Packing ends when an exchange saves less than this share of the sequences given up.
WORTHWHILE = 0.01
#: Room, as a share of a sequence, above which a sequence of an uncertified group is given up.
ROOM = 0.002
REMEMBERED = 900_000
#: Marks that often follow a word.
MARKS = ".,;:!?"
SPACE = re.compile("[ \t-\r]+")
#: Letters whose lower case depends on their surroundings or falls apart.
CONTEXTUAL = re.compile("[\u03a3\u0130]")
#: White space for str.split, but not for tokenizers.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: How byte-level tokenizers write a byte: as itself where it is a visible Latin-1 character,
#: and by the characters from 256 on for the rest, in order.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, made when first asked for.

    The tokenizer never joins words across white space. Words of letters, and the marks after
    them, are pieces of their own and go straight to its model; all others take the whole way.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = unicodedata.normalize("NFC", word).lower()
        stem = plain.rstrip(MARKS)
        if stem.isalpha() and not CONTEXTUAL.search(word):
            ids = [t.id for part in (stem, plain[len(stem) :]) if part for t in self.model.tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = self[word] = array("I", ids).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        words = SPACE.split(text) if any(c in text for c in NOT_SPACE) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordIds:
    """One encoder for each Python worker, so that it remembers words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def document_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end token, cut
    where they exceed ``sequence``. ``tokenizer`` is a path that every executor must have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for doc, body in zip(ids, texts):
                data = encoder.encode(body or "") + END.to_bytes(4, "little")
                for k, start in enumerate(range(0, len(data), 4 * sequence)):
                    part = data[start : start + 4 * sequence]
                    rows.append((doc, k, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, sequence: int = SEQUENCE) -> np.ndarray:
    """The sequence of each piece by best-fit decreasing: longest first, each into the fullest
    sequence that still has room for it."""
    places, room, count = np.zeros(len(lengths), np.int64), [], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        if at == len(room):
            left, bin_ = sequence - length, count
            count += 1
        else:
            left, bin_ = room.pop(at)
            left -= length
        if left:
            insort(room, (left, bin_))
        places[i] = bin_
    return places


def least_sequences(lengths: np.ndarray, sequence: int = SEQUENCE) -> int:
    """A lower bound on the number of sequences that any packing needs.

    For a threshold t, pieces above ``sequence - t`` count as whole sequences and those below t
    as nothing; every such change of the lengths keeps feasible packings feasible.
    """
    sizes = np.sort(lengths)
    total = np.concatenate([[0], np.cumsum(sizes)])
    steps = np.unique(np.concatenate([[0], sizes[sizes <= sequence // 2]]))
    low, high = np.searchsorted(sizes, steps, "left"), np.searchsorted(sizes, sequence - steps, "right")
    bounds = (len(sizes) - high) * sequence + total[high] - total[low]
    return int(-(-bounds.max() // sequence)) if len(sizes) else 0


def _packer(sequence: int, final: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda pieces: _pack_group(pieces, sequence, final)


def _pack_group(pieces: pd.DataFrame, sequence: int, final: bool) -> pd.DataFrame:
    lengths = pieces["length"].to_numpy()
    bins = best_fit(lengths, sequence)
    room = sequence - np.bincount(bins, weights=lengths).astype(np.int64)
    if final:
        given_up = np.zeros(len(room), bool)
    elif len(room) == least_sequences(lengths, sequence):
        given_up = (np.arange(len(room)) == room.argmax()) & (room > 0)
    else:
        given_up = room > ROOM * sequence
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.searchsorted(bins[order], bins[order])
    offset = np.empty(len(bins), np.int64)
    offset[order] = ends - lengths[order] - (ends - lengths[order])[first]
    return pieces.assign(bin=bins, offset=offset, open=given_up[bins])


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place.

    Only lengths move between groups. The pieces, about 40 bytes each, and those that are
    exchanged are written to the checkpoint folder.
    """
    checkpoint_root(docs.sparkSession)
    left = document_pieces(docs, tokenizer, doc_id, text, sequence).checkpoint()
    groups = max(1, -(-left.count() // GROUP))
    done, step = [], 0
    before = float("inf")
    while True:
        dealt = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(step)), F.lit(groups)).cast("int"))
        final = groups == 1
        packed = dealt.groupBy("group").applyInPandas(
            _packer(sequence, final), f"{PIECES}, group int, bin bigint, offset bigint, open boolean").checkpoint()
        place = ((F.lit(step).cast("bigint") * (1 << 56)) + F.col("group").cast("bigint") * (1 << 24) + F.col("bin")).alias("sequence_id")
        # Each sequence has one piece at its start.
        used, given_up, pieces = packed.selectExpr("count_if(offset = 0)", "count_if(offset = 0 and open)", "count_if(open)").head()
        last = final or used > (1 - WORTHWHILE) * before
        done.append((packed if last else packed.where("not open")).select("doc_id", "piece", "start", "length", "ids_crc32", place, "offset"))
        if last or not given_up:
            return reduce(DataFrame.unionAll, done)
        left = packed.where("open").select("doc_id", "piece", "start", "length", "ids_crc32")
        groups, step, before = -(-pieces // GROUP), step + 1, given_up
