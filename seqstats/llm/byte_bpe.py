"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can come last in its
encoding. Keeping that token for each prefix gives the whole encoding by walking back from the
end, and lets more bytes be appended, or an edited tail be encoded anew, without touching what
comes before.

Defined results: a null text counts as empty and has no tokens; repeated rows are encoded
alike; an empty table gives an empty result. Any text round-trips to its bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' tokenizer splits a text into pieces.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space beside a space; texts without it can be cut at every space.
WIDE_SPACE = regex.compile(r"\s \s?|(?:^| )\s|\s$")
NEVER = 1 << 60
#: Chunks, and pieces, that a Python worker remembers. When there are more, it forgets those
#: longer than ``SHORT`` characters, which are the rarer ones, and then all.
REMEMBERED = 300_000
SHORT = 7
#: Texts whose new chunks are encoded together.
TEXTS = 1000


class PrefixEncoder:
    """Encodes pieces of text by the given token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.tails = {t[k:] for t in ranks for k in range(len(t))}
        self.fits: dict[int, bool] = {}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if len(token) == 1:
            return None
        parts, limit = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The tokens that were at the right (or left) end while ``token`` was built up, each
        with the rank of the merge that used it."""
        found = self.edges.get((token, right))
        if found is None:
            found, part, used = [], self.tokens[token], NEVER
            while part is not None:
                found.append((part, used))
                used, halves = self.ranks[part], self._halves(part)
                part = halves[right] if halves else None
            self.edges[token, right] = found
        return found

    def follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after ``a``: no merge across their border comes
        before the merges that build them. Of equal merges, the left one comes first."""
        get = self.ranks.get
        lefts, rights = self._edge(a, True), self._edge(b, False)
        for x, used_x in lefts:
            for y, used_y in rights:
                rank = get(x + y)
                if rank is not None and rank < used_x and rank <= used_y:
                    return False
        return True

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece``, from length 1 on.

        ``known`` holds the answers for a prefix of ``piece`` that was encoded before.
        """
        get, tails, fits = self.ranks.get, self.tails, self.fits
        last = list(known or ())
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                part = piece[start:end]
                if part not in tails:
                    break
                token = get(part)
                if token is None:
                    continue
                if start:
                    pair = last[start - 1] << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.follows(last[start - 1], token)
                    if not fit:
                        continue
                last.append(token)
                break
        return last

    def read_back(self, piece: bytes, last: list[int]) -> list[int]:
        """The encoding of ``piece`` from the last tokens of its prefixes."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        end, out = len(piece), []
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        return self.read_back(piece, self.last_tokens(piece))

    def encode_many(self, pieces: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each piece with its encoding; in sorted order, each starts from what it shares with
        the one before."""
        before, last = b"", []
        for piece in sorted(pieces):
            same = 0
            for x, y in zip(before, piece):
                if x != y:
                    break
                same += 1
            last = self.last_tokens(piece, last[:same])
            before = piece
            yield piece, self.read_back(piece, last)


def _recent(known: dict[str, bytes]) -> dict[str, bytes]:
    if len(known) <= REMEMBERED:
        return known
    short = {k: v for k, v in known.items() if len(k) <= SHORT}
    return short if len(short) <= REMEMBERED // 2 else {}


class ChunkIds:
    """Encodings of chunks as little-endian 32-bit ids, remembered from text to text.

    A chunk is what stands between two spaces and includes the space before it. No piece
    reaches across the start of a chunk unless other white space stands beside that space.
    """

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = {p.encode(): p for p in pieces if p not in self.pieces}
        for piece, ids in self.encoder.encode_many(list(new)):
            self.pieces[new[piece]] = array("I", ids).tobytes()

    def _learn_chunks(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.chunks]
        pieces = PIECES.findall(" " + " ".join(new)) if new else []
        self._learn_pieces(set(pieces))
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "] + [len(pieces)]
        ids = list(map(self.pieces.__getitem__, pieces))
        for chunk, a, b in zip(new, starts, starts[1:]):
            self.chunks[chunk] = ids[a] if b == a + 1 else b"".join(ids[a:b])

    def encode(self, texts: list[str]) -> list[bytes]:
        self.chunks, self.pieces = _recent(self.chunks), _recent(self.pieces)
        if len(self.encoder.fits) > REMEMBERED:
            self.encoder.fits.clear()
        cut = [None if not t or WIDE_SPACE.search(t) else t.split(" ") for t in texts]
        self._learn_chunks(set().union(*(c[1:] for c in cut if c)))
        heads = [PIECES.findall(c[0] if c else t) for c, t in zip(cut, texts)]
        self._learn_pieces(set().union(*heads))
        piece, chunk = self.pieces.__getitem__, self.chunks.__getitem__
        return [b"".join(map(piece, head)) + b"".join(map(chunk, c[1:] if c else ())) for head, c in zip(heads, cut)]


def rank_table(lines: list[str]) -> dict[bytes, int]:
    """Token ranks from the lines of a rank file: token in base 64, a space, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkIds:
    """One encoder for each Python worker, so that it remembers chunks from task to task."""
    with open(path) as lines:
        return ChunkIds(PrefixEncoder(rank_table(lines.readlines())))


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    with open(path) as lines:
        return {rank: token for token, rank in rank_table(lines.readlines()).items()}


def encode_documents(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the tokens of each whole text, as little-endian 32-bit numbers in one
    binary value. ``ranks`` is the path of the rank file, which every executor must have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                ids = encoder.encode([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes as column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks).__getitem__
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                texts = [b"".join(map(token, memoryview(ids).cast("I"))) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text binary")


def rank_file(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
