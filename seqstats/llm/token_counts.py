"""Token counts of the sections of documents.

Each document is encoded once, as a whole, so that its counts add up to what a model will see.
The tokens' byte spans are then joined with the spans of the sections, here the lines of the
text. A token that crosses a border is allocated by a stated rule.

Defined results: a null or empty text has one empty section without tokens. A line feed
belongs to the line that it ends. Repeated rows get equal counts. An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqstats.llm.byte_bpe import PIECES, PrefixEncoder, rank_table

#: Which section gets a token that lies in several: that of its first or of its last byte.
RULES = ("first", "last")
#: Longer white space overflows the stack of the library that encodes all other texts.
LONG_SPACE = re.compile(r"\s{10000}")


class TokenEnds:
    """Finds where the tokens of a text end."""

    def __init__(self, ranks: dict[bytes, int]):
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.library = tiktoken.Encoding("ranks", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.prefixes = PrefixEncoder(ranks)

    def find(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            ids = [i for piece in PIECES.findall(text) for i in self.prefixes.encode(piece.encode())]
        else:
            ids = self.library.encode_ordinary(text)
        return np.cumsum(self.lengths[np.array(ids, np.int64)])


@lru_cache(maxsize=2)
def _encoder(path: str) -> TokenEnds:
    with open(path) as lines:
        return TokenEnds(rank_table(lines.readlines()))


def sections(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Number of tokens of each section; both arguments hold ascending end offsets."""
    if rule == "first":
        at = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    else:
        at = token_ends - 1
    return np.bincount(np.searchsorted(section_ends, at, side="right"), minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks: str, rule: str = "first", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, section, start, end, n_tokens)``: the tokens of each line, with its span in
    bytes. ``ranks`` is the path of the tokenizer's rank file, which every executor must have."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for body in texts:
                ends = sections((body or "").encode())
                parts.append((np.arange(len(ends)), np.concatenate([[0], ends[:-1]]), ends, allocate(encoder.find(body or ""), ends, rule)))
            if parts:
                index = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]))
                columns = [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*parts), (np.int32, np.int64, np.int64, np.int64))]
                yield pa.RecordBatch.from_arrays([ids.take(index), *columns], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(run, "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint")
