"""Words of whole texts, found on their UTF-8 bytes.

Only ASCII letters are lower-cased and only ASCII characters separate words, so every step is a
byte table or a byte search and no text is ever taken apart into one object per word.
"""

from __future__ import annotations


def byte_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, ``separators`` as spaces."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for b in separators:
        table[b] = 32
    return bytes(table)


def single_spaced(text: bytes) -> bytes:
    """``text`` with every run of spaces as one."""
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text
