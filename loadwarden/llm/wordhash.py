"""Vectorised hashing of words and word sequences over Arrow text columns.

Texts are handled as UTF-8 bytes in pieces of a few megabytes, so a task's memory follows
the piece (or the longest single text), not the batch. All hashes are 64 bits wide and the
same in every task and run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept from one piece to the next."""
    known = _powers.get(base)
    if known is None or known.size < n:
        known = np.full(max(n, 1 << 16), base, dtype=_U)
        known[0] = 1
        known = np.cumprod(known, dtype=_U)
        if n <= 2 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


# Byte classes as translation tables: 0 between words, else the byte to hash.
# Words are runs of anything but space and the control characters tab to carriage return.
WORDS = bytes(0 if b == 0x20 or 0x09 <= b <= 0x0D else max(b, 1) for b in range(256))
WORDS_FOLDED = WORDS[:65] + WORDS[97:123] + WORDS[91:]

_LONG = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=_U)
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_BASE_INVERSE = pow(_WORD_BASE, -1, 1 << 64)


class Piece(NamedTuple):
    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word starts and ends (bytes of the piece), the text of each word, and its hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    name: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Piece(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def split_words(piece: Piece, table: bytes = WORDS) -> Words:
    """Words of a piece; ``table`` maps bytes between words to 0 and others to what is hashed."""
    bounds, size = piece.bounds, piece.data.size
    letters = np.zeros(size + 8, np.uint8)
    letters[:size] = np.frombuffer(piece.data.tobytes().translate(table), np.uint8)
    within = letters[: size + 1] != 0
    begins, finishes = within[:-1].copy(), within[:-1].copy()
    begins[1:] &= ~within[:-2]
    finishes[:-1] &= ~within[1:-1]
    edges = bounds[(bounds > 0) & (bounds < size)]
    begins[edges] = within[edges]
    finishes[edges - 1] = within[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    counts = np.diff(np.searchsorted(start, bounds))
    text = np.repeat(np.arange(counts.size), counts)
    return Words(start, end, text, _names(letters, start, end - start))


def _names(letters: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each word from eight bytes at a time; the few very long words one by one."""
    eights = np.ndarray((max(letters.size - 7, 0),), _U, letters, strides=(1,))
    name = mix((eights[start] & _MASKS[np.minimum(length, 8)]) + length.astype(_U) * _U(0x9E3779B97F4A7C15))
    for at in range(8, _LONG, 8):
        more = np.flatnonzero(length > at)
        if not more.size:
            return name
        name[more] = mix(name[more] + (eights[start[more] + at] & _MASKS[np.minimum(length[more] - at, 8)]))
    for i in np.flatnonzero(length > _LONG).tolist():
        word = letters[start[i] : start[i] + length[i]].tobytes()
        name[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return name


def word_windows(name: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` consecutive words from each position; callers drop those that cross texts."""
    n = name.size
    if n < width:
        return np.zeros(0, _U)
    total = np.zeros(n + 1, _U)
    np.cumsum(name * powers(_WORD_BASE, n), out=total[1:])
    return mix((total[width:] - total[:-width]) * powers(_WORD_BASE_INVERSE, n - width + 1) + _U(width))


def text_ranges(text: np.ndarray, n_texts: int) -> np.ndarray:
    """Where each text's words begin in a sorted array of text numbers, with the end last."""
    return np.searchsorted(text, np.arange(n_texts + 1))
