"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes out of a stated set.  Both sets below separate only
at ASCII characters, so working on UTF-8 bytes gives the same words as
working on characters.  A-Z count as a-z unless stated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, letters and every character outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_RADIX = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (an invertible mixer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_EXACT_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_FOLDED_CODES = _EXACT_CODES[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2^64, for ``size`` positions."""
    global _powers, _inverses
    if len(_powers) < size:
        length = max(size, CHUNK_BYTES + 1)
        factors = np.full(length, _RADIX, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = pow(_RADIX, -1, 1 << 64)
        _inverses = np.multiply.accumulate(factors)
    return _powers, _inverses


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``chunk_bytes``; null reads as empty.

    Yields (first row, row after the last, bytes, offsets of the rows in the
    bytes).  A text longer than ``chunk_bytes`` comes whole, in a run of its own.
    """
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, fold_case: bool = True, spans: bool = False
) -> tuple[np.ndarray, ...]:
    """Hash every word of several texts.

    Returns the words' 64-bit hashes in order, and for each text the index of
    its first word, with the number of words at the end; with ``spans`` also
    where each word starts and ends in the bytes.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *((none, none) if spans else ())
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    powers, inverses = _power_tables(len(data))
    sums = (_FOLDED_CODES if fold_case else _EXACT_CODES)[data]
    sums *= powers[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = sums[last]
    hashes[first > 0] -= sums[first[first > 0] - 1]
    hashes *= inverses[first]
    return mix(hashes), np.searchsorted(first, offsets), *((first, last + 1) if spans else ())
