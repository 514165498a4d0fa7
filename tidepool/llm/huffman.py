"""Canonical, length-limited Huffman codes over integer symbols, in NumPy.

Each sequence is a block of its own: it starts at a byte border and carries
the bit offset of every ``STRIDE``-th symbol.  Decoding steps through all
stretches between such checkpoints at once, one table lookup per symbol.
"""

from __future__ import annotations

import numpy as np

STRIDE = 128
MAX_BITS = 16


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, at most ``max_bits``, by package-merge; 0 for unused symbols.

    More symbols than ``max_bits`` can tell apart raise the limit as needed.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(max_bits, int(len(used) - 1).bit_length())
    by_count = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[by_count].astype(np.int64)
    level, leaf_flags = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_flags.append(order < len(leaves))
    wanted = 2 * len(leaves) - 2
    for flags in reversed(leaf_flags):
        taken = int(flags[:wanted].sum())
        lengths[by_count[:taken]] += 1
        wanted = 2 * (wanted - taken)
    return lengths


class Codebook:
    """Codes and decoding table that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(lengths.max(initial=0)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        spans = np.int64(1) << (self.bits - self.lengths[symbols])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(spans) - spans) >> (self.bits - self.lengths[symbols])
        self.symbol_at = np.zeros(1 << self.bits, np.uint32)
        self.symbol_at[: spans.sum()] = np.repeat(symbols, spans)
        self.length_at = self.lengths[self.symbol_at]

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive sequences of ``sizes`` symbols each (none empty).

        Returns all bytes, the byte offsets of the sequences with the total at
        the end, and the checkpoints of all sequences, in bits from the start
        of their sequence.
        """
        bits = self.lengths[symbols]
        ends = np.cumsum(bits)
        last = np.cumsum(sizes)
        totals = np.diff(ends[last - 1], prepend=0)
        offsets = np.concatenate([[0], np.cumsum((totals + 7) // 8)])
        before = ends - bits
        first = last - sizes
        places = before + np.repeat(offsets[:-1] * 8 - before[first], sizes)
        values = self.codes[symbols] << (64 - (places & 31) - bits).astype(np.uint64)
        word = places >> 5
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(offsets[-1]) // 4 + 3, np.uint64)
        words[word[starts]] += np.add.reduceat(values >> np.uint64(32), starts)
        words[word[starts] + 1] += np.add.reduceat(values & np.uint64(0xFFFFFFFF), starts)
        stretches = (sizes + STRIDE - 1) // STRIDE
        sequence = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(sequence)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        checkpoints = places[first[sequence] + nth * STRIDE] - offsets[sequence] * 8
        return words.astype(">u4").view(np.uint8)[: offsets[-1]], offsets, checkpoints.astype(np.int32)

    def decode(self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """Decode sequences that start at the byte ``offsets`` back into symbols."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
        windows = np.zeros(len(padded) - 4, np.uint64)
        for i in range(5):
            windows |= padded[i : len(windows) + i] << np.uint64(32 - 8 * i)
        stretches = (sizes + STRIDE - 1) // STRIDE
        sequence = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(sequence)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        counts = np.minimum(STRIDE, sizes[sequence] - nth * STRIDE)
        longest_first = np.argsort(-counts, kind="stable")
        counts = counts[longest_first]
        cursor = (offsets[sequence] * 8 + checkpoints)[longest_first]
        target = ((np.cumsum(sizes) - sizes)[sequence] + nth * STRIDE)[longest_first]
        symbols = np.zeros(int(sizes.sum()), np.uint32)
        mask = np.uint64((1 << self.bits) - 1)
        for step in range(int(counts.max(initial=0))):
            active = int(np.searchsorted(-counts, -step, side="left"))
            at = cursor[:active]
            code = (windows[at >> 3] >> (40 - self.bits - (at & 7)).astype(np.uint64)) & mask
            symbols[target[:active] + step] = self.symbol_at[code]
            cursor[:active] += self.length_at[code]
        return symbols
