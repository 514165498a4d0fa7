"""Tokenize texts with a public tokenizer, remembering the words already seen.

Byte-level tokenizers cut a text before every single space, so the ids of a
text are those of its space-separated words.  Words are found and looked up by
hash in NumPy; only unseen ones go through the tokenizer.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tidepool.llm.words import hash_words

_BYTES = np.arange(256)
_NOT_SPACE = _BYTES != 0x20
_ASCII_BLANK = ((_BYTES >= 0x09) & (_BYTES <= 0x0D)) | ((_BYTES >= 0x1C) & (_BYTES <= 0x20))
#: First bytes of the white space characters outside ASCII.
_WIDE_BLANK = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class WordTokenizer:
    """Encode many texts at once; remembers at most about ``max_words`` words and ``max_ids`` ids of them."""

    def __init__(self, definition: str, max_words: int = 2_000_000, max_ids: int = 8_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_words, self.max_ids = max_words, max_ids
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_ids = max(vocabulary.values()) + 1
        self.starts_word = np.zeros(self.n_ids, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.filled = 0

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, words: list[bytes], at_start: np.ndarray) -> None:
        """Tokenize unseen words, given by rising key, those after a space in one go, and remember their ids."""
        counts = np.zeros(len(words), np.int64)
        inner, outer = np.flatnonzero(~at_start), np.flatnonzero(at_start)
        joined = [b" ".join([b"", *(words[i] for i in inner[k : k + 1000])]).decode() for k in range(0, len(inner), 1000)]
        ids = np.fromiter(chain.from_iterable(self._plain(joined)), np.uint32)
        begins = np.flatnonzero(self.starts_word[ids])
        counts[inner] = np.diff(begins, append=len(ids))
        first = self._plain([words[i].decode() for i in outer])
        counts[outer] = [len(part) for part in first]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(first), np.uint32)])
        if self.filled + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.filled], np.zeros(self.filled + 2 * len(ids), np.uint32)])
        self.pool[self.filled : self.filled + len(ids)] = ids
        order = np.concatenate([inner, outer])
        begin = np.zeros(len(words), np.int64)
        begin[order] = self.filled + np.cumsum(counts[order]) - counts[order]
        self.filled += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begins, self.counts = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.begins, begin), (self.counts, counts))
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        hashes, first, starts, ends = hash_words(data, offsets, _NOT_SPACE, fold_case=False, spans=True)
        at_start = np.zeros(len(hashes), bool)
        leading = first[:-1][np.diff(first) > 0]
        at_start[leading] = starts[leading] == offsets[:-1][np.diff(first) > 0]
        hashes = np.where(at_start, ~hashes, hashes)
        places, keys = pd.factorize(hashes)
        rising = np.argsort(keys)
        keys, rank = keys[rising], np.empty(len(keys), np.int64)
        rank[rising] = np.arange(len(keys))
        places = rank[places]
        if len(self.keys) + len(keys) > self.max_words or self.filled > self.max_ids:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        unseen = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        unseen[inside] = self.keys[at[inside]] != keys[inside]
        if unseen.any():
            # Any place where the word stands.
            example = np.zeros(len(keys), np.int64)
            example[places] = np.arange(len(places))
            example = example[unseen]
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
            self._learn(keys[unseen], words, at_start[example])
            at = np.searchsorted(self.keys, keys)
        at = at[places]
        counts, begins = self.counts[at], self.begins[at]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.arange(totals[-1]) + np.repeat(begins - totals[:-1], counts)]
        sizes = np.diff(totals[first])
        return self._repair(data, offsets, ids, sizes)

    def _repair(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize as a whole the texts with a space next to other white space."""
        spaces = np.flatnonzero(~_NOT_SPACE[data])
        text = np.searchsorted(offsets, spaces, side="right") - 1
        following = data[np.minimum(spaces + 1, len(data) - 1)] if len(data) else spaces
        before = data[np.maximum(spaces - 1, 0)] if len(data) else spaces
        unusual = (
            (spaces + 1 == offsets[text + 1])
            | _ASCII_BLANK[following]
            | (_WIDE_BLANK[following] & (_ASCII_BLANK[before] | (before >= 0x80)))
        )
        whole = np.unique(text[unusual])
        if not len(whole):
            return ids, sizes
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        encoded = self._plain([data[offsets[i] : offsets[i + 1]].tobytes().decode() for i in whole])
        for i, part in zip(whole, encoded, strict=True):
            parts[i] = np.array(part, np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
