"""Token ids of texts, for tokenizers that drop white space between words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from graphsets.llm.shingles import find_words, span_hashes, text_chunks

#: Words remembered by one Python process, at about 40 bytes each.
MOST_WORDS = 4_000_000
_LETTER = np.isin(np.arange(256), list(range(97, 123)))
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordTokens:
    """Encodes texts as little-endian unsigned 32-bit ids, running the tokenizer once per word.

    The tokenizer must encode words separated by white space independently of each other, ignore
    the case of ASCII letters, and encode a mark of ``.,;:!?`` that ends a word by itself if it
    follows an ASCII letter. Words are known by 64-bit hashes.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # of the known words, sorted
        self.starts = np.empty(0, np.int64)  # where each word's ids start in the pool
        self.sizes = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], np.int64)
        starts = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, *found])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is among the known ones, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        return at, known & (at < len(self.hashes))

    def _encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one text after the other, and how many each has."""
        data = _LOWER[data]
        last = np.append(_GAP[data[1:]], True)
        last[ends[ends > 0] - 1] = True
        cut = _MARK[data] & last & np.append(False, _LETTER[data[:-1]])[: len(data)]
        starts, stops = find_words(data, ends, cut)
        hashes, first, word = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        known = self._places(hashes)[1]
        if not known.all():
            if len(self.hashes) > MOST_WORDS:
                self._forget()
                known[:] = False
            text = data.tobytes()
            new = first[~known]
            self._learn(hashes[~known], [text[a:b].decode() for a, b in zip(starts[new], stops[new])])
        at = self._places(hashes)[0][word]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.starts[at] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, ends)], prepend=0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids and the end id, as binary; a null text has only the latter."""
        parts, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for data, ends in text_chunks(texts):
            ids, sizes = self._encode(data, ends)
            parts.append(np.insert(ids, np.cumsum(sizes), self.end_id).astype("<u4"))
            counts.append(sizes + 1)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) * 4
        if offsets[-1] >= 2**31:
            raise ValueError("too many tokens for one batch; encode fewer texts at a time")
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.concatenate(parts))]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


@lru_cache(maxsize=4)
def word_tokens(path: str, end_id: int) -> WordTokens:
    """The encoder of the tokenizer file at ``path``, one per Python process."""
    return WordTokens(Tokenizer.from_file(path), end_id)
