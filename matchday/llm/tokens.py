"""Token ids of whole texts by a tokenizer that never joins what white space parts.

Each different word is encoded once for a task and its ids are looked up from
then on, which gives the same ids as encoding the text and is much faster.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from matchday.llm.words import Words


class WordEncoder:
    """Ids of words, remembered by their 64-bit hash."""

    #: Words that are remembered at most before it starts afresh.
    MOST_WORDS = 1 << 19

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: Words, keys: np.ndarray, at: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        ids, lengths = [self.ids], []
        for start in range(0, len(texts), 4096):  # an encoding is far larger than its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + 4096], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        sizes = np.array(lengths, np.int64)
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate(ids)
        keys, first, sizes = (np.concatenate(x) for x in ((self.keys, keys), (self.first, first), (self.sizes, sizes)))
        order = np.argsort(keys, kind="stable")  # both parts are sorted
        self.keys, self.first, self.sizes = keys[order], first[order], sizes[order]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each word."""
        keys, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.MOST_WORDS:
            self._forget()
        new = np.searchsorted(self.keys, keys, "right") == np.searchsorted(self.keys, keys)
        if new.any():
            self._learn(words, keys[new], at[new])
        known = np.searchsorted(self.keys, keys)[place]
        sizes = self.sizes[known]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.first[known] - before, sizes) + np.arange(sizes.sum())], sizes


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks fill the cores, and every thread holds memory
    return WordEncoder(definition)
