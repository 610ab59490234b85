"""Per-worker memory of what has been computed for each distinct word.

Words repeat so much that tokenising each distinct one once is several times
cheaper than tokenising running text.  The memory is emptied when it takes about
``limit`` bytes, which bounds it without changing any result.  Spark reuses Python
workers, so a task should call ``clear`` when it ends.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np


# What a remembered word takes beside its letters: its string, number and dictionary slot.
WORD_BYTES = 200


class WordCache:
    """Values of distinct words, each a short run of unsigned integers."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 96 << 20):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.bytes = 0
        self.flat, self.ends = array("I"), array("Q", [0])

    def lookup(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All values of all words of each text end to end, and each text's bounds in them."""
        if self.bytes > self.limit:
            self.clear()
        known = self.known
        new = list({word: None for words in texts for word in words if word not in known})
        for word, values in zip(new, self.compute(new) if new else ()):
            known[word] = len(known)
            self.flat.extend(values)
            self.ends.append(len(self.flat))
            self.bytes += WORD_BYTES + 4 * len(word) + 4 * len(values)
        sizes = np.fromiter((len(words) for words in texts), np.int64, len(texts))
        at = np.fromiter((known[word] for words in texts for word in words), np.int64, int(sizes.sum()))
        ends = np.frombuffer(self.ends, np.uint64)
        starts, lengths = ends[at].astype(np.int64), (ends[at + 1] - ends[at]).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        picked = np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)
        values = np.frombuffer(self.flat, np.uint32)[picked] if len(picked) else np.zeros(0, np.uint32)
        return values, before[np.concatenate([[0], np.cumsum(sizes)])]
