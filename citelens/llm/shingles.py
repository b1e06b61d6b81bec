"""Hash the word shingles of a text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted, distinct 64-bit hashes of every run of ``n_words`` words.

    Words stand between ASCII white space, with A-Z in lower case.  A shorter text is one
    shingle as a whole; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(n_words, len(words))
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = (rolled ^ single[i:len(rolled) + i]) * _ODD
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)
