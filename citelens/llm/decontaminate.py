"""Find passages of benchmark items in documents, also after small edits.

A document is read through windows as long as each item.  Windows and items get 64-bit SimHash
fingerprints of their five-word shingles.  Each fingerprint is cut into blocks: two fingerprints
within ``RADIUS`` bits differ by at most ``RADIUS // BLOCKS`` bits in some block, so looking up a
window's blocks in tables of all block values that near to an item's finds every item within the
radius.  The candidates are then compared by the exact similarity of their weighted shingles: the
weight in both over the weight in either.  There and in fingerprints a shingle weighs as often as it
occurs in the item or window.  No weight depends on other items, so neither does a verdict.

Windows that share no shingle with an item have similarity 0 and are passed over before hashing.
The benchmark is the query set: blocks of its items travel to the tasks, and the corpus is read
in place, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 22
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
ITEMS_AT_ONCE = 20_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEAR = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
         for bits in combinations(range(BLOCK_BITS), n)]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; none for a null text."""
    return (text or "").lower().encode("utf-8", "replace").split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled = (rolled ^ single[i:len(rolled) + i]) * _ODD
        rolled ^= rolled >> np.uint64(29)
    return rolled


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int64)
    sums = np.zeros((len(hashes) + 1, 64), np.int64)
    np.cumsum(2 * bits - 1, axis=0, out=sums[1:])
    return np.packbits(sums[length:] - sums[:-length] > 0, axis=1).view(np.uint64).ravel()


def weighted(hashes: list[int]) -> set[int | tuple[int, int]]:
    """A set with one element for each occurrence of a shingle, so that sizes of sets are sums of weights."""
    found: set = set(hashes)
    if len(found) < len(hashes):
        found.update((shingle, i) for shingle, n in Counter(hashes).items() for i in range(1, n))
    return found


class ItemIndex:
    """Benchmark items with the tables that find them by shingle and by fingerprint block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        texts = [words_of(text) for _, text in items]
        self.sizes = [len(words) for words in texts]
        listed = [shingle_hashes(w, min(SHINGLE, len(w))).tolist() if w else [] for w in texts]
        self.shingles = [weighted(hashes) for hashes in listed]
        self.words = set().union(*texts)
        self.by_shingle: dict[int, list[int]] = defaultdict(list)
        self.prints: list[int] = []
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for i, (words, shingles) in enumerate(zip(texts, listed)):
            for shingle in set(shingles):
                self.by_shingle[shingle].append(i)
            if not words:
                self.prints.append(0)
                continue
            hashes = shingle_hashes(words, min(SHINGLE, len(words)))
            self.prints.append(int(fingerprints(hashes, len(hashes))[0]))
            for block, value in enumerate(self.cut(self.prints[-1])):
                for flips in _NEAR:
                    self.blocks[len(words), block, value ^ flips].append(i)
        self.shingle_sizes = sorted({min(SHINGLE, n) for n in self.sizes if n})

    @staticmethod
    def cut(fingerprint: int) -> Iterator[int]:
        return (fingerprint >> BLOCK_BITS * b & (1 << BLOCK_BITS) - 1 for b in range(BLOCKS))

    def similarity(self, item: int, shingles: list[int]) -> float:
        """The weight of the common shingles over the weight of all."""
        own, other = self.shingles[item], weighted(shingles)
        common = len(own & other)
        return common / (len(own) + len(other) - common)

    def search(self, text: str | None) -> dict[int, tuple[float, int]]:
        """The best window of each item found in ``text``: similarity and first word."""
        words = words_of(text)
        known = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        best: dict[int, tuple[float, int]] = {}
        for size in self.shingle_sizes:
            if len(words) < size:
                break
            runs = np.flatnonzero(reduce(np.logical_and, (
                known[i:len(known) - size + 1 + i] for i in range(size))))
            if len(runs):
                self._search_runs(words, size, runs.tolist(), best)
        return best

    def _search_runs(self, words: list[bytes], size: int, runs: list[int],
                     best: dict[int, tuple[float, int]]) -> None:
        starts: dict[int, set[int]] = defaultdict(set)  # by window length
        hashes: dict[int, int] = {}
        for at in runs:
            shingle = int(shingle_hashes(words[at:at + size], size)[0])
            hashes[at] = shingle
            for item in self.by_shingle.get(shingle, ()):
                length = self.sizes[item]
                if min(SHINGLE, length) == size:
                    starts[length].update(range(max(0, at + size - length),
                                                max(0, min(at, len(words) - length)) + 1))
        for length, found in starts.items():
            ordered = sorted(found)
            breaks = [0, *(i for i in range(1, len(ordered)) if ordered[i] != ordered[i - 1] + 1),
                      len(ordered)]
            for a, b in zip(breaks, breaks[1:]):
                self._search_windows(words, size, length, ordered[a], ordered[b - 1], best)

    def _search_windows(self, words: list[bytes], size: int, length: int, first: int, last: int,
                        best: dict[int, tuple[float, int]]) -> None:
        """Compare the windows that start at the words from ``first`` to ``last``."""
        hashes = shingle_hashes(words[first:last + length], size)
        per_window = min(length - size + 1, len(hashes))  # a short document is one short window
        prints = fingerprints(hashes, per_window).tolist()
        listed = hashes.tolist()
        for i, fingerprint in enumerate(prints):
            near = {item for block, value in enumerate(self.cut(fingerprint))
                    for item in self.blocks.get((length, block, value), ())}
            for item in near:
                if (fingerprint ^ self.prints[item]).bit_count() <= RADIUS:
                    found = (self.similarity(item, listed[i:i + per_window]), -first - i)
                    if found[0] >= SIMILARITY and found > best.get(item, (0.0, 0)):
                        best[item] = found


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    rows = benchmark.select("item_id", "text").dropDuplicates().toLocalIterator()
    for block in batched(rows, ITEMS_AT_ONCE):
        yield ItemIndex([tuple(row) for row in block])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, first_word, similarity``.

    One row per document and item, for the most similar window.  Null and empty texts match
    nothing, on either side.  Items with fewer than five words are one shingle, which must occur
    as it is.
    """
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def search_with(index: ItemIndex):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, index.ids[item], -at, similarity)
                        for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                batch.column("text"))
                        for item, (similarity, at) in index.search(text.as_py()).items()]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[i], pa.float64() if i == 3 else pa.int64()) for i in range(4)],
                    names=["doc_id", "item_id", "first_word", "similarity"])
        return search

    found = [docs.select("doc_id", "text").mapInArrow(search_with(index), schema)
             for index in _indexes(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    def keep_with(index: ItemIndex):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.search(text.as_py())
                                             for text in batch.column("text")], pa.bool_()))
        return keep

    for index in _indexes(benchmark):
        docs = docs.mapInArrow(keep_with(index), docs.schema)
    return docs
