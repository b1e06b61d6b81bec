"""Line up the tokens of two tokenizers and count which of their ids stand for the same text.

Two tokens are linked where their bytes overlap.  A pair of ids is counted once for each document
that holds it linked, and every document gets the counts of its own links back:

1. Documents are aligned in portions.  The portion's pairs, each with its number of documents, are
   dealt by the first id into radix partitions, as one sorted and compressed run for each.
2. One task merges all runs of a partition from a heap.  They come in the order of the first id, so
   all partners of an id pass together: their counts and the best of them are known before the
   next id, and go back to each run in its own order.
3. Each portion adds up what came back for its documents.

Runs are rows of a stored table and of Spark's shuffle, so a lost executor costs only its tasks.
They hold one record for each pair and portion, however often a document or the corpus has it.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citelens.llm.batches import portions
from citelens.llm.sentence_pieces import SPACE, PieceEncoder, PieceModel, cut_words, take_runs
from citelens.llm.stored import stored
from citelens.llm.token_files import BYTE_CHARS

PORTION_BYTES = 4 << 20
#: Radix partitions for each shuffle partition, so that several even out in a task.
DIGITS = 4
#: The digit of the row that holds a portion's documents.
DOCUMENTS = -1
_SECOND = 32  # bits of the second id in a pair
_MASK = (1 << _SECOND) - 1
_RUN = "portion long, digit int, data binary"
_SUMS = ("n_a", "n_b", "n_groups", "n_links")


def _pack(*values: object) -> bytes:
    return zstandard.compress(pickle.dumps(values, 5), 1)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


def _sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the first ``counts[0]`` values, of the next ``counts[1]``, and so on."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.cumsum(counts)], prepend=0)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order.  Sorting is several times faster here than the hash table of
    ``np.unique``, above all where the values are a few sorted runs."""
    values = np.sort(values, kind="stable")
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _digit(pairs: np.ndarray, n_digits: int) -> np.ndarray:
    return (pairs >> _SECOND) % n_digits


class Aligner:
    """Aligns the words of a byte-level tokenizer (A) with those of a SentencePiece model (B)."""

    def __init__(self, tokenizer_json: str, pieces: PieceModel):
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = PieceEncoder(pieces)
        plain = {chr(c): b for b, c in BYTE_CHARS.items()}
        n_first = self.first.get_vocab_size()
        spelt = [bytes(plain.get(c, ord(c) % 256) for c in self.first.id_to_token(i) or "") for i in range(n_first)]
        self.spelt = (np.frombuffer(b"".join(spelt), np.uint8), np.cumsum([len(x) for x in spelt]))
        self.spelt_second = (pieces.spelling, pieces.spelling_ends)
        written = [f"{i}{mark}".encode() for i in range(max(n_first, len(pieces.spelling_ends))) for mark in ",|;"]
        self.written = (np.frombuffer(b"".join(written), np.uint8), np.cumsum([len(x) for x in written]))

    def align_words(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """For each word: is it whole in both token sequences; its numbers of A tokens, B tokens,
        groups and links; its groups as text, each closed by ``;``.  And the links of all words."""
        text = np.frombuffer("".join(words).encode(), np.uint8)
        size = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        found = [e.ids for e in map(lambda w: self.first.encode(w, add_special_tokens=False), words)]
        n_a = np.fromiter(map(len, found), np.int64, len(words))
        a = np.fromiter((i for ids in found for i in ids), np.int64, int(n_a.sum()))
        b, n_b = self.second.encode_words(words)
        whole = np.ones(len(words), bool)
        for (pool, ends), ids, n in ((self.spelt, a, n_a), (self.spelt_second, b, n_b)):
            length = np.diff(ends, prepend=0)
            same_size = _sum_runs(length[ids], n) == size
            kept = np.repeat(same_size, n)
            differs = take_runs(pool, (ends - length)[ids[kept]], length[ids[kept]]) != text[np.repeat(same_size, size)]
            whole &= same_size
            whole[np.repeat(np.arange(len(words)), size * same_size)[differs]] = False
        a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)].astype(np.int64)
        word_ends = np.cumsum(size * whole)
        a_ends = np.cumsum(np.diff(self.spelt[1], prepend=0)[a])
        b_ends = np.cumsum(np.diff(self.spelt_second[1], prepend=0)[b])
        # Between two neighbouring token ends lies exactly one pair of overlapping tokens.
        ends = _distinct(np.concatenate((a_ends, b_ends)))
        links = (a[np.searchsorted(a_ends, ends)] << _SECOND) | b[np.searchsorted(b_ends, ends)]
        shared = _distinct(a_ends[np.isin(a_ends, b_ends)])
        count = lambda at: np.bincount(np.searchsorted(word_ends, at), minlength=len(words))
        return (whole, n_a * whole, n_b * whole, count(shared), count(ends),
                self._write_groups(a, b, a_ends, b_ends, shared, word_ends), links)

    def _write_groups(self, a, b, a_ends, b_ends, shared, word_ends) -> list[bytes]:
        group = np.concatenate((np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)))
        side = np.repeat([0, 1], [len(a), len(b)])
        closes = np.isin(np.concatenate((a_ends, b_ends)), shared, assume_unique=False)
        order = np.argsort(2 * group + side, kind="stable")
        mark = (3 * np.concatenate((a, b)) + closes * (1 + side))[order]
        pool, pool_ends = self.written
        length = np.diff(pool_ends, prepend=0)[mark]
        data = take_runs(pool, pool_ends[mark] - length, length).tobytes()
        per_word = np.bincount(np.searchsorted(word_ends, shared[group[order]]), length, len(word_ends))
        cuts = np.concatenate(([0], np.cumsum(per_word))).astype(np.int64).tolist()
        return [data[i:j] for i, j in pairwise(cuts)]

    def align(self, ids: pa.Array, texts: pa.Array, hashed: bool, n_digits: int) -> Iterator[tuple[int, bytes]]:
        """The packed documents of a portion, and its runs, each with its digit."""
        words = cut_words(texts)
        coded = words.flatten().dictionary_encode()
        whole, *sums, written, links = self.align_words(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy()
        per_doc = pc.list_value_length(words).to_numpy().astype(np.int64)
        # A text with the sign for a space comes back with a plain space.
        strange = pc.fill_null(pc.match_substring(texts, SPACE), False).to_numpy(zero_copy_only=False)
        kept = ~strange & (_sum_runs(~whole[word], per_doc) == 0)
        word, per_doc = word[np.repeat(kept, per_doc)], per_doc * kept
        counted = {name: _sum_runs(x[word], per_doc) for name, x in zip(_SUMS, sums, strict=True)}
        groups = [b"".join([written[w] for w in word[i:j].tolist()])[:-1]
                  for i, j in pairwise(np.concatenate(([0], np.cumsum(per_doc))).tolist())]
        groups = [hashlib.sha256(g).hexdigest() if g and hashed else g.decode() for g in groups]

        pairs, link = np.unique(links, return_inverse=True)
        n_links = sums[-1]
        held = _distinct(np.repeat(np.arange(len(per_doc)), per_doc) * len(whole) + word)
        doc, held = np.divmod(held, len(whole))
        doc_links = take_runs(link, (np.cumsum(n_links) - n_links)[held], n_links[held])
        doc_links = _distinct(np.repeat(doc, n_links[held]) * max(len(pairs), 1) + doc_links)
        n_docs = np.bincount(doc_links % max(len(pairs), 1), minlength=len(pairs))
        yield DOCUMENTS, _pack(ids, counted, groups, per_doc, word, n_links, link.astype(np.int32), pairs)
        digit = _digit(pairs, n_digits)
        order = np.argsort(digit, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(digit[order])) + 1) if len(pairs) else []:
            yield int(digit[part[0]]), _pack(pairs[part], n_docs[part])


def _by_first_id(run: int, pairs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    first = pairs >> _SECOND
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(first)) + 1, [len(first)])).tolist()
    for start, end in pairwise(cuts):
        yield int(first[start]), run, start, end


def merge_runs(table: pa.Table) -> pa.Table:
    """Count every pair over all runs of a partition.  Returns, for each run, the counts of its pairs
    and whether each is the highest of its first id."""
    runs = [_unpack(data.as_py()) for data in table["data"]]
    counts = [np.zeros(len(pairs), np.int64) for pairs, _ in runs]
    highest = [np.zeros(len(pairs), bool) for pairs, _ in runs]
    merged = heapq.merge(*(_by_first_id(i, pairs) for i, (pairs, _) in enumerate(runs)))
    for _, parts in groupby(merged, itemgetter(0)):
        parts = [part[1:] for part in parts]
        pairs = np.concatenate([runs[i][0][a:b] for i, a, b in parts])
        found, place = np.unique(pairs, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, np.concatenate([runs[i][1][a:b] for i, a, b in parts]))
        back, best, at = total[place], (total == total.max())[place], 0
        for i, a, b in parts:
            counts[i][a:b], highest[i][a:b] = back[at:at + b - a], best[at:at + b - a]
            at += b - a
    return pa.table([table["portion"], table["digit"], pa.array(map(_pack, counts, highest), pa.binary())],
                    names=["portion", "digit", "data"])


def align_documents(docs: DataFrame, tokenizer_path: str, piece_model_path: str,
                    hashed: bool = False) -> DataFrame:
    """How the tokens of each text of ``docs`` (``doc_id, text``) line up.

    A is a byte-level BPE tokenizer's JSON file, read with a space before the text, and B a
    SentencePiece BPE model, which adds that space itself.  Columns: ``doc_id``; the numbers of tokens
    ``n_a`` and ``n_b``; ``n_groups``, cut wherever tokens of both end; ``n_links``, the overlapping
    pairs of tokens; ``n_best``, the links whose pair is in as many documents as any of its A id;
    ``count_sum``, the documents of all links' pairs; and ``groups``, as in ``a1,a2|b1;a3|b2,b3``
    (with ``hashed``, the SHA-256 of that text).  A text that is null, empty or not spelt out whole by
    both has no tokens, zeros and ``''``.  Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    tokenizer, pieces = Path(tokenizer_path).read_text("utf-8"), PieceModel.load(piece_model_path)
    n_digits = DIGITS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(tokenizer, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in portions(batch, "text", PORTION_BYTES):
                digits, data = zip(*aligner.align(*part.columns, hashed, n_digits), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(data), pa.int64()), pa.array(digits, pa.int32()),
                     pa.array(data, pa.binary())], names=["portion", "digit", "data"])
                number += 1

    def add_up(table: pa.Table) -> pa.Table:
        order = np.argsort(table["digit"].to_numpy())
        data = [table["data"][int(i)].as_py() for i in order]
        ids, counted, groups, per_doc, word, n_links, link, pairs = _unpack(data[0])
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = np.argsort(_digit(pairs, n_digits), kind="stable")
        if len(data) > 1:
            back = [_unpack(x) for x in data[1:]]
            count[place], best[place] = (np.concatenate(x) for x in zip(*back, strict=True))
        sums = [_sum_runs(_sum_runs(x[link], n_links)[word], per_doc) for x in (best, count)]
        return pa.table([ids, *counted.values(), *sums, pa.array(groups, pa.string())],
                        names=["doc_id", *_SUMS, "n_best", "count_sum", "groups"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(align, _RUN), "aligned")
    counted = rows.where(F.col("digit") != DOCUMENTS).groupBy("digit").applyInArrow(merge_runs, _RUN)
    numbers = ", ".join(f"{name} long" for name in ("doc_id", *_SUMS, "n_best", "count_sum"))
    return (rows.where(F.col("digit") == DOCUMENTS).unionByName(counted).groupBy("portion")
            .applyInArrow(add_up, f"{numbers}, groups string"))
