"""Encode texts with a SentencePiece BPE model and decode the ids again, in whole batches.

No piece of such a model has a space after another character, so a text falls into words (runs
of spaces with what follows them) that never merge with each other.  Each new word of a batch is
encoded together with all others: their symbols lie in one flat array, and every round merges, in
all words at once, the pair of symbols that the model ranks first in its word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from citelens.llm.batches import portions

SPACE = "▁"
#: Every character that some definition counts as white space, and the sign for a space.
WHITE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{2581}"
PORTION_BYTES = 4 << 20
PORTION_TOKENS = 1 << 20
#: Words whose ids a worker remembers; at this number it starts afresh.
REMEMBERED_WORDS = 500_000
#: Words that still have pairs after so many rounds (very long ones) are finished one by one.
MAX_ROUNDS = 64
NO_PAIR = np.iinfo(np.int32).max
_PROBE = "  The quick, brown\n\tfox  jumps 12345 Überläufer 世界 \U0001f600 <s> ..."


def take_runs(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``pool[start:start + count]`` of every run, one after the other."""
    ends = np.cumsum(counts)
    return pool[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


def cut_words(texts: pa.Array) -> pa.ListArray:
    """The words of every text with a space before it: each begins with a space that follows a
    character other than white space, and their concatenation is the text.  The sign for a space
    is read as a space; a null or empty text has one empty word."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
    marked = pc.replace_substring_regex(pc.replace_substring_regex(texts, r"(?s)^(.)", r" \1"),
                                        rf"([^{WHITE}]) ", rf"\1{SPACE} ")
    return pc.split_pattern(marked, SPACE)


@dataclass
class PieceModel:
    """What encoding and decoding need of a model; small enough to travel with a task.

    A symbol is the id of its piece, or ``-1 - code point`` for a character that is no piece.
    ``pairs`` holds, in order, the two symbols of every possible merge as one number, with the
    merged symbol and its rank (lower merges first).  Merges of the ranks in ``alone`` can open a
    better one, so they are made one at a time.
    """

    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    alone: np.ndarray
    characters: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    spaced: np.ndarray
    spelling: np.ndarray
    spelling_ends: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.  Models that alter characters or trim spaces are not supported."""
        return cls.from_bytes(Path(path).read_bytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> PieceModel:
        library = SentencePieceProcessor(model_proto=data)
        ids = range(len(library))
        texts = [library.id_to_piece(i) for i in ids]
        plain = {texts[i]: i for i in ids if not (
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        places = {score: n for n, score in enumerate(sorted({library.get_score(i) for i in plain.values()},
                                                            reverse=True))}
        rank = {text: places[library.get_score(i)] for text, i in plain.items() if len(text) > 1}
        alone = np.bincount(list(rank.values()), minlength=len(places)) > 1
        symbol = lambda text: plain.get(text, -1 - ord(text) if len(text) == 1 else None)
        found = []
        for text, place in rank.items():
            for i in range(1, len(text)):
                halves = text[:i], text[i:]
                left, right = map(symbol, halves)
                if left is not None and right is not None:
                    found.append((int(pair_key(left, right)), plain[text], place))
                    for half in halves:
                        if rank.get(half, -1) >= place:
                            alone[rank[half]] = True
        pairs = np.array(sorted(found), np.int64).reshape(-1, 3)
        single = sorted((ord(text), i) for text, i in plain.items() if len(text) == 1)
        byte_ids = np.zeros(256, np.int32)
        spelt = [b""] * len(texts)
        for i, text in enumerate(texts):
            if library.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
                spelt[i] = bytes([int(text[3:5], 16)])
            elif library.is_unknown(i):
                spelt[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                spelt[i] = text.replace(SPACE, " ").encode()
        codes, code_ids = np.array(single, np.int64).reshape(-1, 2).T
        spaced = np.array([text.startswith(SPACE) for text in texts])
        model = cls(pairs[:, 0].copy(), pairs[:, 1].astype(np.int32), pairs[:, 2].astype(np.int32), alone,
                    codes, code_ids.astype(np.int32), byte_ids, spaced, np.frombuffer(b"".join(spelt), np.uint8),
                    np.cumsum([len(x) for x in spelt]))
        mine = PieceEncoder(model).encode(pa.array([_PROBE]))
        if mine.to_pylist() != [library.encode(_PROBE)]:
            raise ValueError("only BPE models that leave characters and spaces as they are can be used")
        return model


def pair_key(left, right):
    """Two symbols as one number."""
    return (np.int64(left) + (1 << 21) << 22) + right + (1 << 21)


class PieceEncoder:
    """Encodes batches of texts, and remembers the ids of words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.symbols = -1 - np.arange(0x110000, dtype=np.int32)
        self.symbols[model.characters] = model.character_ids
        self.known = {"": b""}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        words = cut_words(texts)
        coded = words.flatten().dictionary_encode()
        ids, counts = self.encode_words(coded.dictionary.to_pylist())
        at = coded.indices.to_numpy()
        flat = take_runs(ids, (np.cumsum(counts) - counts)[at], counts[at])
        ends = np.concatenate(([0], np.cumsum(counts[at])))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` (distinct, from :func:`cut_words`), and how many each has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        new = [w for w in words if w not in self.known]
        if new:
            ids, counts = self._merge_words(new)
            data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        found = [self.known[w] for w in words]
        return (np.frombuffer(b"".join(found), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)) // 4)

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol, done = self.symbols[letters], []
        merged, rank = self._pairs(symbol, word, np.arange(len(word)))
        for _ in range(MAX_ROUNDS):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            active = best != NO_PAIR
            done.append((symbol[~active], word[~active]))
            at = self._merge_places(rank, word, active & (rank == best))
            symbol[at] = merged[at]
            changed = np.zeros(len(word), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            active[at + 1] = False
            symbol, word, merged, rank = (x[active] for x in (symbol, word, merged, rank))
            if not len(word):
                break
            at = np.flatnonzero(changed[active])
            merged[at], rank[at] = self._pairs(symbol, word, at)
        for part in np.split(np.arange(len(word)), np.flatnonzero(np.diff(word)) + 1) if len(word) else []:
            symbols = self._merge_one(symbol[part].tolist())
            done.append((np.array(symbols, np.int32), np.full(len(symbols), word[part[0]])))
        symbol, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        ids, per_symbol = self._spell(symbol[order])
        return ids, np.bincount(word[order], per_symbol, len(words)).astype(np.int64)

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at ``at`` and those after them merge to, and the rank of that merge."""
        m, after = self.model, np.minimum(at + 1, len(word) - 1)
        key = pair_key(symbol[at], symbol[after])
        place = np.minimum(np.searchsorted(m.pairs, key), len(m.pairs) - 1)
        fits = (m.pairs[place] == key) & (word[at] == word[after]) & (after != at)
        return m.merged[place], np.where(fits, m.ranks[place], NO_PAIR)

    def _merge_places(self, rank: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where to merge, of the first-ranked pairs of each word: at the first alone, if their merge
        can open a better one, or else at all; of pairs that overlap at every other, from the left."""
        at = np.flatnonzero(best)
        first = np.append(True, word[at[1:]] != word[at[:-1]])[:len(at)]
        place = np.arange(len(at))
        in_row = place - np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1)[:len(at)] | first, place, 0))
        return at[np.where(self.model.alone[rank[at]], first, in_row % 2 == 0)]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """The same merges in one word, taken from a heap by rank and place."""
        m, n = self.model, len(symbols)
        after, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def push(i: int) -> None:
            if i >= 0 and after[i] < n:
                key = pair_key(symbols[i], symbols[after[i]])
                place = int(np.searchsorted(m.pairs, key))
                if place < len(m.pairs) and m.pairs[place] == key:
                    heapq.heappush(heap, (int(m.ranks[place]), i, symbols[i], symbols[after[i]],
                                          int(m.merged[place])))

        for i in range(n):
            push(i)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] == left and j < n and symbols[j] == right:
                symbols[i], symbols[j] = merged, None
                after[i] = after[j]
                if after[i] < n:
                    before[after[i]] = i
                push(i)
                push(before[i])
        return [s for s in symbols if s is not None]

    def _spell(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
        code = np.where(symbol < 0, -1 - symbol, 0)
        n = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids, strange = np.repeat(symbol, n), np.repeat(symbol < 0, n)
        letters = code[symbol < 0].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[strange] = self.model.byte_ids[np.frombuffer(letters, np.uint8)]
        return ids, n


def decode_ids(model: PieceModel, tokens: pa.Array) -> pa.Array:
    """The text of every list of ids.  Ids of begin and end marks are left out first.
    Bytes that are no UTF-8 become U+FFFD each; null gives null."""
    ids = tokens.flatten().to_numpy(zero_copy_only=False)
    counts = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy().astype(np.int64)
    lengths = np.diff(model.spelling_ends, prepend=0)
    data = take_runs(model.spelling, (model.spelling_ends - lengths)[ids], lengths[ids])
    ends = np.concatenate(([0], np.cumsum(lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
    # The space that encoding puts before a text is taken away again, if a piece holds it.
    starts = ends[:-1]
    filled = starts < ends[1:]
    first = ids[np.searchsorted(np.cumsum(lengths[ids]), starts[filled], side="right")]
    spaced = np.zeros(len(starts), bool)
    spaced[filled] = model.spaced[first]
    data = np.delete(data, starts[spaced])
    ends = ends - np.concatenate(([0], np.cumsum(spaced)))
    texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = data.tobytes()
        texts = pa.array([_readable(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.large_string())
    return pc.if_else(tokens.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())


def _readable(data: bytes) -> str:
    text = []
    while data:
        try:
            return "".join(text) + data.decode()
        except UnicodeDecodeError as bad:
            text.append(data[:bad.start].decode() + "�")
            data = data[bad.start + 1:]
    return "".join(text)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, tokens`` for ``docs`` (``doc_id, text``): the ids of each whole text, without
    begin or end ids.  A null or empty text has no ids; repeated rows stay, other columns go."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in portions(batch, "text", PORTION_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoder.encode(part.column("text"))],
                                                 names=["doc_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, tokens, text`` for ``encoded`` (``doc_id, tokens``)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "tokens", PORTION_TOKENS):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decode_ids(model, part.column("tokens"))], names=["doc_id", "tokens", "text"])
    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, text string")
